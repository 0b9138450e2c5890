"""A distributed Bloom filter, stored as a DataFrame so it can exceed a single machine's capacity.

Each value sets a few bits in a single 64-bit word. The filter is built by aggregating per word and
probed with an equi-join; it is never collected onto one machine.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Together these give a false positive rate of about 1 in 250.
VALUES_PER_WORD = 4
BITS_PER_VALUE = 6


def build_bloom_filter(df: DataFrame, value_col: str, capacity: int) -> DataFrame:
    """Build a Bloom filter over a non-null column with at most ``capacity`` distinct values.

    Returns one (``word``, ``bits``) row per non-zero word. Every row also has the total word count in ``words``.
    """
    num_words = max(math.ceil(capacity / VALUES_PER_WORD), 1)
    bloom_df = df.groupBy(_word_index(value_col, num_words).alias("word")).agg(
        bit_or(_bit_mask(value_col)).alias("bits")
    )
    return bloom_df.withColumn("words", lit(num_words).cast("bigint"))


def add_membership_flag(
    df: DataFrame, value_col: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean membership flag ``output_col``, with rare false positives and no false negatives."""
    size_row = bloom_df.select("words").first()
    probe_df = df.withColumns(
        {
            "word": _word_index(value_col, size_row["words"] if size_row else 1),
            "mask": _bit_mask(value_col),
        }
    )
    might_contain = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return probe_df.join(bloom_df, "word", "left").select(
        *df.columns, might_contain.alias(output_col)
    )


def _word_index(value_col: str, num_words: int) -> Column:
    return pmod(xxhash64(value_col), lit(num_words))


def _bit_mask(value_col: str) -> Column:
    digest = xxhash64(lit("mask"), value_col)
    bit_positions = [
        shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_VALUE)
    ]
    return reduce(
        Column.bitwiseOR,
        [
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ],
    )
