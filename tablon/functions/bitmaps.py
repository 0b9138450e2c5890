"""Integer sets encoded as bitmaps, with one 64-bit word per *block* of 64 values.

A standard distinct count shuffles every distinct id. Sequential ids fall into few blocks, whose words are
aggregated before the shuffle, and duplicate ids set the same bit.
Counts are exact for any ids, but sparse ids do not reduce the shuffle size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
)

BLOCK_SIZE = 64


def block_index(number: Column | str) -> Column:
    """Return the index of the block containing ``number``, aliased as ``block``."""
    return shiftright(number, 6).cast("bigint").alias("block")


def bitmap_word_agg(number: Column | str) -> Column:
    """Aggregate the numbers in one block into a bitmap word, ignoring nulls."""
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), _bit_position(number))
    return coalesce(bit_or(bit_mask), lit(0))


def is_bit_set(word: Column | str, number: Column | str) -> Column:
    """Return whether the bit for ``number`` is set in its block's word. False if the word is null."""
    return getbit(word, _bit_position(number)).eqNullSafe(1)


def block_numbers(block: Column, max_value: Column | None = None) -> Column:
    """Return an array of the numbers in a block, optionally capped at ``max_value`` (inclusive)."""
    end = block * BLOCK_SIZE + (BLOCK_SIZE - 1)
    return sequence(
        block * BLOCK_SIZE, end if max_value is None else least(end, max_value)
    )


def _bit_position(number: Column | str) -> Column:
    return pmod(number, lit(BLOCK_SIZE)).cast("int")
