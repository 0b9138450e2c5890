"""Finding benchmark passages in documents with spaced seeds. Only SQL functions are used.

A seed is the hash of five words under a fixed mask, which ignores the words between them. Documents and benchmark
items are joined on their seeds. Each hit aligns an item with a document, and the alignment is then compared word by
word. It is an overlap if, somewhere in it, 12 of 16 consecutive words agree. However up to four substitutions fall
in 16 words, one of the masks fits around them, so the seeds miss no overlap.

Words are runs of letters and digits, in lower case, so punctuation and layout make no difference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablon.functions.binding import let
from tablon.llm.corpus import broadcast_if_small, row_key
from tablon.scratch import materialize

SEED_MASKS = ("111101", "1010111", "10110011")
WINDOW_WORDS = 16
MIN_MATCHING_WORDS = 12
MIN_ITEM_WORDS = 8
MAX_BROADCAST_ROWS = 500_000


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """One row for each place at which a whole ``text`` overlaps an item (``item_id``, ``text``) of ``benchmark``.

    A row has the document's ``row_key`` and ``doc_id``, ``item_id``, ``start_word`` and ``end_word`` (exclusive) in the
    document, and the ``agreeing`` and ``substituted`` words between these. An item of fewer than 12 words has to occur
    exactly, and one of fewer than 8 is no evidence and is ignored. Null and empty texts overlap nothing. Repeated
    documents are reported once, and items with the same words under their smallest id.
    The benchmark's seeds and the hits are broadcast if they have at most ``broadcast_rows``, and shuffled otherwise.
    """
    docs = docs.select("doc_id", "text", row_key(docs).alias("row_key"))
    by_words = benchmark.groupBy(_words().alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    items = materialize(
        by_words.filter(size("words") >= MIN_ITEM_WORDS).withColumn(
            "item", xxhash64("words")
        )
    )
    item_seeds = _generate_seeds(
        items.select("item", "words", size("words").alias("length")), "item_position"
    )
    if item_seeds.count() <= broadcast_rows:
        items = broadcast(items)
        item_seeds = broadcast(item_seeds)

    hits = _generate_seeds(
        docs.select("row_key", _words().alias("words")), "position"
    ).join(item_seeds, "seed")
    shift = col("position") - col("item_position")
    alignments = materialize(
        hits.select("row_key", "item", "length", shift.alias("shift")).distinct()
    )
    per_document = alignments.groupBy("row_key").agg(
        collect_list(struct("item", "length", "shift")).alias("hits")
    )
    if alignments.count() <= broadcast_rows:
        per_document = broadcast(per_document)

    suspects = docs.join(per_document, "row_key").select(
        "row_key", "doc_id", "hits", _words().alias("words")
    )
    facing = transform(
        _positions(col("length")),
        lambda position: get("words", position + col("shift")),
    )
    aligned = suspects.select("row_key", "doc_id", "words", inline("hits"))
    compared = aligned.select(
        "row_key", "doc_id", "item", "shift", facing.alias("facing")
    ).join(items, "item")
    overlaps = compared.select(
        "row_key",
        "doc_id",
        "item_id",
        inline(_find_overlap_span(col("facing"), col("words"))),
    )
    return overlaps.distinct()


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``contaminated``, the ``n_items`` it overlaps and its ``longest_overlap``.

    The last counts agreeing words. Odd rows are treated as by :func:`find_overlaps`; each repeat is returned.
    """
    overlaps = find_overlaps(docs, benchmark, broadcast_rows)
    totals = overlaps.groupBy("row_key").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("agreeing").alias("longest_overlap"),
    )
    keyed = docs.select("doc_id", row_key(docs).alias("row_key"))
    return keyed.join(
        broadcast_if_small(materialize(totals), broadcast_rows), "row_key", "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("n_items", "longest_overlap")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which :func:`find_overlaps` finds nothing."""
    found = materialize(
        find_overlaps(docs, benchmark, broadcast_rows).select("row_key").distinct()
    )
    return docs.join(
        broadcast_if_small(found, broadcast_rows),
        row_key(docs) == found.row_key,
        "left_anti",
    )


def _words() -> Column:
    return array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), "")


def _positions(length: Column) -> Column:
    return when(length > 0, sequence(lit(0), length - 1))


def _generate_seeds(texts: DataFrame, position: str) -> DataFrame:
    """A ``seed`` for each mask at each position of ``words`` where it fits, in one generated loop."""
    others = texts.drop("words").columns
    hashed = texts.select(
        *others, transform("words", lambda word: xxhash64(word)).alias("hashes")
    )
    placed = hashed.select("*", explode(_positions(size("hashes"))).alias(position))

    def seed(mask: str) -> Column:
        kept = [
            get("hashes", col(position) + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        return when(
            col(position) + len(mask) <= size("hashes"),
            xxhash64(lit(int(mask, 2)), *kept),
        )

    seeds = placed.select(
        *others, position, explode(array(*map(seed, SEED_MASKS))).alias("seed")
    )
    return seeds.filter(col("seed").isNotNull())


def _find_overlap_span(facing: Column, item: Column) -> Column:
    """An array with the stretch of the alignment that dense windows cover, or an empty one."""
    others = least(size(item), lit(MIN_MATCHING_WORDS)) - 1

    def of_agreeing(positions: Column) -> Column:
        def is_dense(rank: Column) -> Column:
            return get(positions, rank + others) - get(positions, rank) < WINDOW_WORDS

        def stretch(dense: Column) -> Column:
            first = array_min(dense)
            last = array_max(dense) + others
            start = get(positions, first)
            end = get(positions, last) + 1
            found = struct(
                (col("shift") + start).alias("start_word"),
                (col("shift") + end).alias("end_word"),
                (last - first + 1).alias("agreeing"),
                (end - start - (last - first + 1)).alias("substituted"),
            )
            return when(size(dense) > 0, array(found)).otherwise(array())

        return let(F.filter(_positions(size(positions) - others), is_dense), stretch)

    return let(
        F.filter(_positions(size(item)), lambda at: get(facing, at) == get(item, at)),
        of_agreeing,
    )
