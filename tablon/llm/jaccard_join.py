"""An exact Jaccard self-join on word shingles, using a token-group matrix (after Li, Yu and Koudas, "LES3", 2021).

Similar sets are partitioned into groups by MinHash, and the matrix holds the union of each group's tokens.
A set's overlap with that union is an upper bound on its overlap with any member. Each set is therefore compared
exactly only with the members of its own group and of the few others that pass this bound. Poor partitioning affects
runtime, but never recall. Links (matching pairs) are counted or reduced to spanning forests locally in each tile.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablon.llm.arrays import (
    mix64,
    segment_ids,
    component_roots,
    run_lengths,
    run_starts,
)
from tablon.llm.corpus import row_key, unique_column_name
from tablon.llm.shingles import (
    summarize_shingle_sets,
    find_shared_tokens,
    argsort_tokens,
)
from tablon.llm.tasks import store
from tablon.llm.tiles import compare_in_tiles
from tablon.operators.components import connected_components, add_component_id
from tablon.operators.groups import join_group_values

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SETS_PER_PART = 512

_SET_KEY_COLUMNS = ["set_key", "size"]
# A set of up to this many tokens takes one slot in a part of a group; a larger set takes proportionally more.
_TOKENS_PER_SLOT = 1024
_COLUMN_BATCH_SIZE = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    sets_per_part: int = SETS_PER_PART,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A set holds the distinct ``shingle_size``-word shingles
    of the full ``text``, or a single shingle of all its words if there are fewer. Each output row has ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its connected component), ``row_key``, and ``kept``, which
    flags the document that represents its cluster.

    A null or blank text has no shingles and forms its own cluster. The threshold is inclusive. Duplicate rows are
    all returned, and rows that share only an id are distinct documents. A row with a null id links as usual, but never
    supplies a cluster id and is kept only if no row in its cluster has an id. Empty input returns no rows.
    """
    rows, sets = _build_shingle_sets(docs, shingle_size, percent)
    return _assign_clusters(
        rows, sets, store(_build_edges(sets, percent, sets_per_part))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`cluster_near_duplicates` cluster, preserving all columns."""
    key_col = unique_column_name(docs, "row_key")
    row_num_col = unique_column_name(docs, "copy")
    kept_keys = store(
        cluster_near_duplicates(docs, shingle_size, percent)
        .filter("kept")
        .select(col("row_key").alias(key_col))
    )
    numbered = docs.withColumn(key_col, row_key(docs)).withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    )
    return (
        numbered.filter(col(row_num_col) == 1)
        .join(kept_keys.distinct(), key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def count_links(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    sets_per_part: int = SETS_PER_PART,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_links`` (number of other rows linked directly) and maximum link ``similarity``.

    Links and edge cases follow :func:`cluster_near_duplicates`. Duplicate rows link to each other, and a row without
    links has a null similarity. Exact duplicates add no comparisons, but the distinct sets in a large group of near
    duplicates must be compared pairwise, in tiles of bounded size. Clustering alone avoids this all-pairs comparison.
    """
    rows, sets = _build_shingle_sets(docs, shingle_size, percent)
    link_counts, _ = _compute_link_counts_and_edges(rows, sets, percent, sets_per_part)
    return link_counts.select("doc_id", "n_links", "similarity")


def cluster_with_link_counts(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    sets_per_part: int = SETS_PER_PART,
) -> DataFrame:
    """Return the output of :func:`cluster_near_duplicates` with the ``n_links`` column from :func:`count_links`.

    Link counting and clustering share the same comparisons, so the join runs only once.
    """
    rows, sets = _build_shingle_sets(docs, shingle_size, percent)
    link_counts, edges = _compute_link_counts_and_edges(
        rows, sets, percent, sets_per_part
    )
    return _assign_clusters(
        store(link_counts.drop("similarity")), sets, edges, "n_links"
    )


def _assign_clusters(
    rows: DataFrame, sets: DataFrame, edges: DataFrame, *extra_cols: str
) -> DataFrame:
    """Assign each row to a cluster using the connected components of ``edges``, passing ``extra_cols`` through."""
    components = connected_components(edges)

    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    nonempty_rows = rows.filter(col("size") > 0)
    set_components = sets.select(*_SET_KEY_COLUMNS, "node").join(components, "node")
    per_set = store(
        nonempty_rows.groupBy(_SET_KEY_COLUMNS)
        .agg(F.min(sort_key).alias("first_copy"))
        .join(set_components, _SET_KEY_COLUMNS, "left")
    )
    clustered_sets = per_set.filter(col("component").isNotNull())
    per_cluster = store(
        clustered_sets.groupBy("component").agg(F.min("first_copy").alias("first"))
    )
    representatives = clustered_sets.join(per_cluster, "component").select(
        *_SET_KEY_COLUMNS, "first"
    )
    representatives = representatives.union(
        per_set.filter(col("component").isNull()).select(
            *_SET_KEY_COLUMNS, "first_copy"
        )
    )
    return (
        nonempty_rows.join(representatives, _SET_KEY_COLUMNS)
        .unionByName(rows.filter(col("size") == 0).withColumn("first", sort_key))
        .select(
            "doc_id",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
            "row_key",
            (col("first.row_key") == col("row_key")).alias("kept"),
            *extra_cols,
        )
    )


def _compute_link_counts_and_edges(
    rows: DataFrame, sets: DataFrame, percent: int, sets_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``n_links`` and ``similarity``, and node edges with the same connectivity as the links."""
    copy_counts = store(
        rows.filter(col("size") > 0)
        .groupBy(_SET_KEY_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    weighted_sets = sets.join(copy_counts, _SET_KEY_COLUMNS).select(
        "node", "size", "tokens", "copies"
    )
    candidates = _join_bucket_contents(
        _assign_default_roles(_assign_candidate_buckets(sets, percent, sets_per_part)),
        weighted_sets,
    )
    schema = "node bigint, root bigint, links bigint, similarity double"
    tile_results = store(
        compare_in_tiles(candidates, partial(_count_tile_links, percent), schema)
    )
    per_node = tile_results.groupBy("node").agg(
        F.sum("links").alias("links"), F.max("similarity").alias("similarity")
    )
    per_set = copy_counts.join(
        sets.select(*_SET_KEY_COLUMNS, "node").join(per_node, "node"),
        _SET_KEY_COLUMNS,
        "left",
    ).select(
        *_SET_KEY_COLUMNS,
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        when(col("copies") > 1, 1.0).otherwise(col("similarity")).alias("similarity"),
    )
    link_counts = rows.join(store(per_set), _SET_KEY_COLUMNS, "left").fillna(
        0, "n_links"
    )
    return link_counts, tile_results.select("node", "root").toDF("src", "dst")


def _build_shingle_sets(
    docs: DataFrame, shingle_size: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-set mapping and the candidate sets, each with a ``node`` id and its shared tokens."""
    rows, frequent_tokens = summarize_shingle_sets(docs, shingle_size)
    total_size = rows.agg(F.sum("size")).first()[0] or 0
    candidates = find_shared_tokens(
        docs, shingle_size, percent, frequent_tokens, total_size
    )
    return rows, store(candidates.withColumn("node", monotonically_increasing_id()))


def _assign_default_roles(assignments: DataFrame) -> DataFrame:
    """Mark every set in a bucket as a query, and the members of that group as targets."""
    return assignments.withColumns(
        {"is_query": lit(True), "is_target": col("is_member")}
    )


def _join_bucket_contents(roles: DataFrame, node_data: DataFrame) -> DataFrame:
    """Join ``node_data`` to the queries and targets of each bucket with at least two sets."""
    bucket_stats = roles.groupBy("bucket").agg(
        count("*").alias("sets"),
        *(
            _count_parts(col(f"is_{role}")).alias(f"{role}_parts")
            for role in ("query", "target")
        ),
    )
    active_buckets = bucket_stats.filter(
        (col("sets") > 1) & (col("query_parts") > 0) & (col("target_parts") > 0)
    )
    rows = roles.select("node", "bucket", "is_member", "is_query", "is_target")
    return rows.join(store(active_buckets.drop("sets")), "bucket").join(
        node_data, "node"
    )


def _build_edges(sets: DataFrame, percent: int, sets_per_part: int) -> DataFrame:
    """Build node edges (``src``, ``dst``) with the same connected components as the full similarity graph."""
    assignments = _assign_candidate_buckets(sets, percent, sets_per_part)

    def find_edges(roles: DataFrame) -> DataFrame:
        candidates = _join_bucket_contents(
            roles, sets.select("node", "size", "tokens")
        ).drop("is_member")
        return compare_in_tiles(
            candidates, partial(_find_tile_edges, percent), "src bigint, dst bigint"
        )

    central_node = max_by("node", "typicality").alias("centre")
    skewed_buckets = store(
        assignments.groupBy("bucket")
        .agg(_count_parts(lit(True)).alias("parts"), central_node)
        .filter(col("parts") > 1)
    )
    default_roles = _assign_default_roles(assignments)
    if skewed_buckets.isEmpty():
        return find_edges(default_roles)

    # A skewed bucket is mostly one component of near duplicates. Salting it into overlapping slices that all include its
    # most typical set connects that component at linear cost. Its sets then need only be compared with the remaining ones.
    skewed_rows = assignments.join(skewed_buckets, "bucket")
    num_salts = 2 * col("parts")
    hashed_salts = array_distinct(
        array(*(pmod(xxhash64("node", lit(seed)), num_salts) for seed in range(2)))
    )
    salts = when(
        col("node") == col("centre"), sequence(lit(0), num_salts - 1)
    ).otherwise(hashed_salts)
    salted_rows = skewed_rows.withColumn("slice", explode(salts)).withColumn(
        "bucket", xxhash64("bucket", "slice")
    )
    initial_edges = store(
        find_edges(
            salted_rows.withColumns({"is_query": lit(True), "is_target": lit(True)})
        )
    )
    components = store(add_component_id(skewed_rows, "node", initial_edges, "family"))
    largest_components = (
        components.groupBy("bucket", "family")
        .count()
        .groupBy("bucket")
        .agg(max_by("family", "count"))
    )
    in_largest_component = col("family") == col("largest")
    skewed_roles = components.join(
        store(largest_components.toDF("bucket", "largest")), "bucket"
    ).withColumns(
        {
            "is_query": ~in_largest_component,
            "is_target": in_largest_component | col("is_member"),
        }
    )
    roles = default_roles.join(skewed_buckets, "bucket", "left_anti").unionByName(
        skewed_roles.select(default_roles.columns)
    )
    return initial_edges.union(find_edges(store(roles)))


def _assign_candidate_buckets(
    sets: DataFrame, percent: int, sets_per_part: int
) -> DataFrame:
    """Assign each ``node`` to every group (``bucket``) where it may have a link. ``load`` is its fraction of a part."""
    own_buckets = sets.select(
        "node", col("group").alias("bucket"), lit(True).alias("is_member")
    )
    other_buckets = (
        _find_candidate_groups(sets, percent)
        .toDF("node", "bucket")
        .withColumn("is_member", lit(False))
    )
    set_stats = sets.select(
        "node", "size", "typicality", F.size("tokens").cast("bigint").alias("shared")
    )
    assignments = store(own_buckets.union(other_buckets).join(set_stats, "node"))
    with_min_size = join_group_values(
        assignments,
        assignments.groupBy("bucket").agg(F.min("size").alias("smallest")),
        ["bucket"],
    )
    load = greatest(col("size") / _TOKENS_PER_SLOT, lit(1.0)) / sets_per_part
    candidates = with_min_size.filter(_can_meet_threshold(col("shared"), percent))
    return store(
        candidates.select(
            "node", "bucket", "is_member", "typicality", load.alias("load")
        )
    )


def _can_meet_threshold(max_overlap: Column, percent: int) -> Column:
    """Check whether ``max_overlap`` allows a set of ``size`` to link to a set of size ``smallest`` or larger."""
    return 100 * max_overlap >= percent * (
        col("size") + greatest(col("smallest") - max_overlap, lit(0))
    )


def _count_parts(condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("load"))))


def _find_candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Pair each ``node`` with every other ``group`` whose token union overlaps it enough to allow a link.

    A cross-group link only needs to be found once, so the sets of the smaller group probe the larger group.
    """
    group_stats = sets.groupBy("group").agg(
        struct(count("*").alias("sets"), F.min("node").alias("node")).alias("rank"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    group_stats = store(group_stats)
    group_tokens = sets.select(
        "group", "leading", posexplode("tokens").alias("place", "token")
    )
    matrix = store(
        group_tokens.groupBy("group", "token").agg(
            bool_or(col("place") < col("leading")).alias("leads")
        )
    )

    prefixes = sets.select(
        "node", "size", "group", F.slice("tokens", 1, col("leading")).alias("tokens")
    )
    probes = prefixes.join(
        group_stats.select("group", col("rank").alias("own_rank")), "group"
    ).select("node", "size", "own_rank", explode("tokens").alias("token"))
    size, min_size = col("size"), col("smallest")
    length_filter = (100 * col("largest") >= percent * size) & (
        100 * size >= percent * min_size
    )
    prefix_matches = probes.join(
        matrix.filter("leads").join(group_stats, "group"), "token"
    )
    pairs = (
        prefix_matches.filter((col("own_rank") < col("rank")) & length_filter)
        .select("node", "group", "smallest")
        .distinct()
    )

    pairs = store(pairs)
    query_tokens = pairs.join(sets.select("node", "size", "tokens"), "node").withColumn(
        "token", explode("tokens")
    )
    group_unions = matrix.join(pairs.select("group").distinct(), "group", "left_semi")
    overlaps = (
        query_tokens.drop("tokens")
        .join(group_unions, ["group", "token"])
        .groupBy("node", "group", size, min_size)
        .count()
    )
    return overlaps.filter(_can_meet_threshold(col("count"), percent)).select(
        "node", "group"
    )


def _find_tile_edges(
    percent: int, tile: pa.RecordBatch, queries: np.ndarray, targets: np.ndarray
) -> dict[str, np.ndarray]:
    node_ids = tile["node"].to_numpy()
    overlap, union = _intersection_and_union_sizes(tile, queries, targets)
    query_indices, target_indices = np.nonzero(100 * overlap >= percent * union)
    roots = component_roots(
        len(tile), np.stack([queries[query_indices], targets[target_indices]])
    )
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return {"src": node_ids[non_roots], "dst": node_ids[roots[non_roots]]}


def _count_tile_links(
    percent: int, tile: pa.RecordBatch, queries: np.ndarray, targets: np.ndarray
) -> dict[str, np.ndarray]:
    """Count the links of each node in a tile.

    Members are compared in both directions. A non-member is never a target, so its links count for both endpoints.
    """
    node_ids = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    overlap, union = _intersection_and_union_sizes(tile, queries, targets)
    is_link = (100 * overlap >= percent * union) & (
        node_ids[queries, None] != node_ids[targets]
    )
    is_non_member = ~tile["is_member"].to_numpy(False)[queries]
    jaccard = is_link * overlap / union
    endpoints = np.concatenate([queries, targets])
    link_counts = np.concatenate(
        [
            is_link @ copy_counts[targets],
            (copy_counts[queries] * is_non_member) @ is_link,
        ]
    )
    max_similarity = np.concatenate([jaccard.max(axis=1), jaccard.max(axis=0)])
    has_link = np.concatenate([is_link.any(axis=1), is_link.any(axis=0)])
    query_indices, target_indices = np.nonzero(is_link)
    roots = component_roots(
        len(tile), np.stack([queries[query_indices], targets[target_indices]])
    )
    endpoints = endpoints[has_link]
    return {
        "node": node_ids[endpoints],
        "root": node_ids[roots[endpoints]],
        "links": link_counts[has_link],
        "similarity": max_similarity[has_link],
    }


def _intersection_and_union_sizes(
    tile: pa.RecordBatch, queries: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    sizes = tile["size"].to_numpy()
    overlap = _intersection_sizes(tile["tokens"], queries, targets)
    return overlap, sizes[queries, None] + sizes[targets] - overlap


def _intersection_sizes(
    sets: pa.ListArray, queries: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute overlaps by multiplying incidence matrices. Tokens in exactly the same sets share one weighted column."""
    tokens = sets.flatten().to_numpy()
    order = argsort_tokens(tokens)
    set_indices = segment_ids(sets.value_lengths().to_numpy())[order]
    starts = run_starts(tokens[order])
    _, columns, weights = np.unique(
        np.add.reduceat(mix64(set_indices + 1), starts),
        return_inverse=True,
        return_counts=True,
    )
    batch_ids, columns = np.divmod(
        np.repeat(columns, run_lengths(starts, len(order))), _COLUMN_BATCH_SIZE
    )
    sizes = np.zeros((len(queries), len(targets)))
    for batch_id, start in enumerate(range(0, len(weights), _COLUMN_BATCH_SIZE)):
        batch_weights = weights[start : start + _COLUMN_BATCH_SIZE]
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sets), len(batch_weights)))
        incidence[set_indices[in_batch], columns[in_batch]] = 1
        sizes += (incidence[queries] * batch_weights) @ incidence[targets].T
    return sizes
