"""Near-duplicate embedding detection, using cross-polytope LSH for candidates and exact cosine similarity for links.

Exact duplicates collapse into one node. Only bucket ids are shuffled at first, and a vector is then sent only to the
buckets where it collides with another. A pair that collides in several buckets is counted in the first, which each
tile determines from the two vectors' bucket ids. Links are therefore counted and reduced to a spanning forest without
being materialized as rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)

from tablon.llm.arrays import to_list_array, mix64, component_roots
from tablon.llm.cross_polytope import CrossPolytope, probes_bucket, unit_rows
from tablon.llm.tasks import Columns, map_batches, store
from tablon.llm.tiles import compare_in_tiles
from tablon.operators.components import add_component_id

VECTORS_PER_PART = 512

_HASH_BATCH_SIZE = 1024


def group_similar_vectors(
    embeddings: DataFrame,
    cosine: float = 0.98,
    miss_rate: float = 1e-4,
    vectors_per_part: int = VECTORS_PER_PART,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with equal labels and cosine similarity of at least ``cosine``.

    Returns ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (smallest id in the connected
    component) and ``kept`` (whether the row has that id) for each row. Pairs below ``cosine`` are never linked. A pair
    at the threshold is missed with probability about ``miss_rate`` at any table size, and closer pairs far less often.

    Rows with a null label, or a vector that is null, zero or has a null or non-finite element, are never linked, nor
    are vectors of different dimensions. Duplicate rows link to each other. A row with a null id links as usual, but
    never supplies the component id and is not kept. Empty input returns no rows.
    """
    hash_parts = [F.hex(xxhash64(lit(seed), "label", "embedding")) for seed in range(2)]
    content_hash = when(_is_comparable(), concat_ws(":", *hash_parts)).alias("content")
    keyed = embeddings.select("vec_id", "embedding", "label", content_hash)
    valid = keyed.filter(col("content").isNotNull())
    deduplicated = valid.groupBy("content").agg(
        first("embedding").alias("embedding"),
        first(xxhash64("label", size("embedding"))).alias("scope"),
        count("*").alias("copies"),
        F.min("vec_id").alias("least_id"),
    )
    nodes = store(deduplicated.withColumn("node", monotonically_increasing_id()))

    index = CrossPolytope.tuned(nodes.count(), cosine, miss_rate)
    verify = partial(_verify_candidates, index, cosine)
    collisions = _find_bucket_collisions(
        nodes.select("node", "embedding", "scope", "copies"), index, vectors_per_part
    )
    matches = store(
        compare_in_tiles(collisions, verify, "node bigint, root bigint, links bigint")
    )

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    forest = matches.select(col("node").alias("src"), col("root").alias("dst"))
    grouped = store(
        add_component_id(
            nodes.drop("embedding").join(degrees, "node", "left"),
            "node",
            forest,
            "component",
        )
    )
    min_ids = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    per_content = grouped.join(store(min_ids), "component").select(
        "content", n_links.alias("n_links"), "component_id"
    )
    linked = valid.join(per_content, "content").select(
        "vec_id", "n_links", "component_id"
    )
    invalid = keyed.filter(col("content").isNull()).select("vec_id", lit(0), "vec_id")
    return linked.union(invalid).withColumn(
        "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
    )


def _is_comparable() -> Column:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _find_bucket_collisions(
    nodes: DataFrame, index: CrossPolytope, vectors_per_part: int
) -> DataFrame:
    """Return each node with all its ``buckets``, once per ``slot`` in which it collides with another node."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            dimensions = batch["embedding"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                dimension_batch = batch.filter(dimensions == dimension)
                for start in range(0, len(dimension_batch), _HASH_BATCH_SIZE):
                    sub_batch = dimension_batch.slice(start, _HASH_BATCH_SIZE)
                    bucket_ids = index.buckets(_unit_vectors(sub_batch)).reshape(
                        len(sub_batch), -1
                    )
                    scoped_ids = mix64(
                        bucket_ids ^ sub_batch["scope"].to_numpy()[:, None]
                    ).view(np.int64)
                    buckets = to_list_array(
                        scoped_ids.ravel(), np.full(len(sub_batch), scoped_ids.shape[1])
                    )
                    yield {name: sub_batch[name] for name in sub_batch.column_names} | {
                        "buckets": buckets
                    }

    hashed = store(
        map_batches(
            nodes, assign_buckets, f"{nodes.schema.toDDL()}, buckets array<bigint>"
        )
    )
    entries = hashed.select("node", posexplode("buckets").alias("slot", "bucket"))
    is_primary = col("slot") % index.probes == 0
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("queries"), count_if(is_primary).alias("targets")
    )
    shared_buckets = bucket_sizes.filter(
        (col("queries") > 1) & (col("targets") > 0)
    ).select(
        "bucket",
        ceil(col("queries") / vectors_per_part).alias("query_parts"),
        ceil(col("targets") / vectors_per_part).alias("target_parts"),
    )
    collisions = entries.join(store(shared_buckets), "bucket").join(hashed, "node")
    return collisions.withColumns({"is_query": lit(True), "is_target": is_primary})


def _verify_candidates(
    index: CrossPolytope,
    cosine: float,
    tile: pa.RecordBatch,
    queries: np.ndarray,
    targets: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return each matched node's linked row count and local component root, skipping pairs counted in other tiles."""
    node, copies, scope = (
        tile[name].to_numpy() for name in ("node", "copies", "scope")
    )
    vectors = _unit_vectors(tile)
    query_indices, target_indices = np.nonzero(
        vectors[queries] @ vectors[targets].T >= cosine
    )
    edges = np.stack([queries[query_indices], targets[target_indices]])
    edges = edges[
        :, (node[edges[0]] != node[edges[1]]) & (scope[edges[0]] == scope[edges[1]])
    ]

    buckets = (
        tile["buckets"]
        .flatten()
        .to_numpy()
        .reshape(len(tile), index.tables, index.probes)
    )
    current_table = tile["slot"][0].as_py() // index.probes
    for table in range(current_table + 1):
        src_buckets = buckets[edges[0], table]
        dst_buckets = buckets[edges[1], table]
        if table < current_table:
            is_duplicate = probes_bucket(src_buckets, dst_buckets) | probes_bucket(
                dst_buckets, src_buckets
            )
        else:
            is_duplicate = probes_bucket(dst_buckets, src_buckets) & (
                node[edges[0]] > node[edges[1]]
            )
        edges = edges[:, ~is_duplicate]

    links = np.bincount(edges.ravel(), copies[edges[::-1].ravel()], len(tile)).astype(
        np.int64
    )
    linked = np.flatnonzero(links)
    return {
        "node": node[linked],
        "root": node[component_roots(len(tile), edges)[linked]],
        "links": links[linked],
    }


def _unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return unit_rows(
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
