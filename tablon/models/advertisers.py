"""Advertiser classification (professional or private) and segmentation by offer counts."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    log,
    log1p,
    pmod,
    when,
)

from tablon.functions.text import folded, terms
from tablon.models.training import train_and_score_classifier, is_held_out
from tablon.scratch import materialize, resolve_output_folder
from tablon.sinks.versioned import publish
from tablon.sources.adverts import current_adverts
from tablon.sources.tables import read_table, read_tables

OFFER_COUNT_COLUMNS = ("for_sale", "for_rent", "vehicles", "goods")

# Words are hashed into this many buckets, which bounds the vocabulary of even the largest advertiser.
_WORD_BUCKETS = 4096
_DISTINCT_COUNT_COLUMNS = ("city", "unit_type", "portal")
_POINTS_PER_TASK = 20_000


def build_advertiser_examples(sightings: DataFrame) -> DataFrame:
    """Build per-advertiser count and word features, labelled true if any portal lists it as professional."""
    adverts = current_adverts(
        sightings,
        "advertiser_id",
        "advertiser_type",
        "description",
        *_DISTINCT_COUNT_COLUMNS,
    )
    adverts = adverts.filter(col("advertiser_id").isNotNull())
    label = when(col("advertiser_type") == "professional", True).when(
        col("advertiser_type") == "private", False
    )
    profiles = adverts.groupBy("advertiser_id").agg(
        count("*").alias("adverts"),
        bool_or(label).alias("label"),
        is_held_out("advertiser_id").alias("held_out"),
        log(count("*")).alias("volume"),
        *[
            log1p(count_distinct(folded(name))).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ],
    )
    hashed_terms = (
        adverts.select(
            "advertiser_id", explode(terms("description", min_length=2)).alias("term")
        )
        .groupBy("advertiser_id")
        .agg(collect_set(pmod(F.hash("term"), lit(_WORD_BUCKETS))).alias("words"))
    )
    return profiles.join(hashed_terms, "advertiser_id", "left").withColumn(
        "words", coalesce("words", array())
    )


def score_advertisers(sightings: DataFrame, folder: str) -> DataFrame:
    """Train a classifier and predict the probability that each advertiser is a professional."""
    numeric_columns = ["volume", *_DISTINCT_COUNT_COLUMNS]
    defaults = {
        "words": array().cast("array<int>"),
        **{name: lit(0.0) for name in numeric_columns},
    }
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="word_vector",
            numFeatures=4 * _WORD_BUCKETS,
            binary=True,
        ),
        Normalizer(inputCol="word_vector", outputCol="wording"),
        VectorAssembler(inputCols=[*numeric_columns, "wording"], outputCol="features"),
    ]
    return train_and_score_classifier(
        build_advertiser_examples(sightings), defaults, stages, "p_professional", folder
    )


def count_offers(property_sightings: DataFrame, used_sightings: DataFrame) -> DataFrame:
    """Count each advertiser's current adverts in the four categories of :data:`OFFER_COUNT_COLUMNS`."""
    property_adverts = current_adverts(property_sightings, "advertiser_id", "operation")
    used_adverts = current_adverts(used_sightings, "advertiser_id", "vertical")
    operation = col("operation")
    vertical = col("vertical")
    conditions = (
        operation == "BUY",
        operation == "RENT",
        vertical == "vehicle",
        vertical == "goods",
    )
    return (
        property_adverts.unionByName(used_adverts, allowMissingColumns=True)
        .filter(col("advertiser_id").isNotNull())
        .groupBy("advertiser_id")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in zip(OFFER_COUNT_COLUMNS, conditions)
            ]
        )
    )


def add_segment(advertisers: DataFrame, segments: int) -> DataFrame:
    """Add a ``segment`` column by running k-means on the log-transformed offer counts.

    Most advertisers share the same few counts, so distinct points are clustered, weighted by frequency. They are
    partitioned and sorted deterministically first, so the seeded initialization is reproducible on any Spark cluster.
    """
    point = array_to_vector(array(*[log1p(name) for name in OFFER_COUNT_COLUMNS]))
    advertisers = materialize(advertisers)
    frequencies = advertisers.groupBy(*OFFER_COUNT_COLUMNS).count()
    n_partitions = math.ceil(frequencies.count() / _POINTS_PER_TASK)
    if n_partitions == 0:
        return advertisers.withColumn("segment", lit(0))
    points = (
        frequencies.repartition(n_partitions, *OFFER_COUNT_COLUMNS)
        .sortWithinPartitions(*OFFER_COUNT_COLUMNS)
        .withColumn("point", point)
    )
    # The default solver fails if there are fewer distinct points than segments.
    k_means = KMeans(
        featuresCol="point",
        weightCol="count",
        predictionCol="segment",
        k=segments,
        solver="row",
        seed=1,
    )
    return (
        k_means.fit(points)
        .transform(advertisers.withColumn("point", point))
        .drop("point")
    )


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's advertiser count and centroid, the mean of ln(1 + count) per offer category."""
    centroid = [avg(log1p(name)).alias(name) for name in OFFER_COUNT_COLUMNS]
    return segmented.groupBy("segment").agg(count("*").alias("advertisers"), *centroid)


def professional_advertiser_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and apply a professional/private classifier, for portals that do not report the advertiser type."""
    return score_advertisers(
        read_table(spark, data_dir, "property_adverts"),
        resolve_output_folder(spark, output),
    )


def advertiser_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, segments: int = 6
) -> DataFrame:
    """Segment advertisers by offer category and volume, and publish the centroids as ``segment_centres``."""
    counts = count_offers(
        *read_tables(spark, data_dir, "property_adverts", "used_adverts")
    )
    segmented = add_segment(counts, segments)
    publish(segment_centres(segmented), output, "segment_centres")
    return segmented
