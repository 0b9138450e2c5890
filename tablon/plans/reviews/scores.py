"""Establishment review scores: peer rankings and monthly trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    month,
    struct,
    year,
)

from tablon.functions.numbers import safe_divide
from tablon.functions.utc import utc_month
from tablon.operators.groups import join_group_values
from tablon.operators.ordered import OrderedGroups
from tablon.operators.running import sum_preceding
from tablon.scratch import materialize
from tablon.sources.reviews import deduplicate_reviews, is_favourable, valid_score
from tablon.sources.tables import read_table

PEER_GROUP_KEY = ("kind", "city")
PRIOR_MONTHS = 3


def compute_establishment_scores(reviews: DataFrame) -> DataFrame:
    """Compute each establishment's review count, mean score, negative share and rank within its kind and city."""
    scored_count = count(valid_score())
    summaries = materialize(
        deduplicate_reviews(
            reviews, "establishment_id", *PEER_GROUP_KEY, "posted_at", "score"
        )
        .groupBy("establishment_id")
        .agg(
            *[
                max_by(name, struct("posted_at", "review_id")).alias(name)
                for name in PEER_GROUP_KEY
            ],
            count("*").alias("reviews"),
            scored_count.alias("scored"),
            safe_divide(F.sum(valid_score()), scored_count).alias("mean_score"),
            safe_divide(count_if(~is_favourable()), scored_count).alias(
                "negative_share"
            ),
        )
    )
    score_counts = (
        summaries.dropna(subset="mean_score")
        .groupBy(*PEER_GROUP_KEY, "mean_score")
        .count()
    )
    ranks = (
        OrderedGroups.of(
            score_counts.withColumn("best_first", -col("mean_score")),
            PEER_GROUP_KEY,
            ["best_first"],
        )
        .with_running(better=sum_preceding(col("count")))
        .rows()
        .select(
            *PEER_GROUP_KEY,
            "mean_score",
            (col("better") + 1).cast("int").alias("peer_rank"),
        )
    )
    return join_group_values(summaries, ranks, [*PEER_GROUP_KEY, "mean_score"])


def compute_monthly_scores(
    reviews: DataFrame, prior_months: int = PRIOR_MONTHS
) -> DataFrame:
    """Compute each establishment's monthly mean score and its mean over the preceding calendar months."""
    monthly_totals = (
        deduplicate_reviews(
            reviews.filter(valid_score().isNotNull()),
            "establishment_id",
            "posted_at",
            "score",
        )
        .groupBy("establishment_id", utc_month("posted_at").alias("month"))
        .agg(count("*").alias("reviews"), F.sum("score").alias("points"))
    )
    month_index = year("month") * 12 + month("month")
    prior_window = (
        Window.partitionBy("establishment_id")
        .orderBy(month_index)
        .rangeBetween(-prior_months, -1)
    )
    prior_reviews = F.sum("reviews").over(prior_window)
    return monthly_totals.select(
        "establishment_id",
        "month",
        "reviews",
        safe_divide("points", "reviews").alias("mean_score"),
        coalesce(prior_reviews, lit(0)).alias("prior_reviews"),
        safe_divide(F.sum("points").over(prior_window), prior_reviews).alias(
            "prior_mean"
        ),
    )


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each establishment's reviews and rank it within its peer group."""
    return compute_establishment_scores(read_table(spark, data_dir, "reviews"))


def review_score_trend(
    spark: SparkSession, data_dir: str, prior_months: int = PRIOR_MONTHS
) -> DataFrame:
    """Compare each establishment's monthly score with its trailing mean to detect declines early."""
    return compute_monthly_scores(read_table(spark, data_dir, "reviews"), prior_months)
