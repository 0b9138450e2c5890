"""Term analysis of review text. A term is at least four consecutive letters, which excludes most stop words."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    sort_array,
    struct,
    transform,
)

from tablon.functions.numbers import safe_divide
from tablon.functions.text import terms
from tablon.operators.groups import join_group_values, get_top_k_per_group
from tablon.sources.reviews import deduplicate_reviews, is_favourable
from tablon.sources.tables import read_table

MIN_BAD_REVIEWS = 3


def find_frequent_terms(reviews: DataFrame, top: int) -> DataFrame:
    """Return each establishment's ``top`` terms by frequency, with the number of reviews containing each term."""

    def flag_first_occurrence(term: Column, index: Column) -> Column:
        # Each review's terms are sorted, so a term is a first occurrence if it differs from the previous element.
        return struct(
            term.alias("term"),
            (~term.eqNullSafe(get("terms", index - 1))).alias("is_first"),
        )

    term_counts = (
        deduplicate_reviews(reviews, "establishment_id", "text")
        .withColumn("terms", sort_array(terms("text")))
        .select("establishment_id", inline(transform("terms", flag_first_occurrence)))
        .groupBy("establishment_id", "term")
        .agg(count("*").alias("mentions"), count_if("is_first").alias("reviews"))
    )
    ranked = get_top_k_per_group(
        term_counts, ["establishment_id"], [desc("mentions"), "term"], top, "term_rank"
    )
    return ranked.select("establishment_id", "term_rank", "term", "mentions", "reviews")


def find_bad_review_terms(
    reviews: DataFrame, top: int, min_bad_reviews: int = MIN_BAD_REVIEWS
) -> DataFrame:
    """Return the ``top`` terms by lift for each kind of establishment.

    Lift is the smoothed share of bad reviews containing the term divided by the same share of good reviews.
    """
    is_good = col("good")
    rated = deduplicate_reviews(
        reviews, "kind", "text", is_favourable().alias("good")
    ).filter(is_good.isNotNull())
    totals = rated.groupBy("kind").agg(
        count_if(~is_good).alias("all_bad"), count_if(is_good).alias("all_good")
    )
    term_counts = (
        rated.select(
            "kind", "good", explode(array_distinct(terms("text"))).alias("term")
        )
        .groupBy("kind", "term")
        .agg(
            count_if(~is_good).alias("bad_reviews"),
            count_if(is_good).alias("good_reviews"),
        )
        .filter(col("bad_reviews") >= min_bad_reviews)
    )
    smoothed_bad = col("bad_reviews") + 1
    smoothed_good = col("good_reviews") + 1
    # The totals cancel out when ranking within a kind, and 26 decimal places distinguish any two unequal ratios.
    odds = smoothed_bad.cast("decimal(38,26)") / smoothed_good
    ranked = get_top_k_per_group(
        term_counts, ["kind"], [odds.desc(), "term"], top, "term_rank"
    )
    lift = safe_divide(
        safe_divide(smoothed_bad, col("all_bad") + 2),
        safe_divide(smoothed_good, col("all_good") + 2),
    )
    return join_group_values(ranked, totals, ["kind"]).select(
        "kind", "term_rank", "term", "bad_reviews", "good_reviews", lift.alias("lift")
    )


def review_top_terms(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Find the most frequent terms in each establishment's reviews."""
    return find_frequent_terms(read_table(spark, data_dir, "reviews"), top)


def complaint_terms(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Find the terms most associated with bad reviews for each kind of establishment."""
    return find_bad_review_terms(read_table(spark, data_dir, "reviews"), top)
