"""Customer reviews of establishments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


def deduplicate_reviews(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``review_id`` and ``columns`` once per review. Rows that share an id are exact duplicates."""
    return reviews.select("review_id", *columns).distinct()


def valid_score() -> Column:
    """Return the score if it is between 1 and 5 inclusive, otherwise null."""
    return when(col("score").between(1, 5), col("score"))


def is_favourable() -> Column:
    """Return true for a score of 4 or 5, false for 1 or 2, and null otherwise."""
    return when(col("score").isin(4, 5), True).when(col("score").isin(1, 2), False)
