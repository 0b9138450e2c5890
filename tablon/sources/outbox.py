"""The outbox queue of advert documents pending delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, try_validate_utf8


def advert_text() -> Column:
    """Return ``advert_json``, falling back to ``advert_bytes`` decoded as UTF-8 (null if missing or invalid)."""
    return coalesce(
        "advert_json", try_validate_utf8(col("advert_bytes").cast("string"))
    )


def select_advert_texts(outbox: DataFrame) -> DataFrame:
    """Select ``run_id``, ``seq`` and the document ``text`` of each row."""
    return outbox.select("run_id", "seq", advert_text().alias("text"))


def filter_rows_without_text(outbox: DataFrame) -> DataFrame:
    """Return the original rows that have no readable document and so cannot be batched."""
    return outbox.filter(col("advert_json").isNull() & advert_text().isNull())
