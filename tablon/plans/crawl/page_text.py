"""Text field extraction from stored HTML pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablon.functions.html import extract_first_text, extract_tags
from tablon.sources.tables import read_documents

SELECTORS = {"title": "title", "heading": "article h1", "advert_text": "div.ad"}


def extract_page_texts(pages: DataFrame, selectors: Mapping[str, str]) -> DataFrame:
    """Extract the text of each CSS selector's first match on each page, with one column per selector."""
    page_tags = pages.select(
        "page_id", extract_tags("html", selectors.values()).alias("tags")
    )
    return page_tags.select(
        "page_id",
        *[
            extract_first_text("tags", css).alias(name)
            for name, css in selectors.items()
        ]
    )


def page_first_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, the article's heading and the first advert from each stored page."""
    return extract_page_texts(read_documents(spark, data_dir, "pages"), SELECTORS)
