"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. Its result is written as Parquet to the shared folder and
read back, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tablon.llm.corpus import read_corpus
from tablon.llm.decontamination import drop_contaminated
from tablon.llm.jaccard_join import drop_near_duplicates
from tablon.llm.jobs import default_tokenizer_path, train_corpus_toxicity_model
from tablon.llm.packing import tokenize_and_split, pack_pieces
from tablon.llm.secret_scan import redact_secrets
from tablon.llm.tasks import store
from tablon.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words are never duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the affected rows. No rows are dropped."""
    redacted_df = redact_secrets(docs.select(struct("*").alias("row"), "text"))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces into sequences. A null or empty text yields only the end token."""
    return pack_pieces(tokenize_and_split(docs, default_tokenizer_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces. Empty input yields no rows."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
