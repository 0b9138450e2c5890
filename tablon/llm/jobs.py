"""Job entry points for the corpus operators. Each takes ``(spark, data_dir)`` and processes its full input table.

Jobs that train a model hold out and flag one fold of the documents, so their output can also be used for evaluation.
"""

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    unix_seconds,
)

from tablon.llm.archive import ContentArchive
from tablon.llm.corpus import held_out, read_corpus
from tablon.llm.decontamination import contamination_report
from tablon.llm.embedding_dedup import group_similar_vectors
from tablon.llm.jaccard_join import cluster_with_link_counts
from tablon.llm.kneser_ney import fit_ngram_model, score_texts
from tablon.llm.language_id import fit_language_model, identify_languages
from tablon.llm.packing import tokenize_and_split, pack_pieces
from tablon.llm.pseudonyms import pseudonymize
from tablon.llm.secret_scan import find_secrets
from tablon.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tablon.llm.warc import extract_page_metadata
from tablon.scratch import resolve_output_folder

PUBLIC_KEY = "tablon"
TOKENIZER_FILE = "word_bpe_49k.json"


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document.

    ``spans`` lists every match as ``kind:start:end``. ``base_sha256`` hashes the spans found by the fixed patterns.
    A span covers the full pattern match, so an assignment's span starts at the keyword.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(
        read_corpus(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token training sequences and compute the CRC-32 of each piece's token ids."""
    pieces = tokenize_and_split(
        read_corpus(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_path(),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def default_tokenizer_path() -> str:
    """Return the path to :data:`TOKENIZER_FILE` in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or its folder in TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model trained on 75% of the documents."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", held_out(4, 2)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.98, keeping one per group."""
    return group_similar_vectors(read_corpus(spark, data_dir, "embeddings"))


def pseudonymous_documents(
    spark: SparkSession, data_dir: str, key: str = PUBLIC_KEY
) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms.

    Anyone can reverse pseudonyms generated with the default key, so pass a secret key for real data.
    """
    docs = pseudonymize(read_corpus(spark, data_dir, "documents"), key)
    return docs.select(
        "doc_id", "text", size("pii").cast("bigint").alias("n_pii"), "pii"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some of its words replaced."""
    return contamination_report(
        *(read_corpus(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the pages as WARC records in a content-addressed archive and return the metadata read back from it."""
    archive = ContentArchive(spark, resolve_output_folder(spark, output))
    pages = read_corpus(spark, data_dir, "pages")
    latest_mtime = (
        pages.select(F.max(unix_seconds("_metadata.file_modification_time"))).first()[0]
        or 0
    )
    archive.add_pages(
        pages,
        f"{datetime.fromtimestamp(latest_mtime, timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
    )
    return extract_page_metadata(archive.records())


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Kneser-Ney trigram model trained on 90% of the documents."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", held_out(10, 0)
    )
    model = fit_ngram_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate toxic spans, using a model trained on 75% of the documents."""
    scored = score_toxicity(
        read_corpus(spark, data_dir, "documents"),
        train_corpus_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", "predicted", "toxic_spans"
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the held-out 25%."""
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out(4, 2))
    return fit_toxicity_model(read_corpus(spark, data_dir, "documents"), labels)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75.

    ``n_links`` is the number of other rows that match the row directly at this threshold.
    """
    return cluster_with_link_counts(read_corpus(spark, data_dir, "documents")).drop(
        "row_key"
    )


JOBS = {
    job.__name__: job
    for job in (
        scan_secrets,
        pack_documents,
        document_languages,
        similar_embeddings,
        pseudonymous_documents,
        benchmark_contamination,
        archive_pages,
        document_perplexity,
        document_toxicity,
        near_duplicate_documents,
    )
}
