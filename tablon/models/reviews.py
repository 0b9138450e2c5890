"""Sentiment classification and topic modelling for review text."""

import numpy as np
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
)

from tablon.functions.text import terms
from tablon.models.topics import fit_topics, infer_topic_shares
from tablon.models.training import train_and_score_classifier, is_held_out, hash_term
from tablon.scratch import materialize, resolve_output_folder
from tablon.session import create_empty_df
from tablon.sinks.versioned import publish
from tablon.sources.reviews import deduplicate_reviews, is_favourable
from tablon.sources.tables import read_table

STOP_WORD_LANGUAGES = ("spanish", "english")

_PHRASE_BUCKETS = 2**16
# Bounds the size of the topic-word matrix, which has one column per hashed word.
_WORD_BUCKETS = 2**18
_LDA_ITERATIONS = 20
# Just above the optimizer's lower bound of 1, to favour few topics per review and few words per topic.
_CONCENTRATION = 1.01
_WORDS_PER_LABEL = 6
_TOPIC_SCHEMA = (
    "establishment_id bigint, topic int, top_terms string, reviews bigint, share double"
)


def score_sentiment(reviews_df: DataFrame, output_dir: str) -> DataFrame:
    """Train a classifier and predict the probability that each review with non-empty text is positive.

    Features include bigrams as well as unigrams to capture negations such as "nada limpio" ("not clean at all").
    """
    bigrams = transform(
        "words", lambda word, index: concat_ws(" ", get("words", index - 1), word)
    )
    examples_df = (
        deduplicate_reviews(
            reviews_df.filter(col("text") != ""), "text", is_favourable().alias("label")
        )
        .withColumn("words", terms("text", min_length=1))
        .withColumns(
            {
                "held_out": is_held_out("review_id"),
                "phrases": array_union("words", bigrams),
            }
        )
        .drop("text", "words")
    )
    feature_stages = [
        HashingTF(
            inputCol="phrases",
            outputCol="phrase_vector",
            numFeatures=_PHRASE_BUCKETS,
            binary=True,
        ),
        Normalizer(inputCol="phrase_vector", outputCol="features"),
    ]
    return train_and_score_classifier(
        examples_df,
        {"phrases": array().cast("array<string>")},
        feature_stages,
        "p_positive",
        output_dir,
    )


def compute_topic_distributions(reviews_df: DataFrame, topics: int) -> DataFrame:
    """Return the top terms and mean ``share`` of each topic in each establishment's reviews.

    Topics are fitted with latent Dirichlet allocation, using the full corpus in every iteration. ``reviews`` counts
    the establishment's reviews that are non-empty after stop word removal. Shares sum to 1 per establishment.
    """
    stop_words = [
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    texts_df = deduplicate_reviews(
        reviews_df.filter(col("text") != ""), "establishment_id", "text"
    )
    remover = StopWordsRemover(
        inputCol="terms", outputCol="words", stopWords=stop_words, caseSensitive=True
    )
    tokenized_df = remover.transform(
        texts_df.select("establishment_id", terms("text").alias("terms"))
    ).drop("terms")

    hashed_df = materialize(
        tokenized_df.withColumn("buckets", transform("words", _hash_word))
    )
    docs_df = hashed_df.filter(size("buckets") > 0).select(
        "establishment_id", col("buckets").alias("words")
    )
    if docs_df.isEmpty():
        return create_empty_df(reviews_df.sparkSession, _TOPIC_SCHEMA)
    model = fit_topics(docs_df, topics, _LDA_ITERATIONS, _CONCENTRATION)
    labels = lit(_build_topic_labels(model.counts.T, model.vocabulary, hashed_df))
    shares_df = materialize(
        infer_topic_shares(docs_df, model)
        .select("establishment_id", posexplode("shares").alias("topic", "share"))
        .groupBy("establishment_id", "topic")
        .agg(count("*").alias("reviews"), avg("share").alias("share"))
    )
    return shares_df.select(
        "establishment_id",
        "topic",
        labels[col("topic")].alias("top_terms"),
        "reviews",
        "share",
    )


def _hash_word(word: Column) -> Column:
    return hash_term(word, _WORD_BUCKETS).cast("int")


def _build_topic_labels(
    weights: np.ndarray, vocabulary: np.ndarray, reviews_df: DataFrame
) -> list[str]:
    """Label each topic with the most frequent word in each of its top hash buckets.

    ``weights`` has shape (buckets, topics). Buckets common to all topics are downweighted.
    """
    relevance = weights * weights / weights.sum(axis=1, keepdims=True)
    top_buckets = vocabulary[np.argsort(-relevance, axis=0)[:_WORDS_PER_LABEL]].T
    words_df = reviews_df.select(explode("words").alias("word")).withColumn(
        "bucket", _hash_word(col("word"))
    )
    counts_df = (
        words_df.filter(col("bucket").isin(top_buckets.ravel().tolist()))
        .groupBy("bucket", "word")
        .count()
    )
    word_by_bucket = dict(
        counts_df.groupBy("bucket")
        .agg(max_by("word", struct("count", "word")))
        .collect()
    )
    return [
        ", ".join(word_by_bucket[bucket] for bucket in topic_buckets)
        for topic_buckets in top_buckets
    ]


def review_topics(
    spark: SparkSession, data_dir: str, output: str | None = None, topics: int = 8
) -> DataFrame:
    """Fit review topics and publish each establishment's topic distribution as ``establishment_topics``."""
    return publish(
        compute_topic_distributions(read_table(spark, data_dir, "reviews"), topics),
        output,
        "establishment_topics",
    )


def review_sentiment_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on rated reviews, then score both rated and unrated reviews."""
    return score_sentiment(
        read_table(spark, data_dir, "reviews"), resolve_output_folder(spark, output)
    )
