"""Shared training utilities: holdout split, feature hashing, model paths and classifier training."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, pmod, when, xxhash64

from tablon.scratch import materialize
from tablon.sinks.versioned import publish


def is_held_out(id_col: str) -> Column:
    """Return whether a row is held out for evaluation. The split is deterministic: IDs divisible by 5."""
    return col(id_col) % 5 == 0


def hash_term(term: Column, num_buckets: int) -> Column:
    """Hash a term from an open vocabulary to a bucket ID, returned as a string.

    A ``CountVectorizer`` over these IDs has one feature per occupied bucket. No term is dropped, the model stays
    small for small vocabularies, and its size is bounded for large ones.
    """
    return pmod(xxhash64(term), lit(num_buckets)).cast("string")


def new_model_path(output_dir: str) -> str:
    """Return a unique model path that sorts chronologically, so earlier models are never overwritten."""
    return f"{output_dir}/models/{datetime.now(timezone.utc):%Y-%m-%d_%H-%M-%S}-{uuid.uuid4().hex[:8]}"


def train_and_score_classifier(
    examples_df: DataFrame,
    neutral_inputs: dict[str, Column],
    feature_stages: Sequence[Transformer],
    probability_col: str,
    output_dir: str,
) -> DataFrame:
    """Train a classifier for the boolean ``label`` on examples that are not ``held_out``, and score all examples.

    ``feature_stages`` build the ``features`` vector from the input columns. ``neutral_inputs`` maps each input
    column to an uninformative value. One neutral example per class is added so that training succeeds even on
    single-class or unlabelled data. The model is saved and reloaded before scoring. Scores are published as
    ``predictions`` and the held-out ROC AUC as ``quality``.
    """
    examples_df = materialize(examples_df)
    labelled_df = examples_df.filter(col("label").isNotNull() & ~col("held_out"))
    neutral_df = examples_df.sparkSession.range(2, numPartitions=1).select(
        *neutral_inputs.values(), col("id").cast("double")
    )
    training_df = labelled_df.select(
        *neutral_inputs, col("label").cast("double").alias("target")
    ).union(neutral_df)

    classifier = LogisticRegression(
        labelCol="target", regParam=0.001, standardization=False, maxIter=30, tol=1e-3
    )
    model_path = new_model_path(output_dir)
    Pipeline(stages=[*feature_stages, classifier]).fit(training_df).save(model_path)

    scored_df = PipelineModel.load(model_path).transform(examples_df)
    passthrough_cols = [
        name for name in examples_df.columns if name not in neutral_inputs
    ]
    predictions_df = publish(
        scored_df.select(
            *passthrough_cols, vector_to_array("probability")[1].alias(probability_col)
        ),
        output_dir,
        "predictions",
    )
    publish(
        _compute_holdout_metrics(predictions_df, probability_col).withColumn(
            "model", lit(model_path)
        ),
        output_dir,
        "quality",
    )
    return predictions_df


def _compute_holdout_metrics(
    predictions_df: DataFrame, probability_col: str
) -> DataFrame:
    labelled_df = predictions_df.filter(col("label").isNotNull())
    holdout_df = labelled_df.filter("held_out").select(
        probability_col, col("label").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        holdout_df
    )
    has_both_labels = bool_or(col("held_out") & col("label")) & bool_or(
        col("held_out") & ~col("label")
    )
    return labelled_df.agg(
        count_if(~col("held_out")).alias("training_rows"),
        count_if("held_out").alias("held_out_rows"),
        when(has_both_labels, auc).alias("area_under_roc"),
    )
