"""Log-linear price model for adverts, combining feature coefficients with location or brand effects.

Log price is a linear function of the features plus the effects of a broad group (city, brand) and a fine group
nested within it (neighbourhood, model). Group cardinality grows with the data, so group effects are stored in a
table rather than as coefficients. Effects of groups and free-text tags are shrunk towards zero when they have few
observations. Tags are hashed separately from categories, and neither has a minimum frequency.
Rows with large residuals are downweighted to limit the influence of outliers such as bait prices.
"""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tablon.models.training import new_model_path, hash_term
from tablon.operators.groups import join_group_values
from tablon.scratch import cached, materialize
from tablon.sinks.versioned import publish

logger = logging.getLogger(__name__)

INPUT_COLUMNS = ("numbers", "traits", "tags", "broad_group", "fine_group")

_HASH_BUCKETS = 2**20
# Feature limit for the single-pass normal equation solver, whose cost is quadratic in the number of features.
# Above it, L-BFGS converges to the same optimum.
_MAX_NORMAL_SOLVER_FEATURES = 1024
# Scale up numeric and categorical features so the L2 penalty that shrinks rare tags barely affects them.
_UNREGULARIZED_SCALE = 10.0
# Pseudo-count: each group or tag effect is estimated as if it had this many extra rows with zero effect.
_SHRINKAGE_ROWS = 1.0
# The log-price residual at which a row's weight is halved, for each reweighting iteration.
_HALF_WEIGHT_ERRORS = (1.0, 0.4)
_LOG_PRICE_RANGE = (-5.0, 25.0)


def build_input_columns(
    numbers: Mapping[str, Column],
    categories: Mapping[str, Column],
    tags: Column | None,
    broad_group: Column,
    fine_group: Column,
) -> list[Column]:
    """Build :data:`INPUT_COLUMNS`. Any input may be null; null numbers add a missing-value indicator to ``traits``."""
    traits = array(
        *[concat_ws("=", lit(name), value) for name, value in categories.items()],
        *[when(value.isNull(), f"no {name}") for name, value in numbers.items()],
    )
    empty_tags = array().cast("array<string>")
    return [
        array(
            *[coalesce(value.cast("double"), lit(0.0)) for value in numbers.values()]
        ).alias("numbers"),
        array_compact(traits).alias("traits"),
        (
            empty_tags if tags is None else coalesce(array_compact(tags), empty_tags)
        ).alias("tags"),
        broad_group.alias("broad_group"),
        fine_group.alias("fine_group"),
    ]


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model, consisting of a regression pipeline and a table of group effects."""

    pipeline: PipelineModel
    effects: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> "PriceModel":
        """Learn from at least one row with :data:`INPUTS` and a positive ``price``."""
        prepared_df = _prepare_features(
            training_df.select(*INPUT_COLUMNS, log("price").alias("log_price"))
        )
        encoder = _fit_encoder(prepared_df)
        num_features = len(encoder.stages[-1].getScalingVec())

        with ExitStack() as cache_stack:
            encoded_df = encoder.transform(prepared_df).select(
                "features", "log_price", "broad_group", "fine_group"
            )
            weighted_df = encoded_df.withColumns(
                {"effect": lit(0.0), "weight": lit(1.0)}
            )
            for half_weight_error in _HALF_WEIGHT_ERRORS:
                weighted_df = cache_stack.enter_context(cached(weighted_df))
                regression = _fit_ridge(
                    weighted_df.withColumn("target", col("log_price") - col("effect")),
                    num_features,
                )
                residual = col("log_price") - col("prediction") - col("effect")
                weight = 1 / (1 + (residual / half_weight_error) ** 4)
                effects_df = materialize(
                    _compute_group_effects(
                        regression.transform(weighted_df).withColumn("weight", weight)
                    )
                )
                rescored_df = regression.transform(
                    _add_group_effects(
                        weighted_df.select(encoded_df.columns), effects_df
                    )
                )
                weighted_df = rescored_df.withColumn("weight", weight).drop(
                    "prediction"
                )
        return cls(PipelineModel([*encoder.stages, regression]), effects_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a model written by :meth:`save`."""
        return cls(
            PipelineModel.load(f"{path}/pipeline"),
            spark.read.parquet(f"{path}/effects"),
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(f"{path}/pipeline")
        self.effects.write.parquet(f"{path}/effects")

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace :data:`INPUT_COLUMNS` with the ``predicted`` price, which is always finite and positive."""
        return self._score(df)

    def explain(self, df: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but also decompose each prediction into a ``base`` price and multiplicative factors.

        The factors are ``broad_factor``, ``fine_factor`` and ``tag_factors``, an array of (``name``, ``factor``).
        """
        vectorizer_model, *_, regression = self.pipeline.stages
        factor_by_bucket = np.ones(_HASH_BUCKETS)
        for term, coefficient in zip(
            vectorizer_model.vocabulary, regression.coefficients.toArray()
        ):
            if term.isdigit():
                factor_by_bucket[int(term)] = np.exp(coefficient)

        @arrow_udf("array<double>")
        def lookup_factors(buckets: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                buckets.offsets, factor_by_bucket[buckets.values.to_numpy()]
            )

        tags = sort_array(array_distinct("tags"))
        tag_factors = lookup_factors(
            transform(tags, lambda tag: hash_term(tag, _HASH_BUCKETS).cast("int"))
        )
        named_factors = zip_with(
            tags,
            tag_factors,
            lambda name, factor: struct(name.alias("name"), factor.alias("factor")),
        )
        factors_df = self._score(
            df,
            exp("broad_effect").alias("broad_factor"),
            exp("fine_effect").alias("fine_factor"),
            named_factors.alias("tag_factors"),
        )
        group_factor = col("broad_factor") * col("fine_factor")
        total_factor = aggregate(
            "tag_factors.factor", group_factor, lambda product, factor: product * factor
        )
        return factors_df.withColumn("base", col("predicted") / total_factor)

    def _score(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        scored_df = _add_group_effects(
            self.pipeline.transform(_prepare_features(df)), self.effects
        )
        min_log_price, max_log_price = map(lit, _LOG_PRICE_RANGE)
        predicted = exp(
            least(
                greatest(col("prediction") + col("effect"), min_log_price),
                max_log_price,
            )
        )
        passthrough_cols = [name for name in df.columns if name not in INPUT_COLUMNS]
        return scored_df.select(
            *passthrough_cols, predicted.alias("predicted"), *extra_cols
        )


def fit_and_predict(
    df: DataFrame, is_training: Column, output_dir: str
) -> tuple[DataFrame, str | None]:
    """Fit on the priced rows matching ``is_training``, then save and reload the model and score all rows.

    Returns the predictions and the model path. With no training rows, the path is None and all predictions are 1.
    """
    df = materialize(df)
    training_df = df.filter(is_training & col("price").isNotNull())
    if training_df.isEmpty():
        logger.warning(
            "there are no priced examples to learn from, so all predictions are 1"
        )
        return df.drop(*INPUT_COLUMNS).withColumn("predicted", lit(1.0)), None
    model_path = new_model_path(output_dir)
    PriceModel.fit(training_df).save(model_path)
    return PriceModel.load(df.sparkSession, model_path).predict(df), model_path


def train_and_evaluate(
    df: DataFrame, output_dir: str, baseline_by: Sequence[str] = ()
) -> DataFrame:
    """Train on rows that are not ``held_out``, then publish and return ``predictions`` for all rows.

    Also publishes ``quality``, with the held-out median relative error of the model and of a baseline that
    predicts the training median, grouped by ``baseline_by`` if given.
    """
    scored_df, model_path = fit_and_predict(df, ~col("held_out"), output_dir)
    predictions_df = publish(
        scored_df.withColumn("residual", col("price") - col("predicted")),
        output_dir,
        "predictions",
    )
    metrics_df = _compute_holdout_errors(predictions_df, baseline_by).withColumn(
        "model", lit(model_path).cast("string")
    )
    publish(metrics_df, output_dir, "quality")
    return predictions_df


def _prepare_features(df: DataFrame) -> DataFrame:
    """Add ``number_vector`` and ``terms``, the hashed traits and tags. Trait hashes are prefixed with ``t``."""
    trait_terms = transform(
        "traits", lambda trait: concat(lit("t"), hash_term(trait, _HASH_BUCKETS))
    )
    tag_terms = transform("tags", lambda tag: hash_term(tag, _HASH_BUCKETS))
    return df.withColumns(
        {
            "number_vector": array_to_vector("numbers"),
            "terms": concat(trait_terms, tag_terms),
        }
    )


def _fit_encoder(df: DataFrame) -> PipelineModel:
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="term_vector",
        vocabSize=2 * _HASH_BUCKETS,
        binary=True,
    )
    vectorizer_model = vectorizer.fit(df)
    scales = [
        1.0 if term.isdigit() else _UNREGULARIZED_SCALE
        for term in vectorizer_model.vocabulary
    ]
    scales += [_UNREGULARIZED_SCALE] * df.select(size("numbers")).first()[0]
    assembler = VectorAssembler(
        inputCols=["term_vector", "number_vector"], outputCol="unscaled"
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(scales), inputCol="unscaled", outputCol="features"
    )
    return PipelineModel([vectorizer_model, assembler, scaler])


def _fit_ridge(df: DataFrame, num_features: int) -> LinearRegressionModel:
    """Fit a weighted ridge regression, undoing Spark's penalty scaling by total weight and target stddev."""
    target, weight = col("target"), col("weight")
    total_weight, weighted_sum, weighted_sum_sq = df.agg(
        *(F.sum(weight * target**power) for power in range(3))
    ).first()
    target_stddev = (
        max(weighted_sum_sq / total_weight - (weighted_sum / total_weight) ** 2, 0.0)
        ** 0.5
    )
    return LinearRegression(
        labelCol="target",
        weightCol="weight",
        solver="normal" if num_features <= _MAX_NORMAL_SOLVER_FEATURES else "l-bfgs",
        regParam=_SHRINKAGE_ROWS * target_stddev / total_weight,
        standardization=False,
        maxIter=200,
        tol=1e-8,
    ).fit(df)


def _compute_group_effects(scored_df: DataFrame) -> DataFrame:
    """Return one row per fine group with its broad group's effect and its own additional effect."""
    weighted_residual = (col("log_price") - col("prediction")) * col("weight")
    fine_totals_df = scored_df.groupBy("broad_group", "fine_group").agg(
        F.sum("weight").alias("weight"), F.sum(weighted_residual).alias("unexplained")
    )
    broad_effects_df = fine_totals_df.groupBy("broad_group").agg(
        (F.sum("unexplained") / (F.sum("weight") + _SHRINKAGE_ROWS)).alias(
            "broad_effect"
        )
    )
    fine_effect = (col("unexplained") - col("broad_effect") * col("weight")) / (
        col("weight") + _SHRINKAGE_ROWS
    )
    return join_group_values(fine_totals_df, broad_effects_df, ["broad_group"]).select(
        "broad_group", "fine_group", "broad_effect", fine_effect.alias("fine_effect")
    )


def _add_group_effects(df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Add ``broad_effect``, ``fine_effect`` and their sum ``effect``. Groups unseen in training default to zero."""
    broad_effects_df = effects_df.groupBy("broad_group").agg(
        F.max("broad_effect").alias("broad_effect")
    )
    joined_df = join_group_values(
        join_group_values(df, broad_effects_df, ["broad_group"]),
        effects_df.drop("broad_effect"),
        ["broad_group", "fine_group"],
    )
    total_effect = col("broad_effect") + col("fine_effect")
    return joined_df.fillna(0.0, ["broad_effect", "fine_effect"]).withColumn(
        "effect", total_effect
    )


def _compute_holdout_errors(
    predictions_df: DataFrame, baseline_by: Sequence[str]
) -> DataFrame:
    priced_df = predictions_df.filter(col("price").isNotNull())
    training_df = priced_df.filter(~col("held_out"))
    medians_df = training_df.groupBy(*baseline_by).agg(
        percentile_approx("price", 0.5).alias("median")
    )
    with_baseline_df = (
        join_group_values(priced_df, medians_df, baseline_by)
        if baseline_by
        else priced_df.withColumn("median", medians_df.scalar())
    )

    def median_relative_error(prediction_col: str) -> Column:
        return percentile_approx(
            when(col("held_out"), F.abs(col(prediction_col) / col("price") - 1)), 0.5
        )

    return with_baseline_df.agg(
        count_if(~col("held_out")).alias("training_rows"),
        count_if("held_out").alias("held_out_rows"),
        median_relative_error("predicted").alias("model_error"),
        median_relative_error("median").alias("baseline_error"),
    )
