"""Valuation models for properties, vehicles and holiday lets. IDs, phone numbers and owners are never features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    log,
    log1p,
    substring,
    transform,
    try_subtract,
    when,
    year,
)

from tablon.functions.domains import OPERATIONS
from tablon.functions.numbers import positive_or_null, safe_divide
from tablon.functions.text import parse_amenities, folded, normalize_name
from tablon.functions.utc import utc_date
from tablon.models.pricing import (
    PriceModel,
    fit_and_predict,
    build_input_columns,
    train_and_evaluate,
)
from tablon.models.training import is_held_out
from tablon.operators.quantiles import compute_exact_quantiles
from tablon.scratch import materialize, resolve_output_folder
from tablon.session import create_empty_df
from tablon.sinks.versioned import publish
from tablon.sources.adverts import current_adverts
from tablon.sources.exports import get_current_listings
from tablon.sources.tables import read_table

_BREAKDOWN_SCHEMA = (
    "advert_id bigint, operation string, price double, base_value double, city_factor double, "
    "neighborhood_factor double, feature_factors array<struct<name: string, factor: double>>, value double"
)


def build_property_examples(sightings_df: DataFrame) -> DataFrame:
    """Return the model inputs and price for each property advert for sale or rent with a positive area."""
    held_out = is_held_out("advert_id").alias("held_out")
    input_cols = _build_property_inputs(col("operation"))
    return _get_properties_with_area(sightings_df).select(
        "advert_id", "operation", held_out, _price(), *input_cols
    )


def build_vehicle_examples(sightings_df: DataFrame) -> DataFrame:
    """Return the model inputs and price for each vehicle advert."""
    source_cols = (
        "vertical",
        "category",
        "brand",
        "model",
        "made_year",
        "mileage_km",
        "wear",
        "price",
    )
    age = _null_if_out_of_range(_age("made_year"), 0, 60)
    mileage = _null_if_out_of_range(col("mileage_km"), 0, 2_000_000)
    input_cols = build_input_columns(
        numbers={"age": age, "log age": log1p(age), "mileage": mileage / 100_000},
        categories={"category": folded("category"), "wear": folded("wear")},
        tags=None,
        broad_group=normalize_name("brand"),
        fine_group=normalize_name("model"),
    )
    vehicles_df = current_adverts(sightings_df, *source_cols).filter(
        col("vertical") == "vehicle"
    )
    return vehicles_df.select(
        "advert_id", is_held_out("advert_id").alias("held_out"), _price(), *input_cols
    )


def build_holiday_let_examples(exports_df: DataFrame) -> DataFrame:
    """Return the model inputs and price for each holiday listing with a nightly rate."""
    numeric_cols = ("person_capacity", "bedrooms", "beds", "bathrooms")
    categorical_cols = ("room_type_category", "space_type")
    input_cols = build_input_columns(
        numbers={
            name: log1p(_null_if_out_of_range(col(name), 0, 100))
            for name in numeric_cols
        },
        categories={name: folded(name) for name in categorical_cols},
        tags=parse_amenities(),
        broad_group=normalize_name("city"),
        fine_group=normalize_name("neighborhood"),
    )
    return (
        get_current_listings(
            exports_df,
            *numeric_cols,
            *categorical_cols,
            "preview_amenities",
            "city",
            "neighborhood",
            "rate_type",
            "price",
        )
        .filter(col("rate_type") == "nightly")
        .select(
            "id",
            substring("id", -1, 1).isin("0", "5").alias("held_out"),
            _price(),
            *input_cols,
        )
    )


def estimate_portfolio_values(sightings_df: DataFrame, output_dir: str) -> DataFrame:
    """Estimate each advertiser's sale and rental portfolio values and median ratio of asking to predicted price.

    Every advert is valued as if it were for sale, using a model trained only on sale prices.
    """
    is_for_sale = col("operation") == "BUY"
    input_cols = _build_property_inputs(lit("BUY"))
    properties_df = _get_properties_with_area(sightings_df).select(
        "advertiser_id", "operation", _price(), *input_cols
    )
    predictions_df, _ = fit_and_predict(properties_df, is_for_sale, output_dir)
    return compute_exact_quantiles(
        predictions_df.dropna(subset="advertiser_id").withColumn(
            "asking", when(is_for_sale, safe_divide("price", "predicted"))
        ),
        ["advertiser_id"],
        "asking",
        {"asking_ratio": 0.5},
        count_if(is_for_sale).alias("sale_adverts"),
        count_if(~is_for_sale).alias("rent_adverts"),
        F.sum(when(is_for_sale, col("predicted")).otherwise(0.0)).alias("sale_value"),
        F.sum(when(~is_for_sale, col("predicted")).otherwise(0.0)).alias(
            "rented_value"
        ),
    )


def compute_value_breakdowns(sightings_df: DataFrame) -> DataFrame:
    """Decompose each predicted property value into a base value (type, size, age) times location and feature factors.

    Returns an empty DataFrame if there are no priced adverts to train on.
    """
    examples_df = materialize(build_property_examples(sightings_df))
    priced_df = examples_df.dropna(subset="price")
    if priced_df.isEmpty():
        return create_empty_df(sightings_df.sparkSession, _BREAKDOWN_SCHEMA)
    model = PriceModel.fit(priced_df)
    return model.explain(examples_df).select(
        "advert_id",
        "operation",
        "price",
        col("base").alias("base_value"),
        col("broad_factor").alias("city_factor"),
        col("fine_factor").alias("neighborhood_factor"),
        col("tag_factors").alias("feature_factors"),
        col("predicted").alias("value"),
    )


def _get_properties_with_area(sightings_df: DataFrame) -> DataFrame:
    feature_cols = (
        "unit_type",
        "area_m2",
        "rooms",
        "bathrooms",
        "built_year",
        "features",
        "city",
        "neighborhood",
    )
    adverts_df = current_adverts(
        sightings_df, "advertiser_id", "operation", "price", *feature_cols
    )
    return adverts_df.filter(col("operation").isin(*OPERATIONS) & (col("area_m2") > 0))


def _build_property_inputs(operation: Column) -> list[Column]:
    log_area = log("area_m2")
    return build_input_columns(
        numbers={
            "area": log_area,
            "rented area": when(operation == "RENT", log_area).otherwise(0.0),
            "rooms": log1p(_null_if_out_of_range(col("rooms"), 0, 100)),
            "bathrooms": log1p(_null_if_out_of_range(col("bathrooms"), 0, 100)),
            "age": _null_if_out_of_range(_age("built_year"), -5, 200) / 100,
        },
        categories={
            "operation": operation,
            "kind": concat_ws(" ", operation, folded("unit_type")),
        },
        tags=transform("features", folded),
        broad_group=normalize_name("city"),
        fine_group=normalize_name("neighborhood"),
    )


def _price() -> Column:
    return positive_or_null("price").cast("double").alias("price")


def _age(year_col: str) -> Column:
    return try_subtract(year(utc_date("seen_at")), year_col)


def _null_if_out_of_range(value: Column, lower_bound: int, upper_bound: int) -> Column:
    """Return ``value`` if it is within the inclusive bounds, otherwise null."""
    return when(value.between(lower_bound, upper_bound), value)


def property_valuation_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sale price and rent model on location and property features, and score the property adverts."""
    examples_df = build_property_examples(
        read_table(spark, data_dir, "property_adverts")
    )
    return train_and_evaluate(
        examples_df, resolve_output_folder(spark, output), baseline_by=["operation"]
    )


def explained_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each predicted property value into city, neighbourhood and per-feature contributions."""
    return compute_value_breakdowns(read_table(spark, data_dir, "property_adverts"))


def vehicle_valuation_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a used-vehicle price model on make and model, age, mileage and wear, and score every vehicle advert."""
    examples_df = build_vehicle_examples(read_table(spark, data_dir, "used_adverts"))
    return train_and_evaluate(examples_df, resolve_output_folder(spark, output))


def nightly_rate_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a nightly rate model on location, room type, size and amenities, and score the holiday listings."""
    examples_df = build_holiday_let_examples(
        read_table(spark, data_dir, "listing_exports")
    )
    return train_and_evaluate(examples_df, resolve_output_folder(spark, output))


def advertiser_value_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each advertiser's property portfolio value and publish the result as ``value_profiles``."""
    output_dir = resolve_output_folder(spark, output)
    profiles_df = estimate_portfolio_values(
        read_table(spark, data_dir, "property_adverts"), output_dir
    )
    return publish(profiles_df, output_dir, "value_profiles")
