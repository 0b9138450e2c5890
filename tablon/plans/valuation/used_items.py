"""Valuation and depreciation of used vehicles and goods."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    first,
    inline,
    lit,
    log,
    regr_intercept,
    regr_slope,
    struct,
    try_subtract,
    unix_date,
    when,
    year,
)

from tablon.functions.numbers import positive_or_null, safe_divide, snap_to_zero
from tablon.functions.utc import utc_date
from tablon.operators.groups import join_group_values
from tablon.operators.quantiles import compute_exact_quantiles
from tablon.operators.trimming import summarize_without_outliers
from tablon.scratch import materialize
from tablon.sources.adverts import (
    MODEL_KEY,
    current_adverts,
    get_first_sightings,
    normalize_brand_and_model,
)
from tablon.sources.tables import read_table

MODEL_YEAR_KEY = (*MODEL_KEY, "made_year")

# Grouping levels for appraisals in fallback order, most specific first.
APPRAISAL_BASES = {
    "model_year": MODEL_YEAR_KEY,
    "model": MODEL_KEY,
    "brand": ("brand",),
}
MIN_COMPARABLES = 5
LOOKBACK_DAYS = 90
MAX_AGE_YEARS = 40


def appraise_items(
    sightings: DataFrame, least_evidence: int = MIN_COMPARABLES
) -> DataFrame:
    """Appraise each advert at the median price of the most specific group with enough priced adverts."""

    def build_group_key(basis: str) -> Column:
        keys = [
            when(lit(key in APPRAISAL_BASES[basis]), col(key)).alias(key)
            for key in MODEL_YEAR_KEY
        ]
        return struct(lit(basis).alias("basis"), *keys)

    adverts = materialize(_get_current_items(sightings).drop("seen_at"))
    group_prices = adverts.select(
        inline(array(*map(build_group_key, APPRAISAL_BASES))), "price"
    ).filter((col("basis") != "model_year") | col("made_year").isNotNull())
    price_count = count("price").alias("comparables")
    medians = compute_exact_quantiles(
        group_prices,
        ["basis", *MODEL_YEAR_KEY],
        "price",
        {"appraisal": 0.5},
        price_count,
    )
    medians = medians.filter(col("comparables") >= least_evidence)

    for basis, keys in APPRAISAL_BASES.items():
        appraisal = struct("basis", "comparables", "appraisal").alias(f"by_{basis}")
        adverts = join_group_values(
            adverts,
            medians.filter(col("basis") == basis).select(*keys, appraisal),
            keys,
        )
    best_match = coalesce(*[f"by_{basis}" for basis in APPRAISAL_BASES])
    return (
        adverts.withColumn("closest", best_match)
        .select(
            "advert_id",
            "closest.*",
            safe_divide("price", "closest.appraisal").alias("ratio"),
        )
        .fillna({"basis": "none", "comparables": 0})
    )


def compare_initial_prices(
    sightings: DataFrame, market_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compare each advert's initial price with the trailing mean initial price for its model and year."""
    initial_prices = (
        normalize_brand_and_model(
            get_first_sightings(sightings, *MODEL_YEAR_KEY, "price")
        )
        .filter(col("price") > 0)
        .withColumn("launch_day", utc_date("seen_at"))
    )
    # The window runs over daily aggregates, so even a popular model's partition has at most one row per day.
    prior_window = (
        Window.partitionBy(*MODEL_YEAR_KEY)
        .orderBy(unix_date("launch_day"))
        .rangeBetween(-market_days, -1)
    )
    market_adverts = F.sum("adverts").over(prior_window)
    market_stats = (
        initial_prices.groupBy(*MODEL_YEAR_KEY, "launch_day")
        .agg(count("*").alias("adverts"), F.sum("price").alias("total"))
        .select(
            *MODEL_YEAR_KEY,
            "launch_day",
            coalesce(market_adverts, lit(0)).alias("market_adverts"),
            safe_divide(F.sum("total").over(prior_window), market_adverts).alias(
                "market_price"
            ),
        )
    )
    return join_group_values(
        initial_prices, market_stats, [*MODEL_YEAR_KEY, "launch_day"]
    ).select(
        "advert_id",
        "launch_day",
        "price",
        "market_adverts",
        "market_price",
        safe_divide("price", "market_price").alias("ratio"),
    )


def estimate_yearly_depreciation(sightings: DataFrame) -> DataFrame:
    """Estimate each model's annual depreciation by least squares, in euros and as a value retention rate."""
    price = col("price").cast("double")
    age = col("age").cast("double")
    regression_exprs = {
        "euros_per_year": regr_slope(price, age),
        "price_when_new": regr_intercept(price, age),
        "yearly_retention": exp(regr_slope(log(price), age)),
    }
    ages_differ = F.min(age) < F.max(age)
    return (
        _get_priced_items_with_age(sightings)
        .groupBy(*MODEL_KEY)
        .agg(
            count("*").alias("adverts"),
            *[
                when(ages_differ, snap_to_zero(expr)).alias(name)
                for name, expr in regression_exprs.items()
            ],
        )
    )


def compute_resale_curves(sightings: DataFrame) -> DataFrame:
    """Compute the median price per model and age, and its ratio to the median at the model's lowest age."""
    items = _get_priced_items_with_age(sightings)
    medians = compute_exact_quantiles(
        items,
        [*MODEL_KEY, "age"],
        "price",
        {"median_price": 0.5},
        count("*").alias("adverts"),
    )
    # Window partitions are small: each model has one row per year of age.
    age_window = Window.partitionBy(*MODEL_KEY).orderBy("age")
    base_age, base_price = (
        first(name).over(age_window) for name in ("age", "median_price")
    )
    return medians.withColumns(
        {"base_age": base_age, "retained": safe_divide("median_price", base_price)}
    )


def summarize_prices_without_outliers(sightings: DataFrame) -> DataFrame:
    """Compute the price range and mean per model and year after iteratively removing outliers."""
    summary = summarize_without_outliers(
        _get_current_items(sightings), MODEL_YEAR_KEY, "price"
    )
    column_mapping = {
        "total": "adverts",
        "kept": "kept",
        "trimmings": "rounds",
        "low": "low_price",
        "high": "high_price",
        "mean": "reference_price",
    }
    return summary.select(
        *MODEL_YEAR_KEY, *[col(old).alias(new) for old, new in column_mapping.items()]
    )


def _get_current_items(sightings: DataFrame) -> DataFrame:
    """Return current adverts that have a model, with non-positive prices set to null."""
    return normalize_brand_and_model(
        current_adverts(sightings, *MODEL_YEAR_KEY, "price")
    ).withColumn("price", positive_or_null("price"))


def _get_priced_items_with_age(sightings: DataFrame) -> DataFrame:
    items = _get_current_items(sightings).withColumn(
        "age", try_subtract(year(utc_date("seen_at")), "made_year")
    )
    return items.filter(col("price").isNotNull() & col("age").between(0, MAX_AGE_YEARS))


def used_item_appraisal(
    spark: SparkSession, data_dir: str, least_evidence: int = MIN_COMPARABLES
) -> DataFrame:
    """Appraise each used item by model and year, falling back to model and then brand."""
    return appraise_items(read_table(spark, data_dir, "used_adverts"), least_evidence)


def launch_price_check(
    spark: SparkSession, data_dir: str, market_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compare each used item's initial price with the point-in-time market price."""
    return compare_initial_prices(
        read_table(spark, data_dir, "used_adverts"), market_days
    )


def depreciation_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual depreciation of each model."""
    return estimate_yearly_depreciation(read_table(spark, data_dir, "used_adverts"))


def depreciation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's median price and share of value retained by age."""
    return compute_resale_curves(read_table(spark, data_dir, "used_adverts"))


def trimmed_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a reference price per model and year, excluding outliers such as bait prices and typos."""
    return summarize_prices_without_outliers(
        read_table(spark, data_dir, "used_adverts")
    )
