"""Compare advertised income with declared income.

An advert does not prove that a transaction took place, and a phone number does not prove identity, so the
output is a list for manual review, not a determination of wrongdoing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, year

from tablon.functions.contacts import DEMO_SALT, hash_identifier
from tablon.operators.groups import get_latest_per_key
from tablon.sinks.versioned import publish
from tablon.sources.adverts import current_adverts, normalize_contacts
from tablon.sources.tables import read_table, read_tables

TOLERANCE_PCT = 10

_INCOME_KEY = ("contact", "tax_year", "income_kind")
_MONEY_TYPE = "decimal(24,2)"


def compute_advertised_income(
    property_observations: DataFrame, used_observations: DataFrame
) -> DataFrame:
    """Sum annualized rents and used-item prices per contact, publication year and income kind."""
    columns = ("phone", "price", "published_on")
    rents = (
        current_adverts(property_observations, *columns, "operation")
        .filter(col("operation") == "RENT")
        .select(*columns, lit("RENT").alias("income_kind"), lit(12).alias("payments"))
    )
    sales = current_adverts(used_observations, *columns).select(
        *columns, lit("SALE"), lit(1)
    )
    return (
        normalize_contacts(
            rents.union(sales).filter(
                (col("price") > 0) & col("published_on").isNotNull()
            )
        )
        .withColumn("tax_year", year("published_on"))
        .groupBy(*_INCOME_KEY)
        .agg(
            F.sum(col("price") * col("payments")).cast(_MONEY_TYPE).alias("advertised")
        )
    )


def compute_declared_income(declarations: DataFrame) -> DataFrame:
    """Sum declared income per contact, tax year and income kind, excluding declarations superseded by an amendment."""
    latest = get_latest_per_key(
        declarations,
        ["taxpayer_id", "tax_year", "income_kind"],
        ["filed_at", "declaration_id"],
    )
    return (
        normalize_contacts(latest)
        .groupBy(*_INCOME_KEY)
        .agg(F.sum("amount").cast(_MONEY_TYPE).alias("declared"))
    )


def find_income_discrepancies(
    advertised: DataFrame, declared: DataFrame, tolerance_pct: int, salt: str
) -> DataFrame:
    """Return advertised incomes that are ``undeclared``, or declared ``under`` or ``over`` beyond the tolerance."""
    finding = (
        when(col("declared").isNull(), "undeclared")
        .when(
            col("declared") * 100 < col("advertised") * (100 - tolerance_pct), "under"
        )
        .when(col("declared") * 100 > col("advertised") * (100 + tolerance_pct), "over")
    )
    return (
        advertised.join(declared, list(_INCOME_KEY), "left")
        .withColumns({"contact": hash_identifier("contact", salt), "finding": finding})
        .withColumnRenamed("contact", "contact_key")
        .filter(col("finding").isNotNull())
    )


def declaration_gaps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance_pct: int = TOLERANCE_PCT,
    salt: str = DEMO_SALT,
) -> DataFrame:
    """Compare advertised rents and sales with tax declarations, and write the discrepancies to ``review_list``."""
    advertised = compute_advertised_income(
        *read_tables(spark, data_dir, "property_adverts", "used_adverts")
    )
    declared = compute_declared_income(read_table(spark, data_dir, "tax_declarations"))
    return publish(
        find_income_discrepancies(advertised, declared, tolerance_pct, salt),
        output,
        "review_list",
    )
