"""HTTP status classification and error rate tiers for crawls."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

OK = 200
NOT_FOUND = 404

# The error statuses that the fetcher recovers from.
HANDLED_ERRORS = (
    400,
    401,
    402,
    403,
    405,
    406,
    407,
    408,
    409,
    410,
    411,
    412,
    413,
    414,
    415,
    416,
    417,
    500,
    501,
    503,
    504,
    505,
)

# Inclusive lower bounds of tiers 2 and 3, as error percentages.
TIER_LIMITS_PCT = (Decimal("0.01"), Decimal("0.04"))
WORST_TIER = 3


def is_ok(status_col: str = "status") -> Column:
    """Return whether the status is 200, the only status whose body contains listings. Never returns null."""
    return col(status_col).eqNullSafe(OK)


def is_error(status_col: str = "status") -> Column:
    """Return whether the status is null (no response) or at least 400. Never returns null."""
    return col(status_col).isNull() | (col(status_col) >= 400)


def is_handled_error(status_col: str = "status") -> Column:
    """Return whether the status is an error that the fetcher recovers from. Never returns null."""
    return coalesce(col(status_col).isin(*HANDLED_ERRORS), lit(False))


def classify_status(status_col: str = "status") -> Column:
    """Classify a status as ``rows``, ``error`` or ``empty`` (redirects and other responses without content)."""
    return (
        when(is_ok(status_col), "rows")
        .when(is_error(status_col), "error")
        .otherwise("empty")
    )


def error_tier(
    errors_col: str,
    requests_col: str,
    limits_pct: tuple[Decimal, Decimal] = TIER_LIMITS_PCT,
) -> Column:
    """Map the error rate to a tier from 1 (healthy) to 3. Decimals keep comparisons exact at tier boundaries."""
    below_lower, below_upper = (
        col(errors_col) * 100 < col(requests_col) * lit(limit) for limit in limits_pct
    )
    return when(below_lower, 1).when(below_upper, 2).otherwise(WORST_TIER)
