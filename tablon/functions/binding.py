"""Let bindings for reusing expensive subexpressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once regardless of how often it is referenced.

    Spark's common subexpression elimination does not apply inside the lambdas of higher-order array functions.
    """
    return get(transform(array(value), body), 0)
