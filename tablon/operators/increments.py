"""Incremental filters that select a small part of a large table without shuffling or scanning the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tablon.scratch import materialize


def filter_to_range_of(
    df: DataFrame, reference_df: DataFrame, *columns: str
) -> DataFrame:
    """Keep rows whose numeric ``columns`` lie within the min/max range of the same columns in ``reference_df``.

    Ids increase over time, so the scan can use file statistics to skip files from other periods.
    """
    ranges = reference_df.agg(
        *[array(F.min(name), F.max(name)) for name in columns]
    ).first()
    for name, (min_value, max_value) in zip(columns, ranges):
        df = df.filter(col(name).between(lit(min_value), lit(max_value)))
    return df


def filter_new_rows(df: DataFrame, existing_df: DataFrame, id_col: str) -> DataFrame:
    """Keep rows whose id is not in ``existing_df``.

    The anti join runs on the ids alone. If few are new, Spark broadcasts them and avoids shuffling full rows.
    """
    if existing_df.isEmpty():
        return df
    new_ids_df = materialize(
        df.select(id_col).distinct().join(existing_df, id_col, "left_anti")
    )
    return filter_to_range_of(df, new_ids_df, id_col).join(
        new_ids_df, id_col, "left_semi"
    )
