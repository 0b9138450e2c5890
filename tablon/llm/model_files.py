"""Save and load small fitted models as NumPy arrays on any file system that Spark supports."""

import io

import numpy as np
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write named arrays to a new directory."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    spark.createDataFrame([(buffer.getvalue(),)], "content binary").coalesce(
        1
    ).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load arrays written by :func:`save_arrays`. Pickle is disabled, so no code from the file is executed."""
    return dict(
        np.load(
            io.BytesIO(spark.read.parquet(path).first().content), allow_pickle=False
        )
    )
