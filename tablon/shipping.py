"""Distribute this library to executors so that Python workers can import it."""

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tablon.scratch import resolve_hadoop_path, get_shared_folder

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute the package once per application, unless it was already supplied via ``--py-files``."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{get_shared_folder(spark)}/tablon-{uuid.uuid4().hex}.zip"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    stream.write(zip_buffer.getvalue())
    stream.close()
    file_system.deleteOnExit(hadoop_path)
    context.addPyFile(path)
    _shipped_contexts.add(context)
