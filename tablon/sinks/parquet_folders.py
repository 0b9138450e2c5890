"""Parquet writer for datasets with very many partitions on a local or mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every folder, file and checksum it creates there,
which takes far longer than writing a small file. Instead, Spark sorts the rows and each task writes them with Arrow.
"""

import itertools
import re
import uuid
from collections.abc import Iterator, Sequence
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from tablon.session import setting

# Match Spark's encoding of partition values in folder names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_partitioned_parquet(
    df: DataFrame, root: str, partition_cols: Sequence[str]
) -> None:
    """Write ``df`` in the ``partitionBy(*partition_cols)`` layout to ``root``, a new folder shared by all executors.

    Files stay hidden until complete and are named by Spark partition ID, so task retries are idempotent. A failed
    job leaves its completed files behind, so readers need a separate signal that the job has finished.
    """
    data_cols = [name for name in df.columns if name not in partition_cols]

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Path, pa.RecordBatch]]:
        for batch in batches:
            run_ends = {
                end
                for name in partition_cols
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            data_batch = batch.select(data_cols)
            for start, end in itertools.pairwise([0, *sorted(run_ends)]):
                values = (batch[name][start].as_py() for name in partition_cols)
                escaped = (
                    _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
                    for value in values
                )
                yield Path(
                    root, *map("=".join, zip(partition_cols, escaped))
                ), data_batch[start:end]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.snappy.parquet"
        temp_name = f".{uuid.uuid4().hex}"
        for folder, group in itertools.groupby(
            split_by_partition(batches), itemgetter(0)
        ):
            partition_batches = map(itemgetter(1), group)
            first_batch = next(partition_batches)
            folder.mkdir(parents=True, exist_ok=True)
            with (folder / temp_name).open("wb") as file:
                with pq.ParquetWriter(
                    file,
                    first_batch.schema,
                    store_schema=False,
                    write_page_checksum=True,
                ) as writer:
                    for batch in itertools.chain([first_batch], partition_batches):
                        writer.write_batch(batch)
            (folder / temp_name).replace(folder / file_name)
        return iter(())

    partition_exprs = {
        name: coalesce(
            nullif(col(name).cast("string"), lit("")), lit(_HIVE_DEFAULT_PARTITION)
        )
        for name in partition_cols
    }
    # AQE coalesces partitions by byte size, but the runtime of these tasks depends on their file count.
    with setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        df.withColumns(partition_exprs).sortWithinPartitions(
            *partition_cols
        ).mapInArrow(write_batches, "written boolean").collect()
