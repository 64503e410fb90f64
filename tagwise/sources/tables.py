"""Access to the input tables of a data folder.

Each table is a parquet dataset ``<folder>/<name>.parquet``.  Readers return
the lazy DataFrame; filters and projections applied later reach the parquet
scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwise import model

SCHEMAS: dict[str, StructType] = {
    "rec_tags": model.REC_TAGS,
    "his_rows": model.HISTORY,
    "his_arrivals": model.HIS_ARRIVALS,
    "point_cmds": model.POINT_CMDS,
    "his_write_rows": model.HIS_WRITE_ROWS,
    "his_write_ids": model.HIS_WRITE_IDS,
    "rec_changes": model.REC_CHANGES,
    "grid_docs": model.GRID_DOCS,
    "spec_slots": model.SPEC_SLOTS,
    "tz_names": model.TZ_NAMES,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system its scheme names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream.

    The table may be a single parquet file or a folder of part files; new files
    that appear later are picked up by the running stream.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-partitioned on ``key`` over the session's cores when its scan gives fewer tasks.

    Meant for per-row work that is CPU-bound, such as parsing documents: a
    table stored as one large file would otherwise be parsed by a single task.
    A table whose scan already splits into at least as many tasks as there are
    cores keeps its scan partitions and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


# Largest side, in rows, that ``small_side`` marks for broadcast.
SMALL_SIDE_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = SMALL_SIDE_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for a
    large input.  Beyond the bound the join is left to adaptive execution,
    which measures the side and picks a sort-merge or a broadcast join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
