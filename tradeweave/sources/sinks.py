"""Writing hive-partitioned tables and single-file dimensions.

Partitioned writes go through the ``rebalance`` hint on the directory keys:
adaptive execution hashes rows to tasks by directory, merges small
directories into one task and splits a hot directory (a large reporter's
year) across several, so neither one huge task nor a swarm of tiny files
appears. ``maxRecordsPerFile`` caps file size inside big directories.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeweave.sources.folders import PartitionFolders, partition_folder

DEFAULT_MAX_RECORDS_PER_FILE = 5_000_000
PARALLEL_CLEARS = 16
SPLIT_DEPTH = 4
SMALLEST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
# On a local disk, a checksum file beside each data file takes a third of the time of a
# write with many small folders. Other file systems ignore these options.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    mode: str = "overwrite",
    overwrite: str = "dynamic",
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
) -> None:
    """Write ``df`` as ``path/k1=v1/k2=v2/...`` Parquet files.

    With ``overwrite="dynamic"`` an overwrite replaces only the partitions
    that receive rows, so separate writes can add years or levels to one
    root; ``"static"`` replaces the whole root. A new table on a local or
    shared disk is written by ``PartitionFolders``.
    """
    spark = df.sparkSession
    conf = spark.conf
    disk_path = new_disk_path(spark, path)
    before = conf.get(SMALLEST_TASK, None)
    # Creating directories takes longer than writing their few rows, so small
    # tasks must not be merged into one.
    conf.set(SMALLEST_TASK, "1b")
    dealt = df.hint("rebalance", *partition_cols)
    try:
        if disk_path:
            spark.dataSource.register(PartitionFolders)
            (
                dealt.sortWithinPartitions(*partition_cols)
                .write.format(PartitionFolders.name())
                .mode("append")
                .options(keys=",".join(partition_cols), max_records=max_records_per_file)
                .save(disk_path)
            )
            return
        (
            dealt.write.mode(mode)
            .options(**NO_CHECKSUM_FILES)
            .option("partitionOverwriteMode", overwrite)
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy(*partition_cols)
            .parquet(path)
        )
    finally:
        if before is None:
            conf.unset(SMALLEST_TASK)
        else:
            conf.set(SMALLEST_TASK, before)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system and path object of ``path`` (local, HDFS, object store)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def new_disk_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder still to be made on a local or shared disk, else None."""
    fs, hadoop_path = _file_system(spark, path)
    if fs.getUri().getScheme() != "file" or fs.exists(hadoop_path):
        return None
    return fs.makeQualified(hadoop_path).toUri().getPath()


def folder_scans(spark: SparkSession, path: str, schema: T.StructType) -> list[DataFrame]:
    """Scans that together read a partitioned table.

    Spark takes time with the square of a scan's folders to find their partition values.
    A table with four or more partition columns, such as the series by reporter, is
    therefore read by one scan for each pair of its first two (level and flow).
    """
    fs, _ = _file_system(spark, path)

    def below(folder: str) -> list[str]:
        found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*=*"))
        return sorted(status.getPath().toString() for status in found or [])

    depth, folders = 0, below(path)
    while folders:
        depth, folders = depth + 1, below(folders[0])
    roots = below(f"{path}/*=*") if depth >= SPLIT_DEPTH else [path]
    reader = spark.read.schema(schema).option("basePath", path)
    return [reader.parquet(root) for root in roots]


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back with declared types, columns in schema order."""
    scans = [scan.select(*schema.fieldNames()) for scan in folder_scans(spark, path, schema)]
    return reduce(DataFrame.union, scans)


def write_single_file(df: DataFrame, path: str) -> None:
    """Write a small table as one Parquet part file in the folder ``path``.

    Only for dimensions whose size is fixed by a code list: every row passes
    through one task.
    """
    df.coalesce(1).write.mode("overwrite").parquet(path)


def refresh_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    schema: T.StructType,
    scope: Column,
) -> None:
    """Replace the partitions of ``path`` selected by ``scope`` with ``df``.

    ``df`` must hold exactly the new rows for the scope (for example some
    years). Partitions with new rows are overwritten dynamically; partitions
    in scope that the new rows no longer reach are emptied, so no stale row
    of the scope survives. Partitions outside the scope are not touched.
    """

    def first_files() -> set[tuple]:
        """Each filled partition in scope with the name of one of its files."""
        scans = [
            scan.where(scope).select(*partition_cols, F.col("_metadata.file_name").alias("file_name"))
            for scan in folder_scans(spark, path, schema)
        ]
        names = reduce(DataFrame.union, scans).groupBy(*partition_cols).agg(F.min("file_name"))
        return {tuple(row) for row in names.collect()}

    # The lists of directories are bounded by the directory count in scope,
    # which is metadata rather than data.
    before = first_files()
    write_partitioned(df, path, partition_cols, mode="overwrite", overwrite="dynamic")
    if not before:
        return
    # File names are unique to a write, so a partition that kept its file got no new rows.
    # Asking the files spares computing ``df`` a second time.
    stale = [tuple(values) for *values, _ in before & first_files()]
    data_cols = [f for f in schema.fields if f.name not in set(partition_cols)]
    empty = spark.createDataFrame([], T.StructType(data_cols))

    def clear(values: tuple) -> None:
        folder = "/".join(partition_folder(c, v) for c, v in zip(partition_cols, values))
        empty.write.mode("overwrite").parquet(f"{path}/{folder}")

    # Each of these writes is a tiny job of its own, so many run at a time.
    with ThreadPoolExecutor(PARALLEL_CLEARS) as pool:
        list(pool.map(clear, stale))
