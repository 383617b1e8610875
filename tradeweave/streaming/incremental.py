"""Keep heading sums, the bilateral table and deduplicated raw rows up to date.

Records arrive as a file stream in any split. The aggregations keep their
running state in the checkpoint (no watermark: a late row for an old year
must still count, and the state is bounded by the cell key space, not by the
number of rows). Each micro-batch's changed cells update a stored table by key
(``streaming/keyed_table.py``), which always holds one row per cell. The
checkpoint folder must be on the shared file system.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tradeweave import schemas
from tradeweave.functions import heading
from tradeweave.operators import harmonize
from tradeweave.operators.flows import FLOWS, net_value
from tradeweave.sources.sinks import partition_folder, path_exists, write_partitioned
from tradeweave.streaming.keyed_table import read_keyed, upsert

SERIES_CELL = schemas.CELL_KEY
BILATERAL_CELL = schemas.BILATERAL_KEY
DEDUP = StructType([*schemas.TRADE.fields, StructField("source", StringType())])

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_trade_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Records as a file stream from a folder of Parquet files, or from one file.

    A file stream source watches folders; a table stored as one file is read
    by watching its folder with a filter on its name.
    """
    reader = spark.readStream.schema(schemas.TRADE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hadoop_path):
        reader = reader.option("pathGlobFilter", hadoop_path.getName())
        path = hadoop_path.getParent().toString()
    return reader.parquet(path).select(*schemas.FACT_COLUMNS)


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    """Process all that has arrived, with state on disk instead of in executor memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)


def heading_sums_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Maintain HS 1992 heading sums per flow and cell from a record stream."""
    detail = harmonize.source_detail(read_trade_stream(spark, source, files_per_batch), "hs92")
    sums = detail.groupBy(
        "trade_flow",
        "year",
        "reporter_iso",
        "partner_iso",
        heading("commodity_code").alias("commodity_code"),
    ).agg(F.coalesce(F.sum("trade_value_usd"), F.lit(0.0)).alias("trade_value_usd"))
    write = lambda batch, number: upsert(batch, number, out, SERIES_CELL)
    _run(spark, sums.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_heading_sums(spark: SparkSession, out: str) -> DataFrame:
    table = read_keyed(spark, out, schemas.TRADE)
    return table.select(F.lit(4).alias("aggregate_level"), *SERIES_CELL, "trade_value_usd")


def bilateral_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Maintain ``yrpc`` from a record stream, revising cells as re-flows arrive.

    The state per bilateral cell is the four flows' running sums; every batch
    emits the cells it changed with their new net values, zero sums included,
    so that a cell that falls to zero is deleted from the table.
    """
    detail = harmonize.source_detail(read_trade_stream(spark, source, files_per_batch), "hs92")
    value = F.coalesce(F.col("trade_value_usd"), F.lit(0.0))
    aggs = [F.sum(F.when(F.col("trade_flow") == flow, value)).alias(name) for flow, name in FLOWS.items()]
    cells = detail.groupBy(
        "year", "reporter_iso", "partner_iso", heading("commodity_code").alias("commodity_code")
    ).agg(*aggs)
    table = cells.select(
        *BILATERAL_CELL,
        F.coalesce(net_value("export"), F.lit(0.0)).alias("trade_value_usd_exp"),
        F.coalesce(net_value("import"), F.lit(0.0)).alias("trade_value_usd_imp"),
    )
    traded = "trade_value_usd_exp + trade_value_usd_imp > 0"
    write = lambda batch, number: upsert(batch, number, out, BILATERAL_CELL, keep=traded)
    _run(spark, table.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_bilateral(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed(spark, out, schemas.BILATERAL)


def dedup_stream(
    spark: SparkSession,
    sources: Mapping[str, str],
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Pass each distinct raw row of each source on once, however late a repeat comes.

    The rows passed on so far are the state: a batch is compared with the stored rows
    of its years and adds a folder of its own, which a repeated batch replaces. So each
    row is stored once, and a restart goes on from what is there.
    """
    stream = None
    for name, path in sources.items():
        tagged = read_trade_stream(spark, path, files_per_batch).select(
            F.lit(name).alias("source"), *schemas.FACT_COLUMNS
        )
        stream = tagged if stream is None else stream.unionByName(tagged)
    # Adding zero turns -0.0 into 0.0, so that both are the same row.
    stream = stream.withColumn("trade_value_usd", F.col("trade_value_usd") + F.lit(0.0))
    write = lambda batch, number: add_new_rows(batch, number, out)
    _run(spark, stream.writeStream.foreachBatch(write), checkpoint)


def add_new_rows(rows: DataFrame, number: int, out: str) -> None:
    """Store those distinct rows of a micro-batch that no earlier batch has stored."""
    spark, columns = rows.sparkSession, ["source", *schemas.FACT_COLUMNS]
    new = rows.select(*columns).distinct()
    if number > 0 and path_exists(spark, out):
        years = [r.year for r in rows.select("year").distinct().collect()]
        of_years = F.col("year").isin([y for y in years if y is not None])
        if None in years:
            of_years = of_years | F.col("year").isNull()
        schema = StructType([*DEDUP.fields, StructField("batch", LongType())])
        earlier = spark.read.schema(schema).parquet(out).where((F.col("batch") < number) & of_years)
        tag = lambda df, is_new: df.select(*columns, F.lit(is_new).alias("is_new"))
        both = tag(earlier, False).unionByName(tag(rows, True))
        new = both.groupBy(*columns).agg(F.bool_and("is_new").alias("is_new")).where("is_new").drop("is_new")
    write_partitioned(new, f"{out}/{partition_folder('batch', number)}", ["year"], overwrite="static")


def read_dedup(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(DEDUP).parquet(out).select("source", *schemas.FACT_COLUMNS)
