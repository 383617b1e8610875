"""Reading the raw trade tables and the lookups with declared schemas.

A table lives at ``<root>/<name>.parquet``: either one Parquet file or a
folder of them, hive-partitioned or not. The declared schema types the
partition columns, so ``aggregate_level=6`` in a path reads as the integer 6,
and filters on year, level and flow prune whole directories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeweave import schemas

# Raw source tag -> table name.
RAW_TABLES = {
    "hs92": "hs92_trade",
    "sitc1": "sitc1_trade",
    "sitc2": "sitc2_trade",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_trade(spark: SparkSession, path: str) -> DataFrame:
    """Raw or series records with the seven fact columns, typed."""
    return spark.read.schema(schemas.TRADE).parquet(path).select(*schemas.FACT_COLUMNS)


def read_lookup(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A lookup table with its declared schema, from Parquet or CSV."""
    schema = schemas.LOOKUP_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path).select(*schema.fieldNames())


@dataclass
class TradeTables:
    """Lazy handles on the tables below one folder."""

    spark: SparkSession
    root: str

    def raw(self, source: str) -> DataFrame:
        return read_trade(self.spark, table_path(self.root, RAW_TABLES[source]))

    @property
    def hs92(self) -> DataFrame:
        return self.raw("hs92")

    @property
    def sitc1(self) -> DataFrame:
        return self.raw("sitc1")

    @property
    def sitc2(self) -> DataFrame:
        return self.raw("sitc2")

    def lookup(self, name: str) -> DataFrame:
        return read_lookup(self.spark, table_path(self.root, name), name)

    @property
    def product_correlation(self) -> DataFrame:
        return self.lookup("product_correlation")

    @property
    def product_codes(self) -> DataFrame:
        return self.lookup("product_codes")

    @property
    def hs_product_names(self) -> DataFrame:
        return self.lookup("hs_product_names")

    @property
    def countries(self) -> DataFrame:
        return self.lookup("countries")

    @property
    def palette(self) -> DataFrame:
        return self.lookup("palette")


def load_tables(spark: SparkSession, root: str) -> TradeTables:
    return TradeTables(spark, root)
