"""Scans and sinks: typed reads, hive-partitioned and single-file writes."""

from tradeweave.sources.sinks import (
    partition_folder,
    path_exists,
    read_partitioned,
    refresh_partitions,
    write_partitioned,
    write_single_file,
)
from tradeweave.sources.tables import (
    RAW_TABLES,
    TradeTables,
    load_tables,
    read_lookup,
    read_trade,
    table_path,
)

__all__ = [
    "partition_folder",
    "RAW_TABLES",
    "TradeTables",
    "load_tables",
    "path_exists",
    "read_lookup",
    "read_partitioned",
    "read_trade",
    "refresh_partitions",
    "table_path",
    "write_partitioned",
    "write_single_file",
]
