"""A Spark data source that writes new tables of many small folders on a shared disk.

Hadoop's local file system starts a ``chmod`` process for every folder and file when its
native library is missing, which takes far longer than writing a reporter's few rows. Here
each task writes its rows with Arrow instead. Readers see a file only after the whole write
has succeeded: until then its name starts with a dot, which Spark skips.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

ROW_GROUP = 500_000


def partition_folder(column: str, value: object) -> str:
    """The folder name ``column=value`` with the escapes of hive-style layouts."""
    if value is None or value == "":
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    escaped = re.sub(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda m: f"%{ord(m[0]):02X}", str(value))
    return f"{column}={escaped}"


def folder_slices(
    batch: pa.RecordBatch, keys: Sequence[str], most: int
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The folder and data columns of each run of at most ``most`` rows with equal keys."""
    ends = {0}.union(*(pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys))
    data = batch.drop_columns(list(keys))
    for start, end in pairwise(sorted(ends)):
        folder = "/".join(partition_folder(key, batch[key][start].as_py()) for key in keys)
        for first in range(start, end, most):
            yield folder, data.slice(first, min(most, end - first))


@dataclass
class Written(WriterCommitMessage):
    """Folders and names of the files that a task wrote."""

    files: list[tuple[str, str]]


class FolderWriter(DataSourceArrowWriter):
    def __init__(self, path: str, keys: Sequence[str], max_records: int) -> None:
        self.path, self.keys, self.max_records = path, keys, max_records

    def hidden(self, folder: str, name: str) -> str:
        return f"{self.path}/{folder}/.{name}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """Write rows that come sorted by the keys, one folder after the other."""
        task, files = uuid.uuid4().hex, []
        folder, rows, waiting, out = None, 0, [], None

        def flush() -> None:
            nonlocal waiting, out
            if not waiting:
                return
            table = pa.Table.from_batches(waiting)
            if out is None:
                os.makedirs(f"{self.path}/{folder}", exist_ok=True)
                files.append((folder, f"part-{len(files):05d}-{task}.parquet"))
                # Spark sorts NaN above all numbers, Arrow leaves it out of a column's maximum,
                # so a filter could skip it.
                compared = [f.name for f in table.schema if not pa.types.is_floating(f.type)]
                out = pq.ParquetWriter(self.hidden(*files[-1]), table.schema, write_statistics=compared)
            out.write_table(table, row_group_size=ROW_GROUP)
            waiting = []

        def finish() -> None:
            nonlocal rows, out
            flush()
            if out is not None:
                out.close()
            rows, out = 0, None

        try:
            for batch in iterator:
                for place, part in folder_slices(batch, self.keys, self.max_records):
                    if place != folder or rows + part.num_rows > self.max_records:
                        finish()
                        folder = place
                    waiting.append(part)
                    rows += part.num_rows
                    if sum(map(len, waiting)) >= ROW_GROUP:
                        flush()
            finish()
        except BaseException:
            self.abort([Written(files)])
            raise
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        for folder, name in (f for m in messages if m for f in m.files):
            os.rename(self.hidden(folder, name), f"{self.path}/{folder}/{name}")
        os.makedirs(self.path, exist_ok=True)
        open(f"{self.path}/_SUCCESS", "w").close()

    def abort(self, messages: list[Written | None]) -> None:
        for folder, name in (f for m in messages if m for f in m.files):
            if os.path.exists(self.hidden(folder, name)):
                os.remove(self.hidden(folder, name))


class PartitionFolders(DataSource):
    """``format("partition_folders")`` with the options ``path``, ``keys`` and ``max_records``."""

    @classmethod
    def name(cls) -> str:
        return "partition_folders"

    def writer(self, schema: object, overwrite: bool) -> FolderWriter:
        if overwrite:
            raise ValueError("partition_folders only writes new tables")
        return FolderWriter(self.options["path"], self.options["keys"].split(","), int(self.options["max_records"]))
