"""Vector compression: each quarter of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by k-means in whole numbers, so results do not depend on how the
rows are dealt to tasks. Distances to all entries are computed once. After that each part
keeps its closest other entries with lower bounds of their distances, in order, and one
outer bound for all remaining entries. When entries move, the bounds shrink by the moves;
only entries whose bound does not exceed the distance to the part's own entry are compared
again, exactly. How many entries are kept follows from how many were needed last time.

The state of a round is a table below the working folder; a lost executor costs the tasks
it ran. A table is deleted once the table that was made from it is complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Larger whole numbers are cut to this, so that squared distances fit 64 bits.
LARGEST = 1 << 26
STATE = "vec_id long, label int, vector binary, own binary, near binary, low binary, needed int, error long"


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, the floored multiples, of vectors without missing components."""
    usable = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    floored = f"cast(floor(least(greatest({scale}D * x, -{LARGEST}D), {LARGEST}D)) AS int)"
    return embeddings.where(F.col("embedding").isNotNull() & F.expr(usable)).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("int"),
        F.expr(f"transform(embedding, x -> {floored})").alias("vector"),
    )


def packed(vectors: DataFrame) -> DataFrame:
    """The vectors' numbers as little-endian bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(2)
            flat = numbers.flatten().to_numpy(zero_copy_only=False).astype("<i4")
            rows = flat.reshape(len(batch), -1) if len(batch) else flat.reshape(0, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), binary(rows)], names=["vec_id", "label", "vector"]
            )

    return vectors.mapInArrow(pack, "vec_id long, label int, vector binary")


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``x`` to all entries."""
    span = int(np.abs(x).max(initial=0)) + int(np.abs(entries).max(initial=0))
    kind = np.float64 if x.shape[1] * span**2 < 2**52 else np.int64  # exact, and fast if possible
    x, entries = x.astype(kind), entries.astype(kind)
    return ((x**2).sum(1)[:, None] - 2 * (x @ entries.T) + (entries**2).sum(1)).astype(np.int64)


def search_all(x: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare with all entries: own entry, squared distance, ``keep`` closest others, their bounds and the outer one."""
    squared = squared_distances(x, entries)
    own = squared.argmin(axis=1)  # the lowest index among equals
    rows = np.arange(len(x))
    least = squared[rows, own]
    distance = np.sqrt(squared.astype(float))
    distance[rows, own] = np.inf
    near = np.argsort(distance, axis=1, kind="stable")[:, : keep + 1]
    low = np.take_along_axis(distance, near, axis=1)
    return own, least, near[:, :keep], low


def search_near(
    x: np.ndarray, entries: np.ndarray, moves: np.ndarray, own: np.ndarray, near: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Reassign after the entries moved, comparing only what the bounds leave open.

    ``low`` has one column more than ``near``: the outer bound. Returns the new own
    entries, squared distances, ``near`` and ``low``, and how many kept entries each row
    needed (one more than kept: all entries).
    """
    keep = near.shape[1]
    low = low - np.concatenate([moves[near], np.full((len(x), 1), moves.max(initial=0))], axis=1)
    ordered = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
    least = ((x - entries[own]) ** 2).sum(1)
    reach = np.sqrt(least.astype(float)) * (1 + 1e-12) + 1e-6
    needed = (ordered <= reach[:, None]).sum(1)
    own, near = own.copy(), near.copy()

    some = np.flatnonzero((needed > 0) & (needed <= keep))
    if len(some):
        compared = np.arange(keep) < needed[some, None]
        row, place = np.nonzero(compared)
        squared = np.full((len(some), keep + 1), np.iinfo(np.int64).max)
        squared[row, place] = ((x[some[row]] - entries[near[some[row], place]]) ** 2).sum(1)
        squared[:, keep] = least[some]
        ids = np.concatenate([near[some], own[some, None]], axis=1)
        best = squared.min(axis=1)
        winner = np.where(squared == best[:, None], ids, len(entries)).argmin(axis=1)
        bounds = np.concatenate([low[some, :keep], np.sqrt(least[some].astype(float))[:, None]], axis=1)
        bounds[row, place] = np.sqrt(squared[row, place].astype(float))
        # The winner's place goes to the entry that was the row's own until now.
        at = np.arange(len(some))
        own[some], least[some] = ids[at, winner], best
        ids[at, winner], bounds[at, winner] = ids[:, keep], bounds[:, keep]
        order = np.argsort(bounds[:, :keep], axis=1, kind="stable")
        near[some] = np.take_along_axis(ids, order, axis=1)
        low[some, :keep] = np.take_along_axis(bounds, order, axis=1)

    every = np.flatnonzero(needed > keep)
    if len(every):
        own[every], least[every], near[every], low[every] = search_all(x[every], entries, keep)
    return own, least, near, low, needed


def resized(near: np.ndarray, low: np.ndarray, own: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep fewer entries, or make room for more by repeating a row's own entry under its outer bound."""
    had = near.shape[1]
    if keep <= had:
        outer = low[:, keep:].min(axis=1, keepdims=True)
        return near[:, :keep], np.concatenate([low[:, :keep], outer], axis=1)
    extra = keep - had
    return (
        np.concatenate([near, np.repeat(own[:, None], extra, axis=1)], axis=1),
        np.concatenate([low, np.repeat(low[:, -1:], extra, axis=1)], axis=1),
    )


def binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in np.ascontiguousarray(rows)], pa.binary())


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def assign(table: DataFrame, books: np.ndarray, keep: int, before: tuple[np.ndarray, int] | None = None) -> DataFrame:
    """Assign all parts to the entries of ``books`` (part, entry, position).

    Without ``before`` the table holds plain vectors; otherwise it is the last round's
    state, and ``before`` has that round's entries and number of kept entries.
    """
    parts, _, width = books.shape
    moves = None if before is None else np.sqrt(((books - before[0]) ** 2).sum(2).astype(float)) * (1 + 1e-12)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            c = dict(zip(batch.schema.names, batch.columns))
            x = matrix(c["vector"], "<i4").reshape(len(batch), parts, width).astype(np.int64)
            if before is not None:
                owns = matrix(c["own"], "u1").astype(np.int64)
                nears = matrix(c["near"], "u1").reshape(len(batch), parts, before[1]).astype(np.int64)
                lows = matrix(c["low"], "<f4").reshape(len(batch), parts, before[1] + 1).astype(float)
            found = []
            for p in range(parts):
                if before is None:
                    out = (*search_all(x[:, p], books[p], keep), np.zeros(len(batch), dtype=np.int64))
                else:
                    near, low = resized(nears[:, p], lows[:, p], owns[:, p], keep)
                    out = search_near(x[:, p], books[p], moves[p], owns[:, p], near, low)
                found.append(out)
            own, least, near, low, needed = (np.stack(f, axis=1) for f in zip(*found))
            below = np.nextafter(low.astype("<f4"), np.float32(-np.inf), dtype="<f4")  # never round a bound up
            columns = [
                c["vec_id"], c["label"], c["vector"], binary(own.astype("u1")), binary(near.astype("u1")), binary(below),
                pa.array(needed.max(axis=1).astype(np.int32)), pa.array(least.sum(axis=1)),
            ]
            names = ["vec_id", "label", "vector", "own", "near", "low", "needed", "error"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return table.mapInArrow(run, STATE)


def moved_entries(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's floored mean over the parts assigned to it; unused entries stay.

    Every task adds up its own rows first, so one row per task and entry is shuffled.
    """
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(parts * entries, dtype=np.int64)
        total = np.zeros((parts * entries, width), dtype=np.int64)
        for batch in batches:
            slots = matrix(batch.column(1), "u1").reshape(-1, parts) + np.arange(parts) * entries
            np.add.at(n, slots, 1)
            np.add.at(total, slots, matrix(batch.column(0), "<i4").reshape(-1, parts, width))
        used = np.flatnonzero(n)
        columns = [pa.array(used), pa.array(n[used]), *(pa.array(total[used, k]) for k in range(width))]
        yield pa.RecordBatch.from_arrays(columns, names=["slot", "n", *(f"s{k}" for k in range(width))])

    sums = ["n", *(f"s{k}" for k in range(width))]
    partial = state.select("vector", "own").mapInArrow(add, ", ".join(f"{c} long" for c in ["slot", *sums]))
    out = books.reshape(-1, width).copy()
    for row in partial.groupBy("slot").agg(*(F.sum(c).alias(c) for c in sums)).collect():
        slot, n, *total = row
        out[slot] = [t // n for t in total]
    return out.reshape(books.shape)


def next_keep(state: DataFrame, keep: int, least: int, most: int) -> int:
    """How many entries to keep: enough for 99 of 100 vectors, judged by what the last round needed."""
    needed = sorted(map(tuple, state.groupBy("needed").count().collect()))
    total, seen = sum(n for _, n in needed), 0
    for places, n in needed:
        seen += n
        if seen * 100 >= total * 99:
            return min(max(places if places <= keep else 2 * keep, least), most)
    return keep


def delete(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def compress_vectors(
    embeddings: DataFrame,
    work_dir: str,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    keep: int = 16,
) -> DataFrame:
    """Learn the codebooks and encode every vector.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Vectors that are NULL or
    hold a missing or infinite component give no row; all others must have the same
    length, a multiple of ``parts``. The codebooks start as the parts of the ``entries``
    (at most 256) smallest ids. Returns ``vec_id``, ``code`` (two hex digits a part),
    ``error`` (squared distance to the entries, in units of 1/``scale``), ``label_error``
    (its sum over the label) and ``codebooks_sha256``. Repeated rows are encoded alike.
    """
    spark = embeddings.sparkSession
    vectors = whole_vectors(embeddings, scale)
    first = vectors.orderBy("vec_id", "vector").limit(entries).collect()
    width = len(first[0]["vector"]) if first else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    fixed = F.when(F.size("vector") == width, F.col("vector")).otherwise(
        F.raise_error(F.lit("vectors differ in their number of components"))
    )
    books = np.array([r["vector"] for r in first], dtype=np.int64).reshape(len(first), parts, width // parts)
    books = np.ascontiguousarray(books.transpose(1, 0, 2))
    most = max(0, len(first) - 1)
    keep, before, table = min(keep, most), None, packed(vectors.withColumn("vector", fixed))
    for number in range(rounds + 1):
        assign(table, books, keep, before).write.parquet(f"{work_dir}/{number}")
        table = spark.read.parquet(f"{work_dir}/{number}")
        if number:
            delete(spark, f"{work_dir}/{number - 1}")
        if number < rounds and first:
            before = (books, keep)
            books = moved_entries(table, books)
            if number:
                keep = next_keep(table, keep, min(4, most), min(64, most))

    text = ",".join(map(str, books.ravel().tolist()))
    by_label = table.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return table.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("own")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"),
    )
