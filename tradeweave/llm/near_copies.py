"""Similarity join on word shingles with Bayesian pruning of candidates.

Texts are sets of five-word shingles; two are linked if the Jaccard similarity of
their sets reaches the threshold. Texts with equal sets form a class and are compared
once. MinHash bands gather classes that may be similar. Within a band's bucket, MinHash
values are compared a few at a time: after each step a pair is dropped if, given the
matches so far, the posterior probability that its similarity reaches the threshold is
below the tolerance. Pairs that survive all steps are verified on their whole sets.

A bucket of any size is split into blocks, and tasks compare two blocks at a time.
They return counts and spanning links, never all pairs, so a group of n similar texts
costs rows in proportion to n times its blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeweave.llm.words import shingles, word_hashes

#: Bands and MinHash values per band: pairs at 0.8 share a band with probability 0.9997.
BANDS, ROWS = 20, 5
#: MinHash values compared between two looks at the posterior.
STEP = 10
CHUNK = 128

_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSET = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def min_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of MinHash values for each run of shingle hashes; runs are not empty."""
    high = (values >> np.uint64(32)).astype(np.uint32)
    low = values.astype(np.uint32)
    out = np.empty((len(starts), BANDS * ROWS), dtype=np.uint32)
    for k in range(BANDS * ROWS):
        mixed = low * _FACTOR[k] + _OFFSET[k]
        mixed ^= high
        mixed *= _FACTOR[-1 - k]
        out[:, k] = np.minimum.reduceat(mixed, starts)
    return out


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For each step, the fewest matches at which a pair stays a candidate.

    With a uniform prior, m matches in n values give the similarity a Beta(m + 1,
    n - m + 1) posterior; its upper tail at the threshold is a binomial sum.
    """
    least = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance and m < n:
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return tuple(least)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``digest`` of the shingle set, ``n`` (its size), ``sketch`` and ``bands``.

    A text of fewer than ``width`` words is one shingle; texts without words have none.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for at in range(0, len(texts), CHUNK):
                hashes, bounds = word_hashes(texts[at : at + CHUNK])
                sets = [np.unique(shingles(hashes[a:b], width)) for a, b in zip(bounds[:-1], bounds[1:])]
                some = [i for i, s in enumerate(sets) if len(s)]
                if not some:
                    continue
                sizes = np.array([len(sets[i]) for i in some])
                starts = np.cumsum(sizes) - sizes
                flat = np.concatenate([sets[i] for i in some])
                sketch = min_hashes(flat, starts)
                factor = np.array([0x9E3779B97F4A7C15 >> k | 1 for k in range(ROWS)], dtype=np.uint64)
                bands = (sketch.reshape(len(some), BANDS, ROWS).astype(np.uint64) * factor).sum(axis=2)
                bands = bands * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
                step = np.arange(0, len(some) + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[at + i] for i in some], pa.int64()),
                        pa.array(digests(flat, starts)),
                        pa.array(sizes),
                        pa.array([row.tobytes() for row in sketch], pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array((step * BANDS).astype(np.int32)), pa.array(bands.view(np.int64).reshape(-1))
                        ),
                    ],
                    names=["doc_id", "digest", "n", "sketch", "bands"],
                )

    schema = "doc_id long, digest long, n long, sketch binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, schema)


def digests(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each set of shingle hashes; sets are not empty."""
    return np.add.reduceat(flat * (flat >> np.uint64(31) | np.uint64(1)), starts).view(np.int64)


def sets_of(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``digest`` and ``shingles``, the sorted distinct shingle hashes as bytes."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for at in range(0, len(texts), CHUNK):
                hashes, bounds = word_hashes(texts[at : at + CHUNK])
                sets = [np.unique(shingles(hashes[a:b], width)) for a, b in zip(bounds[:-1], bounds[1:])]
                own = [int(digests(s, np.zeros(1, dtype=int))[0]) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sets)),
                        pa.array(own, pa.int64()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "digest", "shingles"],
                )

    schema = "doc_id long, digest long, shingles binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, schema)


def compare(rows: pd.DataFrame, threshold: float, tolerance: float) -> pd.DataFrame:
    """Links among the texts of one bucket, or between two of its blocks.

    ``rows``: ``doc_id``, ``members``, ``n``, ``sketch``, ``shingles``, ``buckets`` (all the
    text's buckets, sorted), ``bucket``, the blocks ``low`` and ``high``, and ``side``, which
    tells their texts apart if they are two. A pair that shares several
    buckets is counted in the first one. Returns for each text with links ``doc_id``,
    ``texts`` and ``docs`` it is linked to here, and ``root``, the smallest id that it
    reaches through links found here.
    """
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
    ids, members, side = (rows[c].to_numpy() for c in ("doc_id", "members", "side"))
    bucket, two_blocks = rows["bucket"].iloc[0], rows["low"].iloc[0] != rows["high"].iloc[0]
    size = rows["n"].to_numpy()
    sketch = np.stack([np.frombuffer(s, dtype=np.uint32) for s in rows["sketch"]])
    sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
    first = [set(b[: list(b).index(bucket)]) for b in rows["buckets"]]
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(size)])
    marks = np.zeros(codes.max() + 1, dtype=np.int64)
    least = least_matches(threshold, tolerance)
    root, texts, docs = np.arange(len(ids)), np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(ids) - 1):
        other = np.arange(i + 1, len(ids))
        if two_blocks:
            other = other[side[other] != side[i]]
        # Sets whose sizes differ too much can't reach the threshold.
        other = other[np.minimum(size[other], size[i]) >= threshold * np.maximum(size[other], size[i])]
        matches = np.zeros(len(other), dtype=np.int64)
        for step, fewest in enumerate(least):
            own = slice(step * STEP, (step + 1) * STEP)
            matches += np.count_nonzero(sketch[other, own] == sketch[i, own], axis=1)
            keep = matches >= fewest
            other, matches = other[keep], matches[keep]
            if not len(other):
                break
        if first[i] and len(other):
            other = other[[first[i].isdisjoint(first[j]) for j in other]]
        if not len(other):
            continue
        marks[codes[bounds[i] : bounds[i + 1]]] = 1
        lengths = size[other]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(bounds[other] - (ends - lengths), lengths)
        shared = np.add.reduceat(marks[codes[places]], ends - lengths)
        marks[codes[bounds[i] : bounds[i + 1]]] = 0
        linked = other[shared >= threshold * (size[i] + lengths - shared) - 1e-9]
        texts[i] += len(linked)
        docs[i] += members[linked].sum()
        texts[linked] += 1
        docs[linked] += members[i]
        for j in linked:
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    found = np.flatnonzero(texts)
    return pd.DataFrame(
        {"doc_id": ids[found], "texts": texts[found], "docs": docs[found], "root": [ids[top(i)] for i in found]}
    )


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``doc_id``, ``root`` <= ``doc_id``).

    Large stars link the larger neighbours of every id to the smallest one, small stars
    do so with the id and its smaller neighbours. Taking turns, they turn each component
    into one star around its smallest id, in rounds that grow with the logarithm of the
    component's size. Returns ``doc_id``, ``root``.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())

    edges = links.where("doc_id > root").select(F.col("doc_id").alias("high"), F.col("root").alias("low")).distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        both = edges.select(F.col("high").alias("id"), F.col("low").alias("near")).union(edges.select("low", "high"))
        least = both.groupBy("id").agg(F.min("near").alias("least")).select("id", F.least("id", "least").alias("low"))
        large = both.where("near > id").join(least, "id").select(F.col("near").alias("high"), "low").distinct().checkpoint()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        moved = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = moved.union(least).distinct().checkpoint()
        before, now = now, state(edges)
    return edges.union(edges.select("low", "low").distinct()).toDF("doc_id", "root")


def near_copies(
    docs: DataFrame,
    work_dir: str,
    threshold: float = 0.8,
    tolerance: float = 1e-4,
    width: int = 5,
    block_rows: int = 2048,
    block_shingles: int = 2_000_000,
) -> DataFrame:
    """All links between similar texts, as one row per document.

    Columns: ``doc_id``; ``class_id``, the smallest id of the group that links connect;
    ``set_id``, the smallest id with an equal shingle set; ``n_texts``, the number of
    different texts linked to this one; ``n_links``, the number of documents linked to
    it, its own copies included. NULL and empty texts have no shingles and no links.
    ``doc_id`` should be unique: rows with a NULL id are left out, and of rows that
    repeat an id, the row with the smallest set digest counts.
    """
    spark = docs.sparkSession
    sketch_path = f"{work_dir}/sketches"
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    shingle_sets(docs, width).write.parquet(sketch_path)
    sketches = spark.read.parquet(sketch_path)
    ids = sketches.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    classes = ids.groupBy("digest").agg(F.min("doc_id").alias("set_id"), F.count("*").alias("members"))
    of_set = ids.join(classes, "digest").checkpoint()

    # Buckets that hold several sets. Buckets with the same content are one bucket.
    heads = of_set.where("doc_id = set_id").select("doc_id", "digest", "members")
    of_heads = sketches.join(heads, ["doc_id", "digest"])
    banded = of_heads.select("doc_id", "n", F.explode("bands").alias("bucket"))
    content = F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("content")
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("texts"), F.sum("n").alias("size"), content)
        .where("texts > 1")
        .groupBy("texts", "content", "size")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            F.greatest(F.ceil(F.col("texts") / block_rows), F.ceil(F.col("size") / block_shingles)).alias("blocks"),
        )
    )
    placed = banded.join(buckets, "bucket").select("doc_id", "bucket", "blocks").checkpoint()
    near = placed.groupBy("doc_id").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))

    # Whole shingle sets, of the texts in those buckets only.
    texts = docs.join(near.select("doc_id"), "doc_id", "left_semi")
    whole = (
        of_heads.select("doc_id", "digest", "members", "n", "sketch")
        .join(near, "doc_id")
        .join(sets_of(texts, width), ["doc_id", "digest"])
        .drop("digest")
    )
    block = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks"))
    tasks = (
        placed.withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "doc_id",
            "bucket",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
        )
    )
    found = (
        tasks.join(whole, "doc_id")
        .groupBy("bucket", "low", "high")
        .applyInPandas(
            lambda rows: compare(rows, threshold, tolerance), "doc_id long, texts long, docs long, root long"
        )
        .checkpoint()
    )
    counts = found.groupBy("doc_id").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    reached = smallest_reachable(found).withColumnRenamed("root", "class_id")
    linked = counts.join(reached, "doc_id").withColumnRenamed("doc_id", "set_id")
    zero = F.lit(0)
    return (
        docs.select(F.col("doc_id").cast("long")).distinct()
        .join(of_set, "doc_id", "left")
        .join(linked, "set_id", "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "set_id", "doc_id").alias("class_id"),
            F.coalesce("set_id", "doc_id").alias("set_id"),
            F.coalesce("texts", zero).alias("n_texts"),
            (F.coalesce("docs", zero) + F.coalesce(F.col("members") - 1, zero)).alias("n_links"),
        )
    )
