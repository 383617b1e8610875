"""Importance resampling: draw the documents that look most like a target text collection.

Words and word pairs are hashed to a fixed number of buckets. A bucket's gain is the
logarithm of how much likelier it is in the target than in the documents; a document's
weight is the mean gain over its features. Gumbel noise, fixed by the document's id, is
added before ranking, so the top scores are a draw without replacement in proportion to
the likelihood ratios.

Two passes read the texts: one counts buckets, one weighs documents. Only bucket counts
and one row of numbers per document are ever shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII letters and digits, and every character beyond ASCII, on lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Texts are joined up to about this many bytes at a time; a longer text is a batch of its own.
BATCH_BYTES = 1 << 20


def text_batches(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts in order, lower-cased as UTF-8, in lists of bounded size."""
    batch, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if batch and size + len(data) > BATCH_BYTES:
            yield batch
            batch, size = [], 0
        batch.append(data)
        size += len(data)
    if batch:
        yield batch


def hashed_features(batch: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, their text's place in the batch, and words per text.

    The texts are joined by a separator that is no word character, and one pass of the
    pattern finds the words of all of them. Pairs whose words lie in different texts are
    masked. A pair's checksum goes on from the checksum of its first word.
    """
    found = list(WORD.finditer(b"\0".join(batch)))
    words = [m[0] for m in found]
    firsts = np.cumsum([0, *(len(b) + 1 for b in batch[:-1])])
    text = np.searchsorted(firsts, np.fromiter((m.start() for m in found), np.int64, len(found)), "right") - 1
    single = list(map(crc32, words))
    pairs = np.fromiter(map(crc32, (b" " + w for w in words[1:]), single), np.int64, max(0, len(words) - 1))
    same = text[1:] == text[:-1]
    hashes = np.concatenate([np.array(single, dtype=np.int64), pairs[same]])
    return hashes % buckets, np.concatenate([text, text[1:][same]]), np.bincount(text, minlength=len(batch))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the column ``text``; one row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for rows in batches:
            for batch in text_batches(rows.column(0).to_pylist()):
                total += np.bincount(hashed_features(batch, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in sums.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Floored thousandths of the log ratio of smoothed target and source shares."""
    s, t, buckets = source.astype(float), target.astype(float), len(source)
    ratio = ((t + 1) * (s.sum() + buckets)) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Each document's ``n_words``, ``n_features`` and ``weight``, the floored mean gain (0 without features)."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            parts = []
            for batch in text_batches(rows.column(1).to_pylist()):
                bucket, text, n_words = hashed_features(batch, len(gains))
                n = np.bincount(text, minlength=len(batch))
                total = np.zeros(len(batch), dtype=np.int64)
                np.add.at(total, text, gains[bucket])
                parts.append((n_words, n, total // np.maximum(n, 1)))
            columns = [np.concatenate(p) for p in zip(*parts)] if parts else [np.zeros(0, dtype=np.int64)] * 3
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(c.astype(np.int64)) for c in columns)],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        apply, "doc_id long, n_words long, n_features long, weight long"
    )


def gumbel_noise(seed: int) -> Column:
    """Floored thousandths of Gumbel noise, drawn from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    work_dir: str,
    percent: int = 25,
    min_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Score every document and rank the share of ``percent`` that is drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Returns one row per row
    of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, 1 for the
    highest score and NULL where not drawn. Documents of fewer than ``min_words`` words
    take no part in the draw. Ties go to the smaller id; repeated rows take a place each,
    rows without id come first among equal scores, and NULL texts are empty. Each
    document's numbers (no text) are kept below ``work_dir``.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)).write.parquet(f"{work_dir}/scores")
    scores = spark.read.parquet(f"{work_dir}/scores")

    # Scores are whole numbers from a range that gains and noise bound (some 10,000s), so
    # their counts fit the driver; they turn a rank among equal scores into a global one.
    takes_part = F.col("n_words") >= min_words
    counts = sorted(scores.where(takes_part).groupBy("score").count().collect(), reverse=True)
    drawn = sum(n for _, n in counts) * percent // 100
    ahead, before = [], 0
    for score, n in counts:
        if before >= drawn:
            break
        ahead.append((score, before))
        before += n
    equal = Window.partitionBy("score", takes_part).orderBy("doc_id")
    place = F.col("ahead") + F.row_number().over(equal)
    return scores.join(spark.createDataFrame(ahead, "score long, ahead long"), "score", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(takes_part & (place <= drawn), place).alias("rank")
    )
