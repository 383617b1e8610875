"""Language-model scores from a log-frequency Bloom filter.

The filter holds every n-gram of the training texts with its count on a
logarithmic scale: an n-gram of level 3 is stored as three entries, so asking
for levels 1, 2, 3, ... until one is missing reads its count back. The filter
is built in segments, each by one task and as large as its entries need for a
fixed rate of false hits. A small filter is broadcast; a larger one stays a table
of segments. Texts are then dealt to blocks: each block sends every distinct n-gram
once to its segment and gets one byte back for it.

A word's probability mixes its share of all words with its share after the
word before it; both come from such probes. Exact counts of the most frequent
words are broadcast beside the filter. The exact base score looks up all other
words through a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.llm.words import mix, word_hashes
from tradeweave.session import run_dir

#: Stands for the end of a text; no word has this hash but by chance.
END = np.uint64(0x9E3779B97F4A7C15)
#: Added to every count of the base score.
BASE_EXTRA = 0.1
#: Grams that a task gathers before it adds equal ones up.
FLUSH_GRAMS = 4_000_000
#: Share of missing entries that a filter takes for stored ones.
FALSE_HITS = 0.01
#: No 64-bit count has a higher level.
TOP_LEVEL = 64
#: Training tokens for each segment of a large filter, which bounds what its task holds.
SEGMENT_TOKENS = 1 << 20
#: Bytes of text in a block whose n-grams are looked up together.
BLOCK_BYTES = 8 << 20
#: Texts that are hashed together.
CHUNK = 256
#: Many grams of one segment with their counts in one row.
PACKED = "segment long, keys binary, counts binary"


def token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts, A-Z in lower case, an end after each text, and the texts' starts."""
    words, bounds = word_hashes(texts, lower=True)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def pairs(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it; a text starts after an end."""
    before = np.concatenate([[END], tokens[:-1]])
    return mix(before * np.uint64(3) + tokens)


def added_up(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams and their counts; sorts ``grams`` in place."""
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(np.append(first, len(grams)))


def gram_counts(docs: DataFrame, order: int, segments: int | None = None) -> DataFrame:
    """Counts of all words (order 1) or word pairs (order 2): ``gram``, ``n``; with ``segments`` as packed rows.

    Each task adds up what it reads, so a frequent gram costs one row a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            if segments:
                return packed_rows(*added_up(segment_keys(np.concatenate(held), segments)), segments)
            grams, n = added_up(np.concatenate(held))
            return pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))], names=["gram", "n"]
            )

        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                tokens, _ = token_hashes(batch.column(0).slice(at, CHUNK).to_pylist())
                held.append(tokens if order == 1 else pairs(tokens))
                size += len(tokens)
                if size >= FLUSH_GRAMS:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return docs.select("text").mapInArrow(count, PACKED if segments else "gram long, n long")


def segment_keys(grams: np.ndarray, segments: int) -> np.ndarray:
    """Grams with their last bits, which name the segment, moved to the front: sorted keys are sorted by segment."""
    bits = segments.bit_length() - 1
    return grams >> np.uint64(bits) | grams << np.uint64(64 - bits)


def keyed_grams(keys: np.ndarray, segments: int) -> np.ndarray:
    """The grams that have these keys."""
    bits = segments.bit_length() - 1
    return keys << np.uint64(bits) | keys >> np.uint64(64 - bits)


def segment_bounds(keys: np.ndarray, segments: int) -> np.ndarray:
    """Where each segment starts in sorted keys, and the end."""
    own = keys >> np.uint64(64 - (segments.bit_length() - 1))
    return np.searchsorted(own, np.arange(segments + 1, dtype=np.uint64))


def packed(values: np.ndarray) -> bytes:
    """64-bit values, first all their first bytes, then all second ones, ...: sorted or small values compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    """The unsigned values of all rows of a column of packed values."""
    rows = [np.frombuffer(row.as_buffer(), dtype=np.uint8).reshape(8, -1).T for row in column]
    return np.ascontiguousarray(np.concatenate(rows)).view(np.uint64).ravel()


def packed_rows(keys: np.ndarray, n: np.ndarray, segments: int) -> pa.RecordBatch:
    """A row for each segment that sorted ``keys`` reach, with its keys and their counts."""
    bounds = segment_bounds(keys, segments)
    filled = np.flatnonzero(np.diff(bounds))
    parts = [slice(bounds[i], bounds[i + 1]) for i in filled]
    columns = [pa.array([packed(values[part]) for part in parts], pa.binary()) for values in (keys, n)]
    return pa.RecordBatch.from_arrays([pa.array(filled), *columns], names=["segment", "keys", "counts"])


def packed_counts(counts: DataFrame, segments: int) -> DataFrame:
    """Rows of ``gram`` and ``n`` as few packed rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys = segment_keys(np.concatenate([g for g, _ in held]), segments)
            order = np.argsort(keys)
            return packed_rows(keys[order], np.concatenate([n for _, n in held])[order], segments)

        for batch in batches:
            # Copies, since Spark's batches are small and each holds its whole buffer.
            held.append((unsigned_values(batch.column(0)).copy(), batch.column(1).to_numpy().copy()))
            size += len(batch)
            if size >= FLUSH_GRAMS:
                yield flush()
                held, size = [], 0
        if size:
            yield flush()

    return counts.select("gram", "n").mapInArrow(pack, PACKED)


@dataclass
class BloomCounts:
    """A log-frequency Bloom filter over 64-bit grams, in segments.

    A gram's last bits name its segment, so their number is a power of two.
    """

    bits: np.ndarray  # the bytes of all segments, none of them empty
    starts: np.ndarray  # where each segment starts, and the end
    probes: int = 4

    @staticmethod
    def level(n: np.ndarray) -> np.ndarray:
        """The level that stores a count: 1 for 1, 2 for 2 and 3, 3 for 4 to 7, ..."""
        return np.frexp(n.astype(np.float64))[1]

    @staticmethod
    def count(level: np.ndarray) -> np.ndarray:
        """The count that a level stands for; level 0 is an unknown gram."""
        low = np.exp2(level - 1.0)
        return np.where(level > 0, np.floor(low * 1.4 + 0.1), 0.0)

    @staticmethod
    def steps(grams: np.ndarray, level: int) -> np.ndarray:
        """How far apart a level's probes of each gram are."""
        return mix(grams + np.uint64(level)) | np.uint64(1)

    @staticmethod
    def places(grams: np.ndarray, steps: np.ndarray, probe: int, n_bits: np.ndarray | np.uint64) -> np.ndarray:
        """The bit of a segment of ``n_bits``, fewer than 2 ** 32, that a probe looks at."""
        place = (grams ^ (steps >> np.uint64(7))) + np.uint64(probe) * steps
        return (place >> np.uint64(32)) * n_bits >> np.uint64(32)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Levels read back by asking for one after another."""
        found = np.zeros(len(grams), dtype=np.int64)
        segment = grams & np.uint64(len(self.starts) - 2)
        first, n_bits = self.starts[segment], (np.diff(self.starts) * np.uint64(8))[segment]
        rows, level = np.arange(len(grams)), 1
        while len(rows) and level <= TOP_LEVEL:
            steps = self.steps(grams, level)
            for probe in range(self.probes):
                place = self.places(grams, steps, probe, n_bits)
                byte = self.bits[first + (place >> np.uint64(3))]
                hit = (byte >> (place & np.uint64(7)).astype(np.uint8) & 1).view(bool)
                rows, grams, steps, first, n_bits = rows[hit], grams[hit], steps[hit], first[hit], n_bits[hit]
            found[rows] = level
            level += 1
        return found


def unsigned_values(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


@dataclass
class FilterTable:
    """The segments of a filter that is too large to broadcast: ``segment``, ``size``, ``bits``."""

    table: DataFrame
    segments: int
    probes: int

    def levels(self, grams: DataFrame) -> DataFrame:
        """``gram`` and ``level`` of those of the distinct ``grams.gram`` that the filter has."""
        probes = self.probes

        def look_up(asked: pa.Table, stored: pa.Table) -> pa.Table:
            level = segment_levels(stored, unsigned_values(asked["gram"]), probes)
            return pa.table({"gram": asked["gram"], "level": level}).filter(pa.array(level > 0))

        asked = grams.select("gram", F.col("gram").bitwiseAND(F.lit(self.segments - 1)).alias("segment"))
        return asked.groupBy("segment").cogroup(self.table.groupBy("segment")).applyInArrow(
            look_up, "gram long, level long"
        )

    def block_levels(self, texts: DataFrame, blocks: int) -> DataFrame:
        """``block``, ``segment`` and ``levels``, a byte for each distinct gram of a block in the order of its key.

        ``texts`` has ``text`` and ``block``, one of ``blocks`` numbers.
        """
        probes, segments = self.probes, self.segments

        def ask(key: tuple, rows: pa.Table) -> pa.Table:
            asked = np.concatenate([chunk.asked() for chunk in hashed_chunks(rows)])
            keys, _ = added_up(segment_keys(asked, segments))
            bounds = segment_bounds(keys, segments)
            filled = np.flatnonzero(np.diff(bounds))
            grams = [packed(keys[bounds[i] : bounds[i + 1]]) for i in filled]
            block = np.full(len(filled), key[0].as_py())
            return pa.table({"block": block, "segment": filled, "keys": pa.array(grams, pa.binary())})

        def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
            levels = []
            for row in range(len(asked)):
                grams = keyed_grams(unpacked(asked["keys"].slice(row, 1)), segments)
                levels.append(segment_levels(stored, grams, probes).astype(np.uint8).tobytes())
            return asked.select(["block", "segment"]).append_column("levels", pa.array(levels, pa.binary()))

        # Many more blocks than segments are answered by several copies of each segment.
        copies = F.lit(-(-blocks // segments))
        asked = texts.groupBy("block").applyInArrow(ask, "block long, segment long, keys binary")
        stored = self.table.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies.cast("long") - 1)))
        return asked.withColumn("copy", F.col("block") % copies).groupBy("segment", "copy").cogroup(
            stored.groupBy("segment", "copy")
        ).applyInArrow(answer, "block long, segment long, levels binary")


def segment_levels(stored: pa.Table, grams: np.ndarray, probes: int) -> np.ndarray:
    """Levels of grams of one segment; ``stored`` has its row, or none if it has no gram."""
    if not len(grams) or not len(stored):
        return np.zeros(len(grams), dtype=np.int64)
    bits = np.frombuffer(stored["bits"][0].as_buffer(), dtype=np.uint8)
    return BloomCounts(bits, np.array([0, len(bits)], dtype=np.uint64), probes).levels(grams)


@dataclass
class HashedTexts:
    """Texts as hashes, and what their scores look up in a filter."""

    tokens: np.ndarray
    bounds: np.ndarray  # where each text starts, and the end
    words: np.ndarray  # distinct tokens
    own: np.ndarray  # each token's place in them

    @classmethod
    def read(cls, texts: list[str | None]) -> HashedTexts:
        tokens, bounds = token_hashes(texts)
        return cls(tokens, bounds, *np.unique(tokens, return_inverse=True))

    def asked(self) -> np.ndarray:
        """The grams of all distinct words, then of each token's pair."""
        return np.concatenate([mix(self.words), pairs(self.tokens)])


def hashed_chunks(texts: pa.Table) -> Iterator[HashedTexts]:
    for at in range(0, len(texts), CHUNK):
        yield HashedTexts.read(texts["text"].slice(at, CHUNK).to_pylist())


def build_filter(
    counts: DataFrame, filter_bytes: int, probes: int = 4, segments: int = 256, path: str | None = None
) -> BloomCounts | FilterTable:
    """Store all grams of ``counts`` (``gram``, ``n``, or packed rows; a gram may have many) in a filter.

    All rows of a segment meet in one task, which adds them up and makes the segment as
    large as ``FALSE_HITS`` asks for. ``segments`` is a power of two. The segments are
    written to ``path``, by default a new folder below the shared one; if they have at
    most ``filter_bytes`` together, they are also gathered for a broadcast.
    """
    spark, path = counts.sparkSession, path or run_dir(counts.sparkSession, "ngram-filter")
    entry_bits = -probes / math.log(1 - FALSE_HITS ** (1 / probes))

    def fill(rows: pa.Table) -> pa.Table:
        grams, n = keyed_grams(unpacked(rows["keys"]), segments), unpacked(rows["counts"]).view(np.int64)
        order = np.argsort(grams)
        grams, n = grams[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        grams, level = grams[first], BloomCounts.level(np.add.reduceat(n, first))
        n_bits = 8 * math.ceil(int(level.sum()) * entry_bits / 8)
        bits, k = np.zeros(n_bits, dtype=bool), 1
        while len(grams):
            steps = BloomCounts.steps(grams, k)
            for probe in range(probes):
                bits[BloomCounts.places(grams, steps, probe, np.uint64(n_bits))] = True
            k += 1
            grams, level = grams[level >= k], level[level >= k]
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"segment": rows["segment"][:1], "size": [len(packed)], "bits": pa.array([packed], pa.binary())})

    rows = counts if "keys" in counts.columns else packed_counts(counts, segments)
    rows.groupBy("segment").applyInArrow(
        fill, "segment long, size long, bits binary"
    ).write.parquet(path)
    table = spark.read.parquet(path)
    if (table.agg(F.sum("size")).first()[0] or 0) > filter_bytes:
        return FilterTable(table, segments, probes)
    # A segment without grams is a byte without bits.
    sizes = np.ones(segments, dtype=np.int64)
    for row in table.select("segment", "size").collect():
        sizes[row["segment"]] = row["size"]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    bits = np.zeros(starts[-1], dtype=np.uint8)
    for row in table.select("segment", "bits").toLocalIterator():
        bits[starts[row["segment"]] : starts[row["segment"] + 1]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return BloomCounts(bits, starts.astype(np.uint64), probes)


def answered_levels(chunks: list[HashedTexts], answers: pa.Table, segments: int) -> list[np.ndarray]:
    """For each chunk of a block, the levels of all it asked for, from the answers of the filter's segments."""
    asked = [chunk.asked() for chunk in chunks]
    _, place = np.unique(segment_keys(np.concatenate(asked), segments), return_inverse=True)
    bytes_of = dict(zip(answers["segment"].to_pylist(), answers["levels"].to_pylist()))
    levels = np.frombuffer(b"".join(bytes_of[i] for i in sorted(bytes_of)), dtype=np.uint8)
    return np.split(levels[place], np.cumsum([len(grams) for grams in asked])[:-1])


@dataclass
class NgramModel:
    """Word counts as a written table, and what every worker gets of the model."""

    spark: SparkSession
    counts_path: str
    train_tokens: int
    distinct_tokens: int
    head_grams: np.ndarray
    head_counts: np.ndarray
    filter: BloomCounts | FilterTable
    pair_weight: float

    def score(self, docs: DataFrame, work_dir: str) -> DataFrame:
        """Scores of whole texts, one row per document.

        Columns: ``doc_id``; ``n_tokens`` (words and the end); ``n_known`` (those seen
        in training); ``train_tokens``; ``base_score``, the log10 probability under
        exact smoothed word counts; ``score``, the model's log10 probability. NULL and
        empty texts have one token, the end. Repeated rows are scored row by row.
        """
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        bloom = self.filter if isinstance(self.filter, BloomCounts) else None
        spark, shared = self.spark, self.spark.sparkContext.broadcast(
            (self.head_grams, self.head_counts, bloom, self.train_tokens, self.distinct_tokens)
        )
        weight = self.pair_weight

        def scored(doc_ids: pa.Array, texts: HashedTexts, levels: np.ndarray) -> pa.RecordBatch:
            head, head_n, _, total, distinct = shared.value
            mass = total + BASE_EXTRA * (distinct + 1)
            starts, ends, grams, own = texts.bounds[:-1], texts.bounds[1:], texts.words, texts.own
            place = np.minimum(np.searchsorted(head, grams), max(len(head) - 1, 0))
            in_head = head[place] == grams if len(head) else np.zeros(len(grams), dtype=bool)
            exact = np.where(in_head, head_n[place] if len(head) else 0, 0)
            about = exact.astype(np.float64)
            about[~in_head] = BloomCounts.count(levels[: len(grams)][~in_head])
            n = about[own]
            before = np.roll(n, 1)
            before[starts] = about[np.searchsorted(grams, END)]
            joint = BloomCounts.count(levels[len(grams) :])
            alone = (n + BASE_EXTRA) / mass
            after = np.minimum(joint / np.maximum(before, 1), 1)
            score = np.add.reduceat(np.log10((1 - weight) * alone + weight * after), starts)
            known = in_head[own]
            base = np.where(known, np.log10((exact[own] + BASE_EXTRA) / mass), 0)
            flat, missing = grams[own].view(np.int64), ~known
            gaps = np.concatenate([[0], np.cumsum(np.add.reduceat(missing.astype(np.int64), starts))])
            return pa.RecordBatch.from_arrays(
                [
                    doc_ids,
                    pa.array(ends - starts),
                    pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base, starts)),
                    pa.array(score),
                    pa.ListArray.from_arrays(pa.array(gaps.astype(np.int32)), pa.array(flat[missing])),
                ],
                names=["doc_id", "n_tokens", "head_known", "head_score", "score", "rest"],
            )

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), CHUNK):
                    texts = HashedTexts.read(batch.column(1).slice(at, CHUNK).to_pylist())
                    yield scored(batch.column(0).slice(at, CHUNK), texts, shared.value[2].levels(texts.asked()))

        schema = "doc_id long, n_tokens long, head_known long, head_score double, score double, rest array<long>"
        if bloom:
            scores = docs.mapInArrow(score, schema)
        else:
            segments = self.filter.segments

            def score_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
                chunks, ids = list(hashed_chunks(texts)), texts["doc_id"].combine_chunks()
                levels = answered_levels(chunks, answers, segments)
                rows = [scored(ids.slice(i * CHUNK, CHUNK), c, n) for i, (c, n) in enumerate(zip(chunks, levels))]
                return pa.Table.from_batches(rows)

            size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
            blocks = size // BLOCK_BYTES + 1
            # Both uses of the blocks read the same shuffled texts.
            texts = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
            answers = self.filter.block_levels(texts, blocks)
            scores = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score_block, schema)
        scores.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work_dir}/scores")
        scores = spark.read.parquet(f"{work_dir}/scores")

        mass = self.train_tokens + BASE_EXTRA * (self.distinct_tokens + 1)
        # Words outside the head are rare by definition, so no gram is hot in this join.
        rest = (
            scores.select("row", F.explode("rest").alias("gram"))
            .join(spark.read.parquet(self.counts_path), "gram", "left")
            .groupBy("row")
            .agg(
                F.count("n").alias("rest_known"),
                F.sum(F.log10((F.coalesce("n", F.lit(0)) + BASE_EXTRA) / mass)).alias("rest_score"),
            )
        )
        zero = F.lit(0)
        return scores.drop("rest").join(rest, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("head_known") + F.coalesce("rest_known", zero)).alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            (F.col("head_score") + F.coalesce("rest_score", zero)).alias("base_score"),
            "score",
        )


def fit_ngram_model(
    docs: DataFrame,
    work_dir: str,
    filter_bytes: int = 96 << 20,
    head_size: int = 1 << 17,
    pair_weight: float = 0.15,
) -> NgramModel:
    """Count words and word pairs of all ``docs.text`` and build the model.

    ``head_size`` bounds the exact word counts that are broadcast; the others are
    read from the filter, or joined where they must be exact. A filter of more than
    ``filter_bytes`` is not broadcast but joined, with the same scores. Counts and filter
    are kept below ``work_dir``. An empty table gives a model that knows no word.
    """
    spark, path = docs.sparkSession, f"{work_dir}/words"
    gram_counts(docs, 1).groupBy("gram").agg(F.sum("n").alias("n")).write.parquet(path)
    words = spark.read.parquet(path)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = words.orderBy(F.desc("n"), "gram").limit(head_size).toPandas().sort_values("gram", key=unsigned)

    # Words are stored under a mixed hash, apart from the pairs.
    stored = words.select("gram", "n").mapInArrow(remixed, "gram long, n long")
    segments = max(256, 1 << (int(total) // SEGMENT_TOKENS).bit_length())
    counts = gram_counts(docs, 2, segments).unionByName(packed_counts(stored, segments))
    return NgramModel(
        spark,
        path,
        int(total),
        int(distinct),
        head["gram"].to_numpy(np.int64).view(np.uint64),
        head["n"].to_numpy(np.int64),
        build_filter(counts, filter_bytes, segments=segments, path=f"{work_dir}/filter"),
        pair_weight,
    )


def unsigned(column: pd.Series) -> pd.Series:
    return pd.Series(column.to_numpy(np.int64).view(np.uint64), index=column.index)


def remixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = mix(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(grams), batch.column(1)], names=["gram", "n"])
