"""Packing tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths, what block-diagonal attention computes). Pieces are
placed longest first. Each goes to the open sequence that can take it under
every capacity and has the best score: the largest weighted dot product of the
piece's needs with what is left, or the smallest weighted norm of what would
remain. A piece that fits nowhere opens a new sequence.

Pieces are dealt by a hash of their identity into blocks of bounded size, and
every block is packed by one task; a lost task packs the same block again with
the same result.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = f"{PIECES}, sequence_id long, offset long"


#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordCache:
    """Token ids of whole texts, looked up word by word.

    ``path`` names a byte-level BPE vocabulary of ``tokenizers`` whose ids follow
    the order of its merges. Such a tokenizer never merges across a space or line
    break that stands alone, so the ids of a text are those of its space-led words
    in turn. Texts with other white space or special tokens are tokenised whole.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncommon = [*special, "  ", "\n\n", " \n", "\n "]
        # Printable Latin-1 bytes stand for themselves in the file; the others follow from 256 on.
        plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
        other = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(byte_of[c] for c in w): i for w, i in vocabulary.items() if w not in special}
        self.encode_word = Encoding(
            "words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.max_words = max_words
        self.words: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def ids(self, text: str) -> bytes:
        """The ids as unsigned 32-bit numbers."""
        if any(s in text for s in self.uncommon) or not text.replace("\n", "").isprintable():
            return self.whole(text)
        words = text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")
        known = self.words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > self.max_words:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = array("I", self.encode_word(w)).tobytes()
            return b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def word_cache(path: str) -> WordCache:
    return WordCache(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int) -> DataFrame:
    """Tokenise documents and cut the long ones.

    A document's ids are those of its text followed by ``end_id``. Documents over
    ``max_tokens`` are cut from the end, so that every piece but the first is full.
    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = cache.ids(text or "") + end
                total = len(ids) // 4
                stop = total % max_tokens or max_tokens
                start = piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + max_tokens, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, PIECE_TYPES)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def best_fit(
    needs: np.ndarray,
    capacity: np.ndarray,
    weights: np.ndarray,
    rule: str = "norm",
) -> tuple[np.ndarray, int]:
    """Place pieces, given in order, into bins; returns each one's bin and the number of bins.

    ``needs`` has one row per piece and one column per capacity. Bins in the same
    state are interchangeable, so the search runs over distinct states only.
    """
    scale = weights / np.maximum(capacity, 1) ** 2
    states = np.zeros((64, len(capacity)), dtype=np.int64)
    held = np.zeros(64, dtype=np.int64)  # bins in each state
    bins: list[list[int]] = []
    index: dict[tuple, int] = {}
    n_states = n_bins = 0
    placed = np.empty(len(needs), dtype=np.int64)
    for i, need in enumerate(needs):
        left = states[:n_states] - need
        fits = np.flatnonzero((left >= 0).all(axis=1) & (held[:n_states] > 0))
        if len(fits):
            if rule == "norm":
                best = fits[np.argmin((left[fits] ** 2) @ scale)]
            elif rule == "dot":
                best = fits[np.argmax((states[fits] * need) @ scale)]
            else:
                raise ValueError(f"rule must be 'norm' or 'dot', not {rule!r}")
            own, after = bins[best].pop(), left[best]
            held[best] -= 1
        else:
            own, after = n_bins, capacity - need
            n_bins += 1
        placed[i] = own
        if after.min() <= 0:
            continue
        at = index.get(tuple(after.tolist()))
        if at is None:
            if n_states == len(states):
                # Drop the states that no bin is in before growing the table.
                live = np.flatnonzero(held)
                bins, n_states = [bins[s] for s in live], len(live)
                room = max(64, 2 * n_states) - n_states
                states = np.concatenate([states[live], np.zeros((room, len(capacity)), dtype=np.int64)])
                held = np.concatenate([held[live], np.zeros(room, dtype=np.int64)])
                index = {tuple(s): k for k, s in enumerate(states[:n_states].tolist())}
            at = index[tuple(after.tolist())] = n_states
            states[at] = after
            bins.append([])
            n_states += 1
        bins[at].append(own)
        held[at] += 1
    return placed, n_bins


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int,
    max_docs: int,
    max_attention: int,
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1),
    rule: str = "norm",
    block_rows: int = 10_000,
) -> DataFrame:
    """Give every piece a sequence and an offset in it.

    Adds ``sequence_id`` and ``offset`` (gapless from 0 in each sequence). Pieces
    are packed in blocks of about ``block_rows``; only the last sequences of a
    block can be left with room that another block's pieces would have filled.
    A piece that exceeds a capacity on its own stops the run.
    """
    n_blocks = max(1, round(pieces.where(F.col("length") < max_tokens).count() / block_rows))
    capacity = np.array([max_tokens, max_docs, max_attention], dtype=np.int64)

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        length = block["length"].to_numpy()
        needs = np.stack([length, np.ones_like(length), length**2], axis=1)
        if len(needs) and (needs > capacity).any():
            raise ValueError("a piece exceeds the capacities of an empty sequence")
        own, _ = best_fit(needs, capacity, np.array(weights), rule)
        block = block.assign(sequence_id=own * n_blocks + key[0])
        before = block.groupby("sequence_id")["length"].cumsum() - block["length"]
        return block.assign(offset=before).drop(columns="block")

    # A full piece is a sequence of its own; only the others compete for room.
    whole = F.col("length") == max_tokens
    alone = (max_docs >= 1) and max_tokens**2 <= max_attention
    identity = F.xxhash64("doc_id", "piece", "start", "ids_crc32")
    blocks = pieces.where(~whole if alone else F.lit(True)).withColumn("block", F.pmod(identity, F.lit(n_blocks)))
    packed = blocks.groupBy("block").applyInPandas(pack, PLACES)
    if not alone:
        return packed
    # Negative numbers, from the piece's place in its partition, are free for full pieces.
    full = pieces.where(whole).select(
        *pieces.columns,
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return packed.unionByName(full)


def pack_documents(
    docs: DataFrame,
    work_dir: str,
    tokenizer_file: str,
    max_tokens: int = 1024,
    max_docs: int | None = None,
    max_attention: int | None = None,
    end_id: int = 2,
    rule: str = "norm",
) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``. NULL texts are empty texts: their only token is the
    end token. Repeated rows are packed once per row. Without ``max_docs`` and
    ``max_attention`` those capacities are as high as ``max_tokens`` can need, so
    they never bind. The pieces (numbers, no text) are kept below ``work_dir``.
    """
    token_pieces(docs, tokenizer_file, max_tokens, end_id).write.parquet(f"{work_dir}/pieces")
    pieces = docs.sparkSession.read.parquet(f"{work_dir}/pieces")
    return pack_pieces(
        pieces, max_tokens, max_docs or max_tokens, max_attention or max_tokens**2, rule=rule
    )
