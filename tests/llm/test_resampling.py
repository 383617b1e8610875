"""Importance resampling against a plain version on small rows."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from tradeweave.llm import resampling

TEXTS = [
    "The cat sat on the mat", "the CAT sat", None, "", "...", "Été à la plage, été!", "a1 b2\0c3 K",
    "the cat " * 40, "w" * 5000, "the cat sat on the mat", "x y z x y z",
]
TARGET = ["the cat sat on a mat", "la plage", None]


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return words, [crc32(f.encode()) % 50 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_scores_and_ranks_match_a_plain_version(spark, tmp_path, monkeypatch):
    rows = [(i, t, 1.0) for i, t in enumerate(TEXTS)] + [(3, "the cat", 0.0)]
    source = Counter(b for _, t, _ in rows for b in features(t)[1])
    target = Counter(b for t in TARGET for b in features(t)[1])
    s, t = sum(source.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (s + 50) / ((source[b] + 1) * (t + 50))))
    expected, scored = [], []
    for i, text, _ in rows:
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([i, len(found), weight, score, None])
        if len(words) >= 2:
            scored.append((-score, i, len(expected) - 1))
    for rank, (_, _, at) in enumerate(sorted(scored)[: len(scored) * 60 // 100], 1):
        expected[at][4] = rank
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    like = spark.createDataFrame([(t,) for t in TARGET], "text string")
    key = lambda r: (r[0], r[1])
    for size in (1 << 20, 8):
        monkeypatch.setattr(resampling, "BATCH_BYTES", size)
        out = resampling.resample(docs, like, str(tmp_path / f"{size}"), 60, 2, 50).collect()
        assert sorted(map(list, out), key=key) == sorted(expected, key=key)


def test_pairs_never_cross_texts():
    joined, text, words = resampling.hashed_features([b"a b", b"", b"c"], 1 << 32)
    assert sorted(joined) == sorted(crc32(f) for f in (b"a", b"b", b"c", b"a b"))
    assert sorted(text) == [0, 0, 0, 2] and list(words) == [2, 0, 1]


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs.select("text"), str(tmp_path / "none")).count() == 0
