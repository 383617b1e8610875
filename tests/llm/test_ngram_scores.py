"""Language-model scores against counts made by hand on small rows."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeweave.llm.ngram_scores import build_filter, fit_ngram_model

# Made-up texts, odd ones included.
TEXTS = ["A b\tc a", "a b", None, "", "  b \x0b É é ", "x" * 5000 + " b", "a b"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_base_score_is_exact(spark, tmp_path):
    docs = frame(spark, [*TEXTS, "unknown words a"])
    train = docs.where("doc_id < 7")
    model = fit_ngram_model(train, str(tmp_path / "m"), filter_bytes=1 << 16, head_size=2)
    rows = {r["doc_id"]: r for r in model.score(docs, str(tmp_path / "s")).collect()}
    counts = Counter(t for text in TEXTS for t in tokens(text))
    total = sum(counts.values())
    assert len(rows) == 8
    for i, text in enumerate([*TEXTS, "unknown words a"]):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(own), sum(t in counts for t in own))
        assert rows[i]["train_tokens"] == total
        assert rows[i]["score"] <= 0


def test_filter_reads_levels_back(spark):
    grams = np.arange(1, 2001, dtype=np.int64) * 7_919_123_456_789
    counts = [(int(g), int(i % 40) + 1) for i, g in enumerate(grams)]
    bloom = build_filter(spark.createDataFrame(counts, "gram long, n long"), 1 << 16, segments=4)
    level = bloom.levels(grams.view(np.uint64))
    true = bloom.level(np.array([n for _, n in counts]))
    assert (level >= true).all() and (level == true).mean() > 0.95


def test_filter_grows_with_its_grams(spark):
    known, unknown = np.random.default_rng(3).integers(0, 2**63, (2, 50_000))
    counts = spark.createDataFrame([(int(g), 1) for g in known], "gram long, n long")
    bloom = build_filter(counts, 1 << 17, segments=4)
    assert (bloom.levels(known.view(np.uint64)) >= 1).all()
    assert (bloom.levels(unknown.view(np.uint64)) > 0).mean() < 0.02
    assert (build_filter(counts, 1 << 14, segments=4).levels(counts).count()) == 50_000


def test_joined_filter_gives_the_same_scores(spark, tmp_path):
    docs = frame(spark, [*TEXTS, "unknown words a"])
    scores = []
    for name, most in (("joined", 1), ("sent", 1 << 16)):
        model = fit_ngram_model(docs.where("doc_id < 7"), str(tmp_path / name), filter_bytes=most, head_size=2)
        scores.append(sorted(model.score(docs, str(tmp_path / f"{name}-scores")).collect()))
    assert scores[0] == scores[1] and len(scores[0]) == 8


def test_a_block_asks_for_each_gram_once(spark, tmp_path):
    docs = frame(spark, ["a b a c"] * 300)
    model = fit_ngram_model(docs, str(tmp_path / "m"), filter_bytes=1)
    answers = model.filter.block_levels(docs.withColumn("block", F.lit(0)), 1).collect()
    # Four words with the end, and five pairs; all of them are known.
    assert sorted(b for r in answers for b in r["levels"]) == [9] * 8 + [10]
    assert len({r["segment"] for r in answers}) == len(answers)


def test_empty_table(spark, tmp_path):
    docs = frame(spark, [])
    model = fit_ngram_model(docs, str(tmp_path / "m"), filter_bytes=1 << 16)
    assert model.score(docs, str(tmp_path / "s")).count() == 0
    assert model.score(frame(spark, ["a"]), str(tmp_path / "t")).first()["n_known"] == 0
