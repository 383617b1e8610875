"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression.

The lexicon is learned, not given: words and word beginnings that labelled toxic
texts use far more often than others do. A text is then described by a few dense
features (lexicon density, how near to a second-person word the hits stand, capitals,
punctuation, disguised letters), which the trees combine. Isotonic regression turns
the trees' output into a probability.

Only a bounded sample of labelled rows is used for fitting; scoring runs in one pass
over whole texts, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = {
    "you", "your", "yours", "yourself", "u", "ur",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre",
    "tú", "ti", "usted", "ustedes", "vosotros", "vuestro",
}
#: Letters that digits and signs stand for in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
#: Lengths of the word beginnings that the lexicon may hold.
STEMS = (4, 5, 6)
WORD = re.compile(r"[^\W_]+(?:[*@$!]+[^\W_]+)*")

FEATURES = [
    "hits", "density", "weight", "strongest", "near_you", "capitals", "punctuation", "exclaimed", "disguised", "length",
]

_KIND = np.zeros(256, dtype=np.uint8)  # 1: letter, 2: capital, 4: digit or sign, 8: punctuation
_KIND[[*range(97, 123), *range(128, 256)]] = 1
_KIND[65:91] = 3
_KIND[[*range(48, 58), *b"*@$!"]] = 4
_KIND[[*b"!?.,;:#%&*$"]] |= 8


def terms(word: str) -> list[str]:
    """What the lexicon can know of a word: itself, and its beginnings followed by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


class Lexicon(dict):
    """Weights of words by the heaviest of their terms; -1 marks second-person words."""

    max_words = 300_000

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= self.max_words:
            self.clear()
        plain = word.translate(DISGUISES).replace("*", "")
        known = [self.weights[t] for w in {word, plain} for t in terms(w) if t in self.weights]
        value = self[word] = max(known, default=-1.0 if word in SECOND_PERSON else 0.0)
        return value


def describe(text: str, lexicon: Lexicon) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    words = WORD.findall(text.lower())
    data = _KIND[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    if not words or not len(data):
        return [0.0] * len(FEATURES)
    weight = np.fromiter(map(lexicon.__getitem__, words), np.float64, len(words))
    hits, you = np.flatnonzero(weight > 0), np.flatnonzero(weight < 0)
    near = 0.0
    if len(hits) and len(you):
        right = np.searchsorted(you, hits)
        gap = np.minimum(
            np.abs(hits - you[np.minimum(right, len(you) - 1)]), np.abs(hits - you[np.maximum(right - 1, 0)])
        )
        near = float((1 / gap).max())
    letter = data & 1
    disguised = (letter[:-2] & (data[1:-1] >> 2) & letter[2:]).sum() if len(data) > 2 else 0
    return [
        float(len(hits)),
        len(hits) / len(words),
        float(weight[hits].sum()),
        float(weight[hits].max()) if len(hits) else 0.0,
        near,
        float(np.count_nonzero(data & 2)) / len(data),
        float(np.count_nonzero(data & 8)) / len(data),
        text.count("!") / len(data),
        float(disguised) / len(words),
        float(np.log1p(len(words))),
    ]


def with_features(docs: DataFrame, weights: dict[str, float], columns: list[str]) -> DataFrame:
    """``columns`` (numbers) of ``docs`` and ``features``, an array over each whole ``text``."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(weights)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(shared.value)
        for batch in batches:
            rows = [describe(t or "", lexicon) for t in batch.column(len(columns)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], pa.array(rows, pa.list_(pa.float64()))],
                names=[*columns, "features"],
            )

    kept = docs.select(*(F.col(c).cast("long") for c in columns), "text")
    schema = ", ".join([*(f"{c} long" for c in columns), "features array<double>"])
    return kept.mapInArrow(compute, schema)


def learn_lexicon(sample: DataFrame, min_evidence: float, max_terms: int) -> dict[str, float]:
    """Terms that toxic texts use far more often, with their log odds.

    ``sample`` has ``text`` and ``toxic``. A term's evidence is the likelihood ratio
    statistic of its presence against the label; the strongest ``max_terms`` count.
    """

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = list({t for w in set(WORD.findall((text or "").lower())) for t in terms(w)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int64())],
                    names=["term", "toxic"],
                )

    texts, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < texts:
        return {}
    share = toxic / texts
    hit, miss = F.col("hit"), F.col("n") - F.col("hit")
    evidence = 2 * (
        F.when(hit > 0, hit * F.log(hit / (F.col("n") * share))).otherwise(0)
        + F.when(miss > 0, miss * F.log(miss / (F.col("n") * (1 - share)))).otherwise(0)
    )
    found = (
        sample.select("text", F.col("toxic").cast("long").alias("toxic"))
        .mapInArrow(distinct_terms, "term string, toxic long")
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("hit"))
        .where((hit > 2 * F.col("n") * share) & (evidence >= min_evidence))
        .select("term", F.log((hit + 0.5) * (1 - share) / ((miss + 0.5) * share)).alias("weight"), evidence.alias("g"))
        .orderBy(F.desc("g"), "term")
        .limit(max_terms)
        .collect()
    )
    return {r["term"]: r["weight"] for r in found}


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    base_rate: float
    trees: GBTClassificationModel | None
    scale: IsotonicRegressionModel | None

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of every row; NULL texts are empty texts.

        Without both labels in the training rows the score is their share of toxic ones.
        """
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.base_rate).alias("score"))
        raw = raw_scores(self.trees, with_features(docs, self.weights, ["doc_id"]))
        return self.scale.transform(raw).select(
            "doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score")
        )


def raw_scores(trees: GBTClassificationModel, described: DataFrame) -> DataFrame:
    scored = trees.transform(described.withColumn("features", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    work_dir: str,
    max_rows: int = 20_000,
    min_evidence: float = 20.0,
    max_terms: int = 5_000,
    rounds: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers.

    At most ``max_rows`` labelled documents are used, picked by a hash of their ids;
    labels that are NULL, or whose document is missing, are left out. A quarter of
    them calibrates the trees. The sample is kept below ``work_dir``.
    """
    spark = docs.sparkSession
    picked = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # Two numbers for each of at most max_rows rows.
    docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").repartition(
        2 * spark.sparkContext.defaultParallelism, "doc_id"
    ).write.parquet(f"{work_dir}/sample")
    sample = spark.read.parquet(f"{work_dir}/sample")

    weights = learn_lexicon(sample, min_evidence, max_terms)
    rate = sample.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    if not 0 < rate < 1:
        return ToxicityModel({}, float(rate), None, None)
    described = with_features(sample, weights, ["doc_id", "toxic"])
    described.coalesce(4).write.parquet(f"{work_dir}/described")
    described = spark.read.parquet(f"{work_dir}/described").withColumn("label", F.col("toxic").cast("double"))

    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    fits = described.where(~calibrates).withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.2, seed=1).fit(fits)
    held = raw_scores(trees, described.where(calibrates)).select("label", "raw")
    if held.isEmpty():
        held = raw_scores(trees, described).select("label", "raw")
    scale = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held)
    return ToxicityModel(weights, float(rate), trees, scale)
