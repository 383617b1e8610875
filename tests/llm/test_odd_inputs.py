"""Every document operator on empty tables, NULL rows, clashing columns and a very long text."""

import os

import pytest
from pyspark.sql import functions as F

from tradeweave.llm.hash_index import exact_copies
from tradeweave.llm.license_scan import scan_licenses
from tradeweave.llm.near_copies import near_copies
from tradeweave.llm.ngram_scores import fit_ngram_model
from tradeweave.llm.packing import pack_documents
from tradeweave.llm.pseudonyms import pseudonymise
from tradeweave.llm.resampling import resample
from tradeweave.llm.template_leaks import template_leaks
from tradeweave.llm.toxicity import fit_toxicity

# Names that the operators give to columns of their own.
CLASHING = (
    "bits bucket class_id content depth digest digests end features gain gram held_out hits id item_id keep_id key label length "
    "level members n n_features n_tokens offset part piece place probability rank raw row row_id root score segment sequence_id "
    "set_id size slot start template tokens toxic value values weight window word words"
).split()
#: These return a row for each find, not for each document.
FINDS = ("licences", "leaks")
ITEM = "Which of these 12 rivers flows through Paris and reaches the sea near the town of Le Havre"


def packed(docs, others, path):
    return pack_documents(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def scored(docs, others, path):
    return fit_ngram_model(docs, f"{path}/model").score(docs, f"{path}/scores")


def toxicity(docs, others, path):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"), F.lit(1).alias("score"))
    return fit_toxicity(docs, labels, path).score(docs)


OPERATORS = {
    "packing": packed,
    "pseudonyms": lambda docs, others, path: pseudonymise(docs, b"key"),
    "leaks": template_leaks,
    "toxicity": toxicity,
    "exact copies": lambda docs, others, path: exact_copies(docs, path),
    "licences": lambda docs, others, path: scan_licenses(docs),
    "near copies": lambda docs, others, path: near_copies(docs, path),
    "language model": scored,
    "resampling": resample,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables(spark, tmp_path, name):
    operator, run = OPERATORS[name], iter(range(9))
    items = spark.createDataFrame([(1, ITEM), (2, None), (2, "")], "item_id long, text string")
    rows = lambda docs: sorted(
        map(str, operator(docs, items, str(tmp_path / str(next(run)))).select(*wanted).collect())
    )
    plain = spark.createDataFrame(
        [(1, f"Quiz. {ITEM}"), (2, None), (3, ""), (4, " \n"), (5, "x" * 300_000 + " word" * 100_000), (6, "Call +1 212 555 0100")],
        "doc_id long, text string",
    )
    first = operator(plain, items, str(tmp_path / "first"))
    wanted = [c for c in first.columns if c not in ("sequence_id", "offset")]
    expected = sorted(map(str, first.select(*wanted).collect()))
    if name not in FINDS:
        assert first.select("doc_id").distinct().count() == 6
    extra = plain.select("*", *(F.lit("own").alias(c) for c in CLASHING))
    assert rows(extra) == expected
    assert rows(plain.limit(0)) == []
    assert len(rows(plain.withColumn("text", F.lit(None).cast("string")))) == (0 if name in FINDS else 6)
