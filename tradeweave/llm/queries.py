"""The operators applied to whole tables: ``(spark, root) -> DataFrame``.

``root`` is the folder with ``documents.parquet``, ``labels.parquet``, ``benchmark.parquet``,
``pages.parquet`` and ``embeddings.parquet``. Intermediate tables go to a new folder below the shared one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.llm.hash_index import exact_copies
from tradeweave.llm.license_scan import scan_licenses
from tradeweave.llm.main_text import main_text
from tradeweave.llm.near_copies import near_copies
from tradeweave.llm.ngram_scores import fit_ngram_model
from tradeweave.llm.packing import pack_documents
from tradeweave.llm.pseudonyms import pseudonymise
from tradeweave.llm.resampling import resample
from tradeweave.llm.template_leaks import template_leaks
from tradeweave.llm.toxicity import fit_toxicity
from tradeweave.llm.vector_codes import compress_vectors
from tradeweave.session import run_dir

#: Scores from here on count as toxic.
TOXIC_FROM = 0.3
#: Replace it by a secret of your own: whoever has the key can restore the values.
EXAMPLE_KEY = b"example key"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return pack_documents(read(spark, root, "documents"), run_dir(spark, "packing"), tokenizer_file())


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal numbers and dates replaced."""
    return pseudonymise(read(spark, root, "documents"), EXAMPLE_KEY)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, re-parameterised ones included."""
    docs, benchmark = read(spark, root, "documents"), read(spark, root, "benchmark")
    return template_leaks(docs, benchmark, run_dir(spark, "leaks"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a quarter of the ids is held out from learning."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = fold(4) == 2
    model = fit_toxicity(docs, labels.where(~held_out), run_dir(spark, "toxicity"))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(read(spark, root, "documents"), run_dir(spark, "hash-index"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """All licence notices in all documents."""
    return scan_licenses(read(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of similar texts and its number of links."""
    return near_copies(read(spark, root, "documents"), run_dir(spark, "near-copies"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability; a tenth of the ids is held out from learning."""
    docs, held_out, work = read(spark, root, "documents"), fold(10) == 0, run_dir(spark, "ngrams")
    model = fit_ngram_model(docs.where(~held_out), work)
    return model.score(docs, work).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    return main_text(read(spark, root, "pages"), run_dir(spark, "main-text"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark; the quarter that is drawn has ranks."""
    docs, benchmark = read(spark, root, "documents"), read(spark, root, "benchmark")
    return resample(docs, benchmark, run_dir(spark, "resampling"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as four codebook entries, with its error."""
    return compress_vectors(read(spark, root, "embeddings"), run_dir(spark, "vector-codes"))
