"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage
before it kept; ``sf_dir`` is the folder with the tables ``documents``, ``labels`` and
``benchmark``. All stages but the last return the columns of ``docs``.

Stages decide by row, not by ``doc_id``: rows that repeat an id, or have none, are
documents of their own, and of repeated rows one stays. NULL and empty texts are equal
to each other, so one of them is left after the exact deduplication.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.llm.hash_index import exact_copies
from tradeweave.llm.near_copies import near_copies
from tradeweave.llm.packing import pack_documents
from tradeweave.llm.queries import read, tokenizer_file
from tradeweave.llm.template_leaks import template_leaks
from tradeweave.llm.toxicity import fit_toxicity
from tradeweave.session import run_dir

def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``: the ``doc_id``, or a negative number where that is NULL or repeated.

    The number follows from the row's place in its file, so it is the same each time the
    rows are read. It has 63 bits: among a billion such rows, two get the same number
    with a chance of about 5%.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "row-ids")
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not read from files
        docs.write.parquet(f"{work}/docs")
        docs = spark.read.parquet(f"{work}/docs")
    # Written first, so that its size is known when the join is planned.
    docs.groupBy("doc_id").count().where("count > 1").select(
        F.col("doc_id").alias("repeated_id")
    ).write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    own = -1 - F.shiftrightunsigned(place, 1)
    is_unique = F.col("doc_id").isNotNull() & F.col("repeated_id").isNull()
    return (
        docs.select("*", own.alias("place"))
        .join(repeated, F.col("doc_id") == F.col("repeated_id"), "left")
        .select(*docs.columns, F.when(is_unique, F.col("doc_id").cast("long")).otherwise(F.col("place")).alias("row_id"))
    )


def without(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``decide`` returns; it sees each row as a document with an id of its own."""
    rows = with_own_ids(docs)
    dropped = decide(rows.select(F.col("row_id").alias("doc_id"), "text"))
    return rows.join(dropped.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(
        docs.columns
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose calibrated toxicity reaches the threshold."""
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"), run_dir(spark, "toxicity"))
    return without(docs, lambda rows: model.score(rows).where(F.col("score") >= DROP_FROM))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without(docs, lambda rows: exact_copies(rows, run_dir(spark, "hash-index")).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that links of similar texts connect."""
    return without(docs, lambda rows: near_copies(rows, run_dir(spark, "near-copies")).where("doc_id <> class_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = read(spark, sf_dir, "benchmark")
    return without(docs, lambda rows: template_leaks(rows, benchmark, run_dir(spark, "leaks")).where("leaked"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and place it in training sequences."""
    return pack_documents(docs, run_dir(spark, "packing"), tokenizer_file())


#: Documents go when they are likelier toxic than not.
DROP_FROM = 0.5

STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again by the next."""
    docs, work = read(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
