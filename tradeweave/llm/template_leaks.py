"""Benchmark questions in documents, also when their numbers, names or units were changed.

Texts are reduced to templates: numbers, units and names become typed placeholders,
case and punctuation go. Windows of template words are hashed and joined with those of
the benchmark. Windows with names are also hashed with the names as plain words, since
a copy in another case shows other words as names. Where enough of an item's windows
occur in a document, the values behind the placeholders are lined up: the item is leaked
if most values are unchanged, or if each was replaced by one and the same value
throughout, as a re-parameterised copy does.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER, UNIT, NAME = "⟨number⟩", "⟨unit⟩", "⟨name⟩"
#: Stand around names until those become placeholders or plain words.
OPEN, CLOSE = "\ue000", "\ue001"
#: Units that are placeholders when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs ms day days hour hours minute minutes"
    " second seconds week weeks month months year years meter meters metre metres mile miles foot feet inch inches"
    " gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons dollar"
    " dollars cent cents euro euros mph kmh kph hz khz mhz ghz w kw v a n pa c f k"
).split()


def single_spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\s\x0B]+", " "))


def marked_template(text: Column) -> Column:
    """The template of a single-spaced text with its names in marks, with as many space-separated words.

    A name is a capitalised word that does not start a sentence.
    """
    out = F.regexp_replace(text, r"(?<=[^ .!?:;\"*#%&$|] )\p{Lu}\p{L}*+", f"{OPEN}$0{CLOSE}")
    out = F.regexp_replace(F.lower(out), r"(?<![\p{L}\d])\d++(?:[.,:/]\d++)*+", NUMBER)
    out = F.regexp_replace(out, rf"(?<={NUMBER} ?){OPEN}?(?:{'|'.join(UNITS)}){CLOSE}?(?!\p{{L}})", UNIT)
    return F.regexp_replace(out, rf"[^\p{{L}}\d ⟨⟩{OPEN}{CLOSE}]++", "")


def named(marked: Column) -> Column:
    """A marked template with placeholders for its names."""
    return F.regexp_replace(marked, f"{OPEN}[^{CLOSE} ]*+{CLOSE}", NAME)


def template_windows(texts: DataFrame, id_column: str, width: int, places: bool = True) -> DataFrame:
    """``id_column``, ``place`` and ``hash`` of every window of ``width`` template words.

    Every place has two rows: one with placeholders for names, one with the names as plain words.
    Without ``places``, each text has one row per different hash, and no column ``place``.
    """
    marked = texts.select(id_column, marked_template(single_spaced(F.col("text"))).alias("marked"))
    words = marked.select(
        id_column,
        F.split(named(F.col("marked")), " ").alias("words"),
        F.split(F.translate("marked", OPEN + CLOSE, ""), " ").alias("plain"),
    )
    last = F.size("words") - width

    def hashes(column: str) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(*(F.get(F.col(column), i + k) for k in range(width))),
        )

    windows = words.select(
        id_column,
        (last + 1).alias("places"),
        F.when(last >= 0, F.concat(hashes("words"), hashes("plain"))).alias("hashes"),
    )
    if not places:
        return windows.select(id_column, F.explode_outer(F.array_distinct("hashes")).alias("hash"))
    # The outer form keeps the optimizer from computing the array once more for a filter on its size.
    return windows.select(id_column, "places", F.posexplode_outer("hashes").alias("at", "hash")).select(
        id_column, F.when(F.col("places") > 0, F.col("at") % F.col("places")).alias("place"), "hash"
    )


def slot_values(texts: DataFrame, id_column: str) -> DataFrame:
    """``id_column``, ``place``, ``slot`` (its type) and ``value`` of every placeholder."""
    raw = single_spaced(F.col("text"))
    words = texts.select(
        id_column, F.arrays_zip(F.split(named(marked_template(raw)), " ").alias("slot"), F.split(raw, " ").alias("value")).alias("w")
    )
    value = F.lower(F.regexp_replace("word.value", r"^[^\p{L}\d]+|[^\p{L}\d]+$", ""))
    return (
        words.select(id_column, F.posexplode_outer("w").alias("place", "word"))
        .where(F.col("word.slot").contains("⟨"))
        .select(id_column, "place", F.col("word.slot").alias("slot"), value.alias("value"))
    )


def word_count(text: Column) -> Column:
    return F.size(F.split(single_spaced(text), " "))


def template_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    work_dir: str,
    width: int = 5,
    min_words: int = 3,
    min_coverage: float = 0.8,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Benchmark items found in documents: one row per ``doc_id`` and ``item_id``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Columns: ``coverage``, the share of the item's template windows that the document
    has; ``n_slots``, placeholders lined up; ``n_changed``, those with another value
    than the item's; ``consistent``, whether some occurrence replaces equal values by
    equal values; ``leaked``, true if so or if some occurrence keeps most values. Only
    pairs that reach ``min_coverage`` are returned. An item of fewer than ``width`` words
    is one window of its own length; one of fewer than ``min_words`` words would be found
    in ordinary text and is not sought. NULL and empty texts match nothing. Rows that
    repeat an id count as one text.

    The benchmark's windows are broadcast up to ``broadcast_rows``; beyond that the
    windows of both sides are shuffled. A document's equal windows are joined once; their
    places are looked up only where an item is covered. What is found (numbers only) is
    kept below ``work_dir``.
    """
    spark = docs.sparkSession
    benchmark = benchmark.where(F.col("item_id").isNotNull() & (word_count(F.col("text")) >= min_words))
    benchmark = benchmark.select("item_id", "text", F.least(word_count(F.col("text")), F.lit(width)).alias("width"))
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    # Usually just one width; at most as many as a window has words.
    widths = sorted(r["width"] for r in benchmark.select("width").distinct().collect()) or [width]

    def windows(texts: Callable[[int], DataFrame], id_column: str, places: bool = True) -> DataFrame:
        frames = [template_windows(texts(w), id_column, w, places) for w in widths]
        return reduce(DataFrame.unionByName, frames)

    windows(lambda w: benchmark.where(F.col("width") == w), "item_id").dropna().withColumnRenamed(
        "place", "item_place"
    ).distinct().write.parquet(f"{work_dir}/benchmark")
    sought = spark.read.parquet(f"{work_dir}/benchmark")
    small = sought.count() <= broadcast_rows
    sizes = sought.groupBy("item_id").agg(F.countDistinct("item_place").alias("windows"))
    (
        windows(lambda w: docs, "doc_id", places=False)
        .join(F.broadcast(sought) if small else sought, "hash")
        .groupBy("doc_id", "item_id")
        .agg(F.countDistinct("item_place").alias("found"))
        .join(sizes, "item_id")
        .select("doc_id", "item_id", (F.col("found") / F.col("windows")).alias("coverage"))
        .where(F.col("coverage") >= min_coverage)
        .write.parquet(f"{work_dir}/covered")
    )
    covered = spark.read.parquet(f"{work_dir}/covered")

    # An occurrence of an item is a distance between places in the document and in the item.
    # Of equal windows of an item, the first and the last are enough to find it.
    holders = docs.join(covered, "doc_id", "left_semi")
    ends = sought.groupBy("item_id", "hash").agg(F.array(F.min("item_place"), F.max("item_place")).alias("ends"))
    occurrences = (
        windows(lambda w: holders, "doc_id")
        .join(ends, "hash")
        .join(covered, ["doc_id", "item_id"], "left_semi")
        .select("doc_id", "item_id", "place", F.explode(F.array_distinct("ends")).alias("item_place"))
        .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )
    item_slots = slot_values(benchmark, "item_id").withColumnRenamed("value", "item_value")
    doc_slots = slot_values(holders, "doc_id")
    lined_up = (
        occurrences.join(item_slots, "item_id")
        .withColumn("place", F.col("place") + F.col("shift"))
        .join(doc_slots, ["doc_id", "place", "slot"])
    )
    by_value = lined_up.groupBy("doc_id", "item_id", "shift", "slot", "item_value").agg(
        F.count("*").alias("n_slots"),
        F.count_if(F.col("value") != F.col("item_value")).alias("n_changed"),
        (F.min("value") == F.max("value")).alias("same"),
    )
    by_occurrence = by_value.groupBy("doc_id", "item_id", "shift").agg(
        F.sum("n_slots").alias("n_slots"), F.sum("n_changed").alias("n_changed"), F.min("same").alias("same")
    )
    kept = F.col("same") | (2 * F.col("n_changed") < F.col("n_slots"))
    slots = by_occurrence.withColumn("kept", kept).groupBy("doc_id", "item_id").agg(
        F.max("n_slots").alias("n_slots"),
        F.min("n_changed").alias("n_changed"),
        F.max("same").alias("same"),
        F.max("kept").alias("kept"),
    )
    return covered.join(slots, ["doc_id", "item_id"], "left").select(
        "doc_id",
        "item_id",
        "coverage",
        F.coalesce("n_slots", F.lit(0)).alias("n_slots"),
        F.coalesce("n_changed", F.lit(0)).alias("n_changed"),
        F.coalesce("same", F.lit(True)).alias("consistent"),
        F.coalesce("kept", F.lit(True)).alias("leaked"),
    )
