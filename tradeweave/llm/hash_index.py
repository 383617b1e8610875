"""Exact duplicates through an extendible-hash index kept on shared files.

Every text gets a 64-bit key. The leading bits of the key address a directory
slot; while a bucket holds more distinct keys than its capacity, it is split
by one more bit, and the directory doubles when a bucket needs more bits than
the directory has. A bucket is thus a contiguous key range, and each belongs to
one owner task. The owner chains the different texts that share a key and
compares whole texts, so a key collision never merges two texts.

Copies are counted up before they travel: however often a text occurs, its
owner gets at most ``SENDERS`` rows of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of these characters count as one space when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Buckets hold at least so many keys, and more once there would be over 2 ** MOST_BITS buckets.
SMALLEST_BUCKET, MOST_BITS = 256, 16
#: Largest number of rows in which one text reaches its owner.
SENDERS = 4


def normalised_text(text: Column) -> Column:
    """The text as it is compared: NULL as empty, white-space runs as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def bucket_directory(keys: DataFrame, key_bits: int, capacity: int, max_depth: int, depth: int = 0) -> DataFrame:
    """The directory of an extendible hash table over ``keys.key``.

    Returns one row per used slot of the directory: ``slot`` (the leading
    ``max_depth`` bits of a key) and ``bucket`` (the first slot of the key range
    that the slot's bucket owns). The table starts with ``2 ** depth`` buckets. A
    bucket is split until it holds at most ``capacity`` distinct keys or is
    ``max_depth`` bits deep; the directory never has more than ``2 ** max_depth`` rows.
    """
    slots = (
        keys.select("key")
        .distinct()
        .groupBy(slot_of(F.col("key"), key_bits, max_depth).alias("slot"))
        .agg(F.count("*").alias("n_keys"))
    )
    # One row per slot and depth: the bucket the slot would belong to at that depth.
    levels = slots.select(
        "slot", "n_keys", F.explode(F.sequence(F.lit(depth), F.lit(max_depth))).alias("depth")
    ).withColumn(
        "bucket",
        F.expr(f"shiftleft(shiftrightunsigned(slot, {max_depth} - depth), {max_depth} - depth)"),
    )
    loads = levels.groupBy("depth", "bucket").agg(F.sum("n_keys").alias("load"))
    settled = loads.where((F.col("load") <= capacity) | (F.col("depth") == max_depth))
    return (
        levels.join(settled.select("depth", "bucket"), ["depth", "bucket"])
        .groupBy("slot")
        .agg(F.min_by("bucket", "depth").alias("bucket"))
    )


def slot_of(key: Column, key_bits: int, max_depth: int) -> Column:
    return F.shiftrightunsigned(key, key_bits - max_depth) if max_depth else F.lit(0).cast("long")


def exact_copies(
    docs: DataFrame,
    index_dir: str,
    capacity: int | None = None,
    max_depth: int | None = None,
    key_bits: int = 64,
) -> DataFrame:
    """Groups of documents with equal text, one row per input row.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The index is
    written below ``index_dir``, a new folder that all executors reach.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``
    (rows in the group), ``kept`` and ``text_sha256`` (of the normalised text, as
    lowercase hex). NULL texts are empty texts, and equal each other. NULL ids
    lose to any other id; a group with only NULL ids keeps all of them. Rows that
    repeat an id share its fate. An empty table gives no rows.

    ``capacity`` (keys in a bucket) and ``max_depth`` follow from the number of keys
    unless given.
    ``key_bits`` shortens the keys, which makes collisions common enough to test.
    """
    spark = docs.sparkSession
    text = normalised_text(F.col("text"))
    key = F.shiftrightunsigned(F.xxhash64("content"), 64 - key_bits)
    contents = docs.select("doc_id", text.alias("content")).withColumn("key", key)
    contents.select(
        "doc_id", "key", F.unhex(F.sha2("content", 256)).alias("digest")
    ).write.parquet(f"{index_dir}/entries")
    entries = spark.read.parquet(f"{index_dir}/entries")

    n_keys = entries.agg(F.approx_count_distinct("key")).first()[0]
    capacity = capacity or max(SMALLEST_BUCKET, n_keys >> MOST_BITS)
    depth = math.ceil(math.log2(max(1, n_keys / capacity)))
    # Keys are hashes, so buckets end within a few bits of the average depth.
    max_depth = min(key_bits, depth + 4) if max_depth is None else max_depth
    first_depth = max(0, min(depth, max_depth) - 2)
    bucket_directory(entries, key_bits, capacity, max_depth, first_depth).write.parquet(f"{index_dir}/directory")
    directory = spark.read.parquet(f"{index_dir}/directory")

    # At most 2 ** (MOST_BITS + 5) rows of two numbers, so the directory can be broadcast.
    placed = contents.withColumn("slot", slot_of(F.col("key"), key_bits, max_depth)).join(
        F.broadcast(directory), "slot"
    )
    sender = F.spark_partition_id() % SENDERS
    sent = placed.groupBy("bucket", "key", "content", sender.alias("sender")).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Dealt by bucket, the texts of a key meet in its owner task and are compared there.
    owned = sent.repartition("bucket").groupBy("bucket", "key", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    (
        owned.select("bucket", "key", F.unhex(F.sha2("content", 256)).alias("digest"), "keep_id", "group_size")
        .sortWithinPartitions("bucket", "key", "digest")
        .write.parquet(f"{index_dir}/buckets")
    )
    buckets = spark.read.parquet(f"{index_dir}/buckets")

    return entries.join(buckets, ["key", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
