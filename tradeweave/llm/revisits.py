"""Full records for crawl captures that only said "not modified".

A revisit is joined as of its time to the latest earlier full response of the same
canonical URL. Its validators are compared with the response's, and the headers that a
304 answer may update are merged into the stored ones.

The as-of join has two levels, so that no URL is one task's work: within a period each
revisit looks back at that period's captures; across periods one row per URL and period
carries the latest response forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that replace those of the stored response.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def canonical_url(url: Column) -> Column:
    """The URL without scheme, user, ``www.``, default port, fragment and final slash.

    The host is in lower case and query parameters are sorted. NULL stays NULL.
    """
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), ordered)).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that then clash, the last one stays."""
    entries = F.transform(
        F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")),
    )
    last = F.filter(
        entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda o: o["key"] == e["key"])
    )
    return F.map_from_entries(last)


def latest_before(captures: DataFrame, period_seconds: int) -> DataFrame:
    """``record_id`` of each revisit and ``response_id`` of the latest earlier response.

    ``captures``: ``record_id``, ``page`` (canonical URL), ``at`` (seconds) and ``full``.
    """
    own = captures.withColumn("period", F.floor(F.col("at") / period_seconds))
    response = F.when(F.col("full"), F.struct("at", "record_id"))
    earlier = Window.partitionBy("page", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = own.withColumn("here", F.max(response).over(earlier)).where("NOT full")
    periods_before = Window.partitionBy("page").orderBy("period")
    # One row for each period with responses, and for each one in which a revisit found none.
    ends = (
        own.where("full")
        .groupBy("page", "period")
        .agg(F.max(F.struct("at", "record_id")).alias("latest"))
    )
    asked = within.where("here IS NULL").select("page", "period").distinct()
    marks = asked.withColumn("latest", F.lit(None).cast("struct<at: long, record_id: long>")).unionByName(
        ends.select("page", "period", "latest")
    )
    carried = (
        marks.groupBy("page", "period")
        .agg(F.max("latest").alias("latest"))
        .withColumn("before", F.max("latest").over(periods_before.rowsBetween(Window.unboundedPreceding, -1)))
        .select("page", "period", "before")
    )
    return within.join(carried, ["page", "period"], "left").select(
        "record_id", F.coalesce("here.record_id", "before.record_id").alias("response_id")
    )


def resolve_revisits(records: DataFrame, period_seconds: int = 86_400) -> DataFrame:
    """Complete every revisit (status 304) from the latest earlier full response (status 200).

    ``records``: ``record_id`` (unique), ``url``, ``captured_at`` (timestamp), ``status``,
    ``headers`` (map) and ``body``. One row per revisit: ``record_id``, ``url``,
    ``captured_at``, ``response_id``, ``validators`` (``match``, ``mismatch``, or ``none`` if the
    two have no validator in common), ``headers`` and ``body``. Entity tags are compared
    without their weak mark and take precedence over ``last-modified``. A revisit without an
    earlier response has a NULL ``response_id``; on a mismatch the response is named but not
    used, so ``headers`` are the revisit's own and ``body`` is NULL. Captures of the same
    second are not earlier. Records without URL, time or id are no responses, and as revisits
    stay unresolved.
    """
    records = records.select("record_id", "url", "captured_at", "status", "headers", "body")
    captures = records.where(F.col("status").isin(200, 304)).select(
        F.col("record_id").cast("long"),
        canonical_url(F.col("url")).alias("page"),
        F.col("captured_at").cast("timestamp").cast("long").alias("at"),
        (F.col("status") == 200).alias("full"),
    )
    found = latest_before(captures.dropna(), period_seconds)
    responses = records.where("status = 200").select(
        F.col("record_id").alias("response_id"), lower_names(F.col("headers")).alias("stored"), F.col("body").alias("content")
    )
    revisits = records.where("status = 304").drop("body", "status").withColumn("headers", lower_names(F.col("headers")))
    tag = lambda c: F.regexp_replace(F.col(c)["etag"], r"^W/", "")
    seen = lambda c: F.col(c)["last-modified"]
    same = F.coalesce(tag("headers") == tag("stored"), seen("headers") == seen("stored"))
    usable = F.col("stored").isNotNull() & F.coalesce(same, F.lit(True))
    updates = F.map_filter("headers", lambda k, v: k.isin(UPDATED_HEADERS))
    kept = F.map_filter("stored", lambda k, v: ~F.map_contains_key(updates, k))
    return (
        revisits.join(found, "record_id", "left")
        .join(responses, "response_id", "left")
        .select(
            "record_id",
            "url",
            "captured_at",
            "response_id",
            F.when(F.col("stored").isNull() | same.isNull(), "none").when(same, "match").otherwise("mismatch").alias(
                "validators"
            ),
            F.when(usable, F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"),
            F.when(usable, F.col("content")).alias("body"),
        )
    )
