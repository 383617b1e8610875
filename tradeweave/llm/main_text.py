"""The main text of web pages: what the markup leaves, without text that a site's pages repeat.

Markup alone often tells menus, footers, forms and comments from the article. What it
doesn't mark is found by comparison: the words of a site's pages are joined to one stream,
its suffixes are sorted, and neighbours in that order show the long runs of words that
different pages share. Words that such runs cover go, unique runs stay.

Large sites are compared in groups of pages, whose counts are added up exactly: a run that
enough of all pages share is frequent in at least one group, so the groups first name their
frequent runs and then count only those that can reach the limit.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeweave.llm.markup import ARTICLE, OTHER, text_blocks
from tradeweave.llm.words import shingles, word_hashes

#: A group of pages holds about this many words, or this many pages if they are longer.
GROUP_WORDS, GROUP_PAGES, LARGEST_GROUP = 1 << 18, 400, 1 << 21
#: Unmarked text goes if 2 of the host's different texts and one in so many have it.
SHARED_BY_ONE_IN = 100
#: Text inside a marked article goes only if at least so many and half of all have it.
ARTICLE_PAGES, ARTICLE_SHARE = 10, 0.5
#: What a host's groups have in common: the host, its numbers of groups and of different texts, and the least
#: number of texts that must share a run before any text goes.
HOST = ["host", "parts", "texts", "least"]
GROUP = [*HOST, "part"]


def host(url: Column) -> Column:
    """The host name in lower case; empty without one."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))


def own_blocks(html: str | None) -> list[tuple[int, str]]:
    """Blocks that the markup doesn't exclude; only the article's where it holds most of the words."""
    blocks = [b for b in text_blocks(html) if b[0] in (OTHER, ARTICLE)]
    words = [0, 0]
    for zone, text in blocks:
        words[zone] += text.count(" ") + 1
    return [b for b in blocks if b[0] == ARTICLE] if words[ARTICLE] >= max(1, words[OTHER]) else blocks


def sorted_suffixes(stream: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes' order by their first ``depth`` words or more, and each one's rank; equal starts rank alike.

    Ranks by one word become ranks by two, four, eight words and so on.
    """
    order, rank, length = np.argsort(stream, kind="stable"), stream, 1
    while length < depth:
        step = min(length, depth - length)
        follow = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), dtype=np.int64)])[: len(rank)]
        pair = rank * (int(follow.max(initial=0)) + 1) + follow
        order = np.argsort(pair, kind="stable")
        changes = np.concatenate([[0], np.cumsum(pair[order][1:] != pair[order][:-1])])
        rank = np.empty_like(order)
        rank[order] = changes[: len(order)]
        length += step
    return order, rank


def run_hashes(hashes: np.ndarray, bounds: np.ndarray, min_words: int) -> np.ndarray:
    """For each word, the hash of the run of ``min_words`` that starts there; 0 if its page ends before."""
    runs, found = np.zeros(len(hashes), dtype=np.uint64), shingles(hashes, min_words)
    runs[: len(found)] = found
    runs[np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes)) < min_words] = 0
    return runs.view(np.int64)


def in_runs(starts: np.ndarray, min_words: int) -> np.ndarray:
    """Which words lie in the runs of ``min_words`` that begin where ``starts`` is true."""
    marks = np.zeros(len(starts) + min_words, dtype=np.int64)
    marks[:-min_words] += starts
    marks[min_words:] -= starts
    return np.cumsum(marks)[: len(starts)] > 0


def sharing_texts(hashes: np.ndarray, bounds: np.ndarray, runs: np.ndarray, min_words: int) -> np.ndarray:
    """For each word, how many texts have the run of ``min_words`` that starts there; 0 if it occurs once.

    Pages with the same text throughout count as one, so copies don't make their text a template.
    """
    texts: dict[bytes, int] = {}
    text_of = np.array([texts.setdefault(hashes[a:b].tobytes(), len(texts)) for a, b in zip(bounds, bounds[1:])])
    page = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Only words in runs that occur again are sorted.
    _, kind, times = np.unique(runs, return_inverse=True, return_counts=True)
    again = (times[kind] > 1) & (runs != 0)
    words = np.flatnonzero(in_runs(again, min_words))
    shared_by = np.zeros(len(hashes), dtype=np.int64)
    if not len(words):
        return shared_by
    # A separator of its own ends each stretch of them, so no run reaches into the next page.
    stretch = np.cumsum(np.concatenate([[False], (np.diff(words) > 1) | (np.diff(page[words]) > 0)]))
    places = np.arange(len(words)) + stretch
    stream = np.arange(len(words) + stretch[-1] + 1) + len(words)
    stream[places] = np.unique(hashes[words], return_inverse=True)[1]

    rank = sorted_suffixes(stream, min_words)[1][places]
    pairs = np.unique(rank * len(texts) + text_of[page[words]])
    shared_by[words] = np.bincount(pairs // len(texts))[rank]
    return np.where(again, shared_by, 0)


def covered_words(
    pages: list[list[tuple[int, str]]], min_words: int, shared: tuple[np.ndarray, np.ndarray, int] | None = None
) -> list[np.ndarray]:
    """For each page, which of its words lie in runs of ``min_words`` or more that other pages share.

    ``shared`` has the hashes of the runs that the host's texts share, in order, how many
    texts have each, and the number of all texts. Without it, ``pages`` are the whole host.
    """
    hashes, bounds = word_hashes([" ".join(text for _, text in blocks) for blocks in pages])
    runs = run_hashes(hashes, bounds, min_words)
    if shared is None:
        shared_by = sharing_texts(hashes, bounds, runs, min_words)
        n_texts = len({hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])})
    else:
        known, counts, n_texts = shared
        at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        shared_by = np.where(known[at] == runs, counts[at], 0)
    marked = np.repeat(
        np.array([zone == ARTICLE for blocks in pages for zone, _ in blocks], dtype=bool),
        np.array([text.count(" ") + 1 for blocks in pages for _, text in blocks], dtype=np.int64),
    )
    in_article = in_runs(shared_by >= max(ARTICLE_PAGES, math.ceil(ARTICLE_SHARE * n_texts)), min_words)
    elsewhere = in_runs(shared_by >= max(2, math.ceil(n_texts / SHARED_BY_ONE_IN)), min_words)
    return np.split(np.where(marked, in_article, elsewhere), bounds[1:-1])


def unique_runs(blocks: list[tuple[int, str]], covered: np.ndarray, min_words: int) -> str:
    """The page's text without its covered words.

    What is left of a block in runs shorter than ``min_words`` goes as well: these are the
    changing parts of templates, such as dates. A shared run that only ends in a block,
    with fewer words there, leaves the block alone. A page that has no unique run is a copy
    of others and keeps its text.
    """
    kept, at = [], 0
    for _, text in blocks:
        words = text.split(" ")
        gone = covered[at : at + len(words)]
        at += len(words)
        if gone.all():
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
        shared = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if b - a >= min_words]
        if not shared:
            kept.append(text)
            continue
        gaps = zip([0, *(b for _, b in shared)], [*(a for a, _ in shared), len(words)])
        runs = [words[a:b] for a, b in gaps if b - a >= min_words]
        if runs:
            kept.append(" ".join(w for run in runs for w in run))
    return "\n\n".join(kept or [text for _, text in blocks])


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Each page's host and blocks, its number of words, the hash of its text, whether all of it is in a marked
    article and whether its task met that text first."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()
        for batch in batches:
            found = [own_blocks(h) for h in batch.column(2).to_pylist()]
            texts = [" ".join(text for _, text in blocks) for blocks in found]
            digests = [hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=8).digest() for t in texts]
            keys = [int.from_bytes(d, "little", signed=True) for d in digests]
            first = []
            for key in zip(batch.column(3).to_pylist(), keys):
                first.append(key not in seen)
                seen.add(key)
            columns = [
                *(batch.column(k) for k in (0, 1, 3)),
                pa.array([[z for z, _ in blocks] for blocks in found], pa.list_(pa.int8())),
                pa.array([[t for _, t in blocks] for blocks in found], pa.list_(pa.string())),
                pa.array([t.count(" ") + 1 for t in texts], pa.int64()),
                pa.array(keys, pa.int64()),
                pa.array([all(z == ARTICLE for z, _ in blocks) for blocks in found], pa.bool_()),
                pa.array(first, pa.bool_()),
            ]
            names = ["page_id", "url", "host", "zones", "blocks", "n_words", "text_key", "marked", "first"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html", host(F.col("url")).alias("host")).mapInArrow(
        parse,
        f"page_id {page_id}, url string, host string, zones array<tinyint>, blocks array<string>, "
        "n_words long, text_key long, marked boolean, first boolean",
    )


def grouped_pages(pages: DataFrame, work_dir: str) -> DataFrame:
    """The pages' blocks, dealt to groups of bounded size.

    All groups have different texts to count, those marked ``first``: these are dealt by
    their text. Further copies of a text may be many and are dealt by page.
    """
    spark, parsed = pages.sparkSession, parsed_pages(pages)
    words, n = F.sum("n_words"), F.count("*")
    parts = F.least(F.ceil(words / GROUP_WORDS), F.greatest(F.ceil(n / GROUP_PAGES), F.ceil(words / LARGEST_GROUP)))
    texts = F.count_distinct("text_key")
    in_article = F.greatest(F.lit(ARTICLE_PAGES), F.ceil(texts * ARTICLE_SHARE))
    least = F.when(F.every("marked"), in_article).otherwise(F.greatest(F.lit(2), F.ceil(texts / SHARED_BY_ONE_IN)))
    hosts = parsed.groupBy("host").agg(parts.cast("int").alias("parts"), texts.alias("texts"), least.alias("least"))
    # Written first, so that its size is known when the join is planned.
    hosts.where("parts > 1").write.parquet(f"{work_dir}/hosts")
    dealt_by = F.when(F.col("first"), F.col("text_key")).otherwise(F.xxhash64("page_id", "url"))
    part = F.pmod(dealt_by, "parts").cast("int").alias("part")
    return (
        parsed.join(spark.read.parquet(f"{work_dir}/hosts"), "host", "left")
        .withColumns({"parts": F.coalesce("parts", F.lit(1))})
        .select(*HOST, part, "page_id", "url", "zones", "blocks", "first")
    )


def shared_runs(groups: DataFrame, min_words: int) -> DataFrame:
    """The runs that at least ``least`` texts of a host in several groups share: ``run`` and ``n`` for each group.

    Such a run is in least / parts texts of at least one group. Groups name their runs of that
    kind; those that can reach ``least``, if all other groups just fail to name them, are counted.
    """
    result = "host string, parts int, texts long, least long, run long, n long"
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64()]

    def counted(key: tuple, group: pa.Table, wanted: np.ndarray | None) -> pa.Table:
        name, parts, _, least, _ = (k.as_py() for k in key)
        runs = counts = np.zeros(0, dtype=np.int64)
        if name and parts > 1 and (wanted is None or len(wanted)):
            own = group.filter(group["first"])["blocks"].to_pylist()
            hashes, bounds = word_hashes([" ".join(blocks) for blocks in own])
            runs = run_hashes(hashes, bounds, min_words)
            # A run that occurs once in the group has no count from its sorted suffixes.
            counts = np.maximum(sharing_texts(hashes, bounds, runs, min_words), runs != 0)
            named = (counts >= math.ceil(least / parts) if wanted is None else np.isin(runs, wanted)) & (runs != 0)
            runs, at = np.unique(runs[named], return_index=True)
            counts = counts[named][at]
        same = [pa.array([k.as_py()] * len(runs), t) for k, t in zip(key, types)]
        return pa.table([*same, pa.array(runs), pa.array(counts)], names=[*HOST, "run", "n"])

    def name_runs(key: tuple, group: pa.Table) -> pa.Table:
        return counted(key, group, None)

    def count_runs(key: tuple, group: pa.Table, wanted: pa.Table) -> pa.Table:
        return counted(key, group, wanted["run"].to_numpy())

    def in_all_groups(runs: DataFrame) -> DataFrame:
        return runs.select(*HOST, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "run", "n")

    named = groups.groupBy(*GROUP).applyInArrow(name_runs, result).groupBy(*HOST, "run")
    unnamed = (F.col("parts") - F.col("named_by")) * (F.ceil(F.col("least") / F.col("parts")) - 1)
    wanted = named.agg(F.sum("n").alias("n"), F.count("*").alias("named_by"))
    wanted = wanted.where(F.col("n") + unnamed >= F.col("least"))
    counts = groups.groupBy(*GROUP).cogroup(in_all_groups(wanted).groupBy(*GROUP)).applyInArrow(count_runs, result)
    return in_all_groups(counts.groupBy(*HOST, "run").agg(F.sum("n").alias("n")).where(F.col("n") >= F.col("least")))


def main_text(pages: DataFrame, work_dir: str, min_words: int = 8) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; the result has one row per row with
    ``page_id``, ``url``, ``text`` and ``n_chars``. Blocks are joined by an empty line; a
    NULL or empty page has an empty text. What counts as repeated is decided over all pages
    of a host, however many tasks share them. Pages without host are not compared.
    """

    def clean(key: tuple, group: pa.Table, runs: pa.Table) -> pa.Table:
        name, parts, n_texts, _, _ = (k.as_py() for k in key)
        pages = [list(zip(z, b)) for z, b in zip(group["zones"].to_pylist(), group["blocks"].to_pylist())]
        if name and (parts == 1 or len(runs)):
            runs = runs.sort_by("run")
            shared = (runs["run"].to_numpy(), runs["n"].to_numpy(), n_texts) if parts > 1 else None
            texts = [unique_runs(b, c, min_words) for b, c in zip(pages, covered_words(pages, min_words, shared))]
        else:
            texts = ["\n\n".join(text for _, text in blocks) for blocks in pages]
        return pa.table({"page_id": group["page_id"], "url": group["url"], "text": pa.array(texts, pa.string())})

    groups = grouped_pages(pages, work_dir)
    page_id = pages.schema["page_id"].dataType.simpleString()
    cleaned = groups.groupBy(*GROUP).cogroup(shared_runs(groups, min_words).groupBy(*GROUP)).applyInArrow(
        clean, f"page_id {page_id}, url string, text string"
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))
