"""Training conversations from trees of replies.

Messages name the message they reply to. Self-joins that double the distance to an
ancestor in each round give every message its depth and the summed score of its path,
so a thread of n messages takes about log2(n) rounds. The best leaves of each tree are
chosen, their root-to-leaf paths are read off the same distances, and each path is
formatted as one conversation with a mask over what the assistant says.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates. A backslash after the first character defuses them.
CONTROLS = [
    "<|im_start|>", "<|im_end|>", "<|im_sep|>", "<|endoftext|>", "<|eot_id|>", "<|begin_of_text|>", "<|end_of_text|>",
    "<|start_header_id|>", "<|end_header_id|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
]
_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_REST})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
_TURN = re.compile(rf"{re.escape(OPEN)}([^\n]*)\n(.*?){re.escape(CLOSE)}\n", re.DOTALL)


def escape(text: str) -> str:
    """The text without control strings; ``unescape`` gives it back."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans of the texts whose role is ``learn``."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head = f"{OPEN}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
        body = escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, CLOSE, "\n"]
        at += len(head) + len(body) + len(CLOSE) + 1
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, exactly as they were."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(r))
    return [(role(r), unescape(t)) for r, t in _TURN.findall(formatted)]


def chosen_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Root-to-leaf paths of the best leaves: ``conv_id``, ``leaf``, ``rank``, ``depth``, ``message``.

    ``messages`` has ``conv_id``, ``message`` (unique within its conversation), ``parent``
    and ``score``. A path is worth the mean score of its messages; ties go to the smaller
    leaf. A message whose parent is missing starts a tree; messages on or below a cycle of
    replies have no root and are on no path. ``depth`` counts from 0 at the root.
    """
    key = ["conv_id", "message"]
    known = messages.select("conv_id", F.col("message").alias("parent"), F.lit(True).alias("known"))
    # ``up`` is the ancestor ``span`` steps above, NULL beyond the root; ``total`` sums the scores passed.
    jumps = (
        messages.join(known, ["conv_id", "parent"], "left")
        .select(
            *key,
            F.when(F.col("known"), F.col("parent")).alias("up"),
            F.lit(1).cast("long").alias("span"),
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
        )
        .checkpoint()
    )
    levels, open_before = [jumps], None
    while True:
        still_open = jumps.where("up IS NOT NULL").count()
        if still_open == 0 or still_open == open_before:
            break
        above = jumps.select(
            "conv_id", F.col("message").alias("up"), F.col("up").alias("up2"), F.col("span").alias("span2"),
            F.col("total").alias("total2"),
        )
        # Messages whose root is reached take no further part.
        further = jumps.where("up IS NOT NULL").join(above, ["conv_id", "up"]).select(
            *key, F.col("up2").alias("up"), (F.col("span") + F.col("span2")).alias("span"),
            (F.col("total") + F.col("total2")).alias("total"),
        )
        jumps = jumps.where("up IS NULL").unionByName(further).checkpoint()
        levels.append(jumps)
        open_before = still_open
    rooted = jumps.where("up IS NULL").select(*key, "span", (F.col("total") / F.col("span")).alias("worth"))
    replied = messages.where("parent IS NOT NULL").select("conv_id", F.col("parent").alias("message")).distinct()
    best = Window.partitionBy("conv_id").orderBy(F.desc("worth"), "message")
    leaves = (
        rooted.join(replied, key, "left_anti").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    )

    # From the leaf, take every sum of jumps: longest jumps first, each ancestor is met once.
    paths = leaves.select(
        "conv_id", F.col("message").alias("leaf"), "rank", (F.col("span") - 1).alias("depth"), "message"
    )
    for power in range(len(levels) - 1, -1, -1):
        jump = levels[power].where("up IS NOT NULL").select(*key, "up")
        ancestors = paths.join(jump, key).select(
            "conv_id", "leaf", "rank", (F.col("depth") - 2**power).alias("depth"), F.col("up").alias("message")
        )
        paths = paths.unionByName(ancestors).checkpoint()
    return paths


def format_trees(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """Format the ``branches`` best paths of every conversation's reply tree.

    ``messages``: ``conv_id``, ``message``, ``parent``, ``score``, ``role``, ``text``. Columns:
    ``conv_id``, ``leaf``, ``rank``, ``n_turns``, ``formatted`` and ``mask``, the spans of
    ``formatted`` (start and end, in characters) that a loss should count. NULL roles and
    texts are empty. Of rows that repeat a message, the smallest by parent, score, role and
    text counts. An empty table gives no rows.
    """
    row = F.min(F.struct("parent", "score", "role", "text")).alias("row")
    messages = (
        messages.where(F.col("conv_id").isNotNull() & F.col("message").isNotNull())
        .groupBy("conv_id", "message")
        .agg(row)
        .select("conv_id", "message", "row.*")
    )
    turns = chosen_paths(messages, branches).join(messages.select("conv_id", "message", "role", "text"), ["conv_id", "message"])

    @F.pandas_udf("formatted string, mask array<struct<start: long, end: long>>")
    def formatted(turns: pd.Series) -> pd.DataFrame:
        done = [format_turns([(t["role"] or "", t["text"] or "") for t in path], learn) for path in turns]
        return pd.DataFrame(
            {"formatted": [d[0] for d in done], "mask": [[{"start": a, "end": b} for a, b in d[1]] for d in done]}
        )

    return (
        turns.groupBy("conv_id", "leaf", "rank")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
        .select("conv_id", "leaf", "rank", F.size("turns").cast("long").alias("n_turns"), formatted("turns").alias("out"))
        .select("conv_id", "leaf", "rank", "n_turns", "out.formatted", "out.mask")
    )


def linear_replies(turns: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns, as reply trees with one branch.

    Each row replies to the one before it by ``turn``; rows without a number come first,
    and equal numbers are ordered by role and text. Repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", "role", "text", F.row_number().over(order).alias("message")).select(
        "conv_id",
        "message",
        F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations.

    Per row of ``format_trees``: ``conv_id``; ``n_turns``; ``turns_sha256`` over role, line
    break, text, line break of each turn; ``loss_chars`` and ``loss_sha256`` of all text
    under the mask; ``formatted_chars``.
    """
    from hashlib import sha256

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: pd.Series, mask: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, mask):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            told = "".join(f"{r}\n{t}\n" for r, t in turns)
            hexes = [sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (told, loss)]
            rows.append((len(turns), hexes[0], len(loss), hexes[1], len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", digest("formatted", "mask").alias("d")).select("conv_id", "d.*")
