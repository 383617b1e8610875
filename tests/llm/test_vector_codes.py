"""Vector codes against plain k-means on small rows."""

import hashlib
import math
import random
from collections import defaultdict

import pytest

from tradeweave.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts, entries, rounds):
    kept = sorted(
        (i, [math.floor(1024 * x) for x in v], label)
        for i, v, label, _ in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    )
    width = len(kept[0][1]) // parts
    part = lambda v, p: v[p * width : (p + 1) * width]
    books = [[part(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda a, book: min((distance(a, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[nearest(part(v, p), book)[1]].append(part(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    text = ",".join(str(x) for book in books for e in book for x in e)
    out, by_label = [], defaultdict(int)
    for i, v, label in kept:
        found = [nearest(part(v, p), books[p]) for p in range(parts)]
        error = sum(d for d, _ in found)
        by_label[label] += error
        out.append((i, "".join(f"{k:02x}" for _, k in found), error, label))
    return sorted((i, c, e, by_label[la], hashlib.sha256(text.encode()).hexdigest()) for i, c, e, la in out)


@pytest.mark.parametrize("spread,keep", [(0.01, 3), (1.0, 16), (20000.0, 1)])
def test_codes_match_plain_k_means(spark, tmp_path, spread, keep):
    draw = random.Random(5)
    # Few distinct values make ties common; the label's groups have different centres.
    rows = [
        (i, [round(draw.gauss(i % 7, 1)) * 0.25 * spread for _ in range(8)], None if i % 5 == 0 else i % 3, "x")
        for i in range(600)
    ]
    rows += [rows[3], rows[3], (700, None, 1, "x"), (701, [1.0] * 7 + [None], 1, "x")]
    rows += [(702, [float("nan")] + [0.0] * 7, 1, "x"), (-1, [0.0] * 7 + [float("inf")], None, "x")]
    out = compress_vectors(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "v"), 4, 20, 4, keep=keep)
    assert sorted(map(tuple, out.collect())) == plain(rows, 4, 20, 4)


def test_few_or_no_vectors(spark, tmp_path):
    one = [(9, [0.5, -0.5, 0.25, 0.0], None, "x")]
    out = compress_vectors(spark.createDataFrame(one, SCHEMA), str(tmp_path / "one"))
    assert [tuple(r)[:4] for r in out.collect()] == [(9, "00000000", 0, 0)]
    assert compress_vectors(spark.createDataFrame([], SCHEMA), str(tmp_path / "none")).count() == 0
