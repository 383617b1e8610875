"""Revisits resolved by hand-worked cases, and toxicity on made-up labelled texts."""

from datetime import datetime

from tradeweave.llm.revisits import resolve_revisits
from tradeweave.llm.toxicity import fit_toxicity

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string"


def test_revisits(spark):
    day = lambda d, h=0: datetime(2024, 1, d, h)
    url = "https://www.Example.com/a/?b=2&a=1#x"
    rows = [
        (1, url, day(1), 200, {"ETag": '"1"', "Content-Type": "text/html", "Date": "old"}, "one"),
        (2, url, day(3), 200, {"ETag": '"2"'}, "two"),
        (3, "http://example.com:80/a?a=1&b=2", day(2), 304, {"etag": 'W/"1"', "date": "new", "content-length": "0"}, None),
        (4, url, day(3), 304, None, None),
        (5, url, day(3, 5), 304, {"etag": '"1"'}, None),
        (6, url, day(1), 304, {}, None),
        (7, None, day(9), 304, {}, None),
        (8, url, None, 304, {}, None),
        (9, url, day(20), 304, {}, None),
    ]
    out = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    seen = {i: (r["response_id"], r["validators"], r["body"]) for i, r in out.items()}
    nothing = (None, "none", None)
    assert seen == {
        3: (1, "match", "one"), 4: (1, "none", "one"), 5: (2, "mismatch", None), 6: nothing, 7: nothing, 8: nothing,
        9: (2, "none", "two"),
    }
    assert out[3]["headers"] == {"etag": 'W/"1"', "content-type": "text/html", "date": "new"}


def test_toxicity_learns_words_and_takes_odd_rows(spark, tmp_path):
    # Made-up texts: one word marks the toxic ones.
    texts = [f"plain words number {i} {'you zorblat' if i % 3 == 0 else 'fine'}" for i in range(240)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (902, "zorblat you")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)] + [(7, None)], "doc_id long, toxic int")
    score = {r["doc_id"]: r["score"] for r in fit_toxicity(docs, labels, str(tmp_path / "t"), rounds=3).score(docs).collect()}
    assert len(score) == 243 and score[902] > 0.9 and max(score[1], score[900], score[901]) < 0.1
    one_class = fit_toxicity(docs, labels.where("toxic = 0"), str(tmp_path / "o"))
    assert {r["score"] for r in one_class.score(docs).collect()} == {0.0}
