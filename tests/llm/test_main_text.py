"""Main text of small made-up pages."""

from tradeweave.llm.main_text import covered_words, main_text
from tradeweave.llm.markup import OTHER, text_blocks

BODY = [f"Story {i} tells how number {i} went to town {i} and met {i} friends there." for i in range(6)]
FOOT = "All rights reserved by the owners of this site, printed in {} on recycled paper only."


def page(i, head="", tail=""):
    return f"<html><head><title>t</title></head><body>{head}<div><h1>Story {i}</h1><p>{BODY[i]}</div>{tail}</body></html>"


def texts(spark, tmp_path, pages):
    rows = [(i, u, h, "x") for i, (u, h) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = main_text(frame, str(tmp_path / "w")).collect()
    assert all(r["n_chars"] == len(r["text"]) and r["url"] == rows[r["page_id"]][1] for r in out)
    assert sorted(r["page_id"] for r in out) == list(range(len(pages)))
    return [r["text"] for r in sorted(out)]


def test_markup_tells_the_article_from_the_rest(spark, tmp_path):
    html = """<!doctype html><title>no</title><nav><ul><li>Home<li>News</ul></nav>
    <header>Site</header><div class="has-sidebar"><aside><article>Teaser</article></aside>
    <div class='cookie-notice'>We bake <b>cookies</b></div><article class=post><header><h1>Fish &amp;  chips</h1></header>
    <p>One<br>two&nbsp;<b>th</b>ree<!-- <p>no --><script>"</p><p>no"</script><p>1 < 2 &lt;b&gt;
    <form>Mail <input></form><div hidden>no</div><ul><li>a<li>b</ul></article>
    <section id="comments"><article>First!</article></section></div><div class="ad">Buy</div><footer>&copy;"""
    cut = "<article><p>Whole text"
    found = texts(spark, tmp_path, [("http://a.b/1", html), ("http://a.b/2", None), (None, ""), (None, cut)])
    assert found == ["Fish & chips\n\nOne two three\n\n1 < 2 <b>\n\na\n\nb", "", "", "Whole text"]


def test_text_that_pages_of_a_host_repeat_goes(spark, tmp_path):
    pages = [("https://Site.example/%d" % i, page(i, tail=f"<div>{FOOT.format(1990 + i)}</div>")) for i in range(4)]
    pages += [("https://other.example/", page(4, tail=f"<div>{FOOT.format(1)}</div>"))]
    pages += [("https://site.example/copy", pages[0][1])]
    whole = [f"Story {i}\n\n{BODY[i]}" for i in range(5)]
    assert texts(spark, tmp_path, pages) == [*whole[:4], f"{whole[4]}\n\n{FOOT.format(1)}", whole[0]]


def test_shared_runs_match_brute_force():
    words = "a b c d e f g".split()
    pages = [[(OTHER, " ".join(words[(i * i + k * (i % 3 + 1)) % 7] for k in range(40 + i)))] for i in range(9)] + [[]]
    split = [p[0][1].split() if p else [] for p in pages]
    for n in (1, 3, 5, 8):
        runs = [{tuple(w[k : k + n]) for k in range(len(w) - n + 1)} for w in split]
        for i, found in enumerate(covered_words(pages, n)):
            others = set().union(*(r for r, w in zip(runs, split) if w != split[i]))
            expected = [False] * len(split[i])
            for k in range(len(split[i]) - n + 1):
                if tuple(split[i][k : k + n]) in others:
                    expected[k : k + n] = [True] * n
            assert found.tolist() == expected


def test_repeated_text_is_counted_over_the_whole_host(spark, tmp_path, monkeypatch):
    # Made-up pages: one in 90 has the first notice, one in 130 the second, and one page has many copies.
    def body(i):
        return " ".join(f"w{i * k % 9973}" for k in range(3, 23))

    first, second = (" ".join(f"{name}{k}" for k in range(12)) for name in ("often", "seldom"))
    notes = [first if i % 90 == 0 else second if i % 130 == 1 else "" for i in range(520)]
    pages = [(f"http://large.example/{i}", f"<p>{body(i)}<p>{notes[i]}") for i in range(520)]
    pages += [(f"http://large.example/copy{i}", pages[1][1]) for i in range(80)]
    expected = [body(i) + (f"\n\n{second}" if notes[i] == second else "") for i in range(520)]
    expected += [expected[1]] * 80
    assert texts(spark, tmp_path / "one", pages) == expected
    monkeypatch.setattr("tradeweave.llm.main_text.GROUP_WORDS", 1)
    for size in (30, 150):
        monkeypatch.setattr("tradeweave.llm.main_text.GROUP_PAGES", size)
        assert texts(spark, tmp_path / str(size), pages) == expected


def test_odd_markup_is_read_to_its_end():
    for html in ("<a <a '<a \"" * 30_000, "<" * 200_000, "<div class='" * 30_000, "<!--" * 50_000):
        assert len(text_blocks(html)) <= 1
    assert text_blocks("x</p></div><b>y</i>z") == [(OTHER, "x"), (OTHER, "yz")]


def test_no_pages(spark, tmp_path):
    assert texts(spark, tmp_path, []) == []
