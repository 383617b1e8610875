"""Document operators against brute force on small rows, odd ones included."""

import hashlib
import os
import re
from collections import defaultdict

from tokenizers import Tokenizer

from tradeweave.llm.hash_index import exact_copies
from tradeweave.llm.license_scan import NOTICES, scan_licenses
from tradeweave.llm.near_copies import near_copies, smallest_reachable
from tradeweave.llm.packing import pack_documents
from tradeweave.llm.template_leaks import template_leaks

WORDS = [f"w{i}" for i in range(60)]
TEXTS = [
    " ".join(WORDS), " ".join(WORDS[:59] + ["x"]), " ".join(["y"] + WORDS[1:]), "\t".join(WORDS), "a  b", "a b", "A b",
    None, "", "one", " ".join(WORDS * 60), "Released under the MIT License.\nReleased under the MIT license!",
]


def frame(spark, texts):
    # The extra columns have names that the operators use themselves.
    rows = [(i, t, "k", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long")


def test_exact_copies_with_colliding_keys(spark, tmp_path):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[" ".join((t or "").split())].append(i)
    expected = {i: (g[0], len(g), i == g[0]) for g in groups.values() for i in g}
    digest = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    for bits, capacity, depth in ((64, 10, 3), (4, 2, 3), (64, None, None)):
        path = str(tmp_path / f"i{bits}-{capacity}")
        out = exact_copies(frame(spark, TEXTS), path, capacity, depth, bits).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in out} == expected
        assert {r["doc_id"]: r["text_sha256"] for r in out} == {i: digest(t) for i, t in enumerate(TEXTS)}
    assert exact_copies(frame(spark, []), str(tmp_path / "none")).count() == 0


def test_texts_spread_over_buckets(spark, tmp_path):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('text ', id % 15000) AS text")
    out = exact_copies(docs, str(tmp_path / "many"))
    assert out.where("kept").count() == 15_000 and out.where("keep_id = doc_id % 15000").count() == 20_000
    sizes = [r["count"] for r in spark.read.parquet(str(tmp_path / "many/buckets")).groupBy("bucket").count().collect()]
    assert len(sizes) > 50 and max(sizes) <= 256


def test_near_copies_against_all_pairs(spark, tmp_path):
    sets = []
    for t in TEXTS:
        w = (t or "").split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    links = [
        sum(1 for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b))
        for i, a in enumerate(sets)
    ]
    for rows in (2048, 2):
        out = near_copies(frame(spark, TEXTS), str(tmp_path / f"n{rows}"), block_rows=rows).collect()
        assert [r["n_links"] for r in sorted(out)] == links
    assert {r["class_id"] for r in out if r["doc_id"] < 4} == {0}
    assert near_copies(frame(spark, []), str(tmp_path / "none")).count() == 0


def test_long_chains_are_one_group(spark):
    # Ids that fall along the chain keep the smallest one at its far end.
    chain = [0, *range(120, 0, -1)]
    links = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(501, 500), (500, 500)]
    out = smallest_reachable(spark.createDataFrame(links, "doc_id long, root long")).collect()
    assert sorted(map(tuple, out)) == [(i, 0) for i in range(121)] + [(500, 500), (501, 500)]


def test_packing_keeps_every_token_once(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = pack_documents(frame(spark, TEXTS), str(tmp_path / "p"), path, max_tokens=64, max_docs=3).collect()
    tokenizer, lengths, sequences = Tokenizer.from_file(path), defaultdict(int), defaultdict(list)
    for r in rows:
        lengths[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["length"] == 64 or r["piece"] == 0
    for i, t in enumerate(TEXTS):
        assert lengths[i] == len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
    for places in map(sorted, sequences.values()):
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64 and len(places) <= 3


def test_changed_questions_are_leaks(spark, tmp_path):
    item = "Yesterday morning Anna bought 12 apples and gave 12 pears to her brother Tom at noon"
    texts = [
        "before. " + item.replace("12", "7").replace("Anna", "Eve") + ". after", "so " + item.replace("12", "7", 1), item.upper(),
        "nothing of the kind", None, "", item.lower(),
        item.replace("12", "7", 1).replace("12", "9").replace("Anna", "Eve").replace("Tom", "Bob"),
    ]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    out = template_leaks(frame(spark, texts), benchmark, str(tmp_path / "l")).collect()
    found = {r["doc_id"]: r["leaked"] for r in out if r["item_id"] == 1}
    # One changed value leaves a copy; values changed without a pattern make another question.
    assert found == {0: True, 1: True, 2: True, 6: True, 7: False}


def test_leaks_of_numbers_short_items_and_empty_tables(spark, tmp_path):
    numbers = " ".join(str(n) for n in range(20))
    items = [(1, numbers), (2, "What is 2 plus 3?"), (3, "Name seven seas"), (4, "yes")]
    texts = ["about " + " ".join(str(n) for n in range(3000)), "so: what is 2 plus 3?", "yes, name seven seas now", "yes"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = template_leaks(frame(spark, texts), benchmark, str(tmp_path / "l")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in out if r["leaked"]} == {(0, 1), (1, 2), (2, 3)}
    assert spark.read.parquet(str(tmp_path / "l/covered")).count() == 3
    none = benchmark.limit(0)
    assert template_leaks(frame(spark, texts), none, str(tmp_path / "m")).count() == 0
    assert template_leaks(frame(spark, []), benchmark, str(tmp_path / "n")).count() == 0


def test_licence_notices(spark):
    out = scan_licenses(frame(spark, TEXTS)).collect()
    assert [(r["doc_id"], r["license"], r["first_word"]) for r in out] == [(11, "MIT", 0), (11, "MIT", 5)]


def test_a_whole_licence_text_is_one_notice(spark):
    text = max((t for name, t in NOTICES if name == "MIT"), key=len)
    out = scan_licenses(frame(spark, ["Copyright (c) 2020 the authors\n\n" + text + "\n\nint main()", None, ""])).collect()
    assert [(r["doc_id"], r["license"], r["coverage"]) for r in out] == [(0, "MIT", 1.0)]
    assert scan_licenses(frame(spark, [])).count() == 0


def test_licences_are_told_apart(spark):
    notices = {
        "Released under the BSD License": "BSD",
        "Licensed under the MIT License": "MIT",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 2. See section 3": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This work is licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "Licensed under the Mozilla Public License, Version 2.0": "MPL-2.0",
        "// SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Licensed under the GNU GPL v3.": "GPL-3.0",
        "It is under the GPLv2, see COPYING": "GPL-2.0",
        "You get it under the GNU AGPL version 3": "AGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software": "GPL-3.0",
        "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/": "Apache-2.0",
        "Released under the XYZ License": None,
        "Not under the GNU GPL": None,
    }
    out = scan_licenses(frame(spark, list(notices))).collect()
    assert [(r["doc_id"], r["license"]) for r in out] == [(i, n) for i, n in enumerate(notices.values()) if n]
