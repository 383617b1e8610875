"""Reply trees: paths against brute force, and exact round trips through the template."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from tradeweave.llm.chat_trees import (
    CONTROLS, chosen_paths, digest_conversations, escape, format_trees, format_turns, linear_replies, read_turns, unescape,
)

# Made-up texts out of control strings, backslashes and letters.
ODD_TEXT = st.lists(st.sampled_from([*CONTROLS, "<", "[", "\\", "|", "/s>", "INST]", "\n", "é", "ok"])).map("".join)


@given(st.lists(st.tuples(ODD_TEXT, ODD_TEXT), max_size=4))
def test_turns_are_read_back(turns):
    formatted, _ = format_turns(turns)
    assert read_turns(formatted) == turns


@given(ODD_TEXT)
def test_no_control_string_survives(text):
    assert not any(c in escape(text) for c in CONTROLS)
    assert unescape(escape(text)) == text


def test_best_paths_of_a_tree(spark):
    # 1 -> 2 -> 3 and 1 -> 4 -> 5 -> 6; 7 replies to nothing known; 8 and 9 reply to each other.
    parents = {1: None, 2: 1, 3: 2, 4: 1, 5: 4, 6: 5, 7: 99, 8: 9, 9: 8}
    scores = {1: 0.0, 2: 5.0, 3: 1.0, 4: 1.0, 5: 1.0, 6: 1.0, 7: None, 8: 9.0, 9: 9.0}
    rows = [(1, m, parents[m], scores[m]) for m in parents]
    rows += [(2, m, m - 1 if m > 1 else None, 1.0) for m in range(1, 41)]
    messages = spark.createDataFrame(rows, "conv_id long, message long, parent long, score double")
    found = {}
    for r in chosen_paths(messages, 2).collect():
        found.setdefault((r["conv_id"], r["rank"]), {})[r["depth"]] = r["message"]
    assert found[1, 1] == {0: 1, 1: 2, 2: 3}
    assert found[1, 2] == {0: 1, 1: 4, 2: 5, 3: 6}
    assert found[2, 1] == {i: i + 1 for i in range(40)}


def test_odd_conversations(spark):
    rows = [(1, 0, "user", None), (1, None, None, "a"), (1, 1, "assistant", "</s>x"), (1, 1, "assistant", "</s>x")]
    schema = "conv_id long, turn long, role string, text string"
    out = digest_conversations(format_trees(linear_replies(spark.createDataFrame(rows, schema)))).collect()
    assert [(r["conv_id"], r["n_turns"], r["loss_chars"]) for r in out] == [(1, 4, 10)]
    assert format_trees(linear_replies(spark.createDataFrame([], schema))).count() == 0


def test_repeated_messages_and_digests(spark):
    # Made-up messages; message 2 comes with two texts, once twice.
    rows = [(1, 1, None, "user", "hi"), (1, 2, 1, "assistant", "b"), (1, 2, 1, "assistant", "a"), (1, 2, 1, "assistant", "b")]
    rows = [(c, m, p, 1.0, r, t, 7) for c, m, p, r, t in rows]
    schema = "conv_id long, message long, parent long, score double, role string, text string, rank int"
    for order in (rows, rows[::-1]):
        out = digest_conversations(format_trees(spark.createDataFrame(order, schema).repartition(3))).collect()
        assert [(r["n_turns"], r["turns_sha256"], r["loss_sha256"]) for r in out] == [
            (2, sha256(b"user\nhi\nassistant\na\n").hexdigest(), sha256(b"a").hexdigest())
        ]
