"""Pseudonyms keep formats, link equal values and can be turned back."""

import re

from tradeweave.llm.pseudonyms import Permutation, Pseudonymiser, luhn, pseudonymise

# Made-up personal data.
TEXTS = [
    "card 4111111111111111, again 4111111111111111 and 4111 1111 1111 1111",
    "call +1 (017) 555-7713 or 555-123-4567; host 10.0.0.7, not 999.1.1.1",
    "born 1984-02-29, not 1985-02-29; 01/02/1990; 03.04.2001\n12@mail7.example.com",
    "GB82 WEST 1234 5698 7654 32 and 123-45-6789",
    'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"',
    "", None, "nothing here", "x" * 100_000 + " 4111111111111111",
]


def test_round_trip_and_links(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    hidden = pseudonymise(docs, b"k").cache()
    texts = {r["doc_id"]: r["text"] for r in hidden.collect()}
    assert {r["doc_id"]: r["text"] for r in pseudonymise(hidden, b"k", inverse=True).collect()} == dict(enumerate(TEXTS))
    words = texts[0].replace(",", "").split()
    assert words[1] == words[3] == texts[8].split()[1] != "4111111111111111"
    assert luhn(words[1]) == 0
    assert "999.1.1.1" in texts[1] and "1985-02-29" in texts[2] and "10.0.0.7" not in texts[1]
    assert not any(v in texts[2] for v in ("1984-02-29", "01/02/1990", "03.04.2001", "12@mail7"))
    assert len(texts[4]) == len(TEXTS[4]) and texts[4] != TEXTS[4] and "6789" not in texts[3]


def test_permutation_is_a_bijection():
    for size in (1, 2, 3, 10, 97, 1000):
        moved = [Permutation(b"k")(x, size, "test") for x in range(size)]
        assert sorted(moved) == list(range(size))
        assert [Permutation(b"k", True)(x, size, "test") for x in moved] == list(range(size))


def test_phone_and_date_forms():
    # Made-up numbers and dates.
    values = [
        "+33 6 12 34 56 78", "+49 30 12 34 56 78", "+9 (999) 999-9999", "06 12 34 56 78", "030 1234567", "(030) 1234567",
        "0171/1234567", "06.12.34.56.78", "0612345678", "1/2/1990", "3.4.2001", "1/12/1990", "3 March 1990", "March 3, 1990",
        "3rd of May 1990", "3. März 1990", "14 juillet 1989", "12 Dec 2001", "3. April 1990", "1 MAI 1990",
    ]
    for key in (b"k", b"l", b"m"):
        hide, restore = Pseudonymiser(key), Pseudonymiser(key, inverse=True)
        for value in values:
            text = f"on {value}, she said"
            hidden, found = hide(text)
            assert sum(found.values()) == 1 and value not in hidden, (value, hidden)
            assert restore(hidden)[0] == text, (value, hidden)
            # A date may keep its year by chance, a phone number keeps no group of digits at its end.
            assert not found["phone"] or hidden.split(",")[0][-5:] != value[-5:], (value, hidden)
    assert hide("30 of 02 03 04 05 and 0.12345 on page 7")[0] == "30 of 02 03 04 05 and 0.12345 on page 7"


def test_equal_values_are_linked_across_formats():
    # Made-up numbers and dates; each line writes one value in several ways.
    groups = [
        ["+10175557713", "+1 017 555 7713", "+1 (017) 555-7713"],
        ["+49 30 12345678", "+493012345678", "+49 (30) 1234-5678"],
        ["030 12345678", "(030) 12345678"],
        ["03.05.1990", "3.5.1990", "1990-05-03", "1990/5/3", "03/05/1990"],
        ["12/31/1990", "1990/12/31", "31.12.1990", "31-12-1990"],
        ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    ]
    for key in (b"k", b"l", b"m", b"n"):
        hide, restore = Pseudonymiser(key), Pseudonymiser(key, inverse=True)
        for group in groups:
            seen = set()
            for value in group:
                hidden, found = hide(f"on {value}, she said")
                assert sum(found.values()) == 1 and value not in hidden and restore(hidden)[0] == f"on {value}, she said"
                numbers = re.findall(r"\d+", hidden)
                seen.add(tuple(sorted(map(int, numbers))) if found["day"] else "".join(numbers))
            assert len(seen) == 1, (group, seen)


def test_numbers_that_fail_their_check_stay():
    # Made-up: a book number, a time stamp, a card number with a wrong digit, an impossible date.
    text = "9780306406157 1700000000000 4111111111111112 31/31/1990 1990/02/30"
    assert Pseudonymiser(b"k")(text)[0] == text
