"""Format-preserving pseudonyms for numbers and dates in texts.

Every value is validated, turned into its number within the set of all values of its
format, and permuted within that set by a keyed Feistel network. The result has the
same format and passes the same checks, equal values have equal pseudonyms in all
documents, and whoever has the key can turn them back.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

#: Month names in English, German and French, each list in three ways of writing.
MONTH_LISTS = [
    [style(name) for name in names.split()]
    for names in (
        "january february march april may june july august september october november december",
        "jan feb mar apr may jun jul aug sep oct nov dec",
        "januar februar märz april mai juni juli august september oktober november dezember",
        "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    )
    for style in (str.title, str.lower, str.upper)
]
#: The list and month of each name; a name in several lists belongs to the first.
MONTHS: dict[str, tuple[int, int]] = {}
for _at, _names in enumerate(MONTH_LISTS):
    for _month, _name in enumerate(_names, 1):
        MONTHS.setdefault(_name, (_at, _month))
_MONTH = "(?:" + "|".join(sorted(MONTHS, key=len, reverse=True)) + r")(?!\w)"

PATTERN = re.compile(
    rf"""
    (?P<written>(?<![\w.,/-])\d{{1,2}}(?:st|nd|rd|th|er|\.)?\ (?:of\ )?{_MONTH}[.,]?\ \d{{4}}(?!\d)
      | (?<!\w){_MONTH}\.?\ \d{{1,2}}(?:st|nd|rd|th)?,?\ \d{{4}}(?!\d))
  | """
    r"""
    (?P<email>(?<![\w.+-])[\w+-][\w.+-]*(?=@[\w-]+(?:\.[\w-]+)+))
  | (?P<iban>(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
  | (?P<secret>(?<![A-Za-z0-9])(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9]))
  | (?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
  | (?P<day>(?<![\d/.-])(?:\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?
      | \d\d?-\d\d?-\d{4}|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\d/-]))
  | (?P<phone>(?<!\d)\+(?:[ ./-]?\(?\d\)?){7,15}(?!\d)|(?<!\d)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)
      | (?<![\w.,/+-])\(?0[1-9](?:\)?[ ./-]?\d){7,10}(?!\d))
  | (?P<social>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
  | (?P<card>(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d))
    """,
    re.VERBOSE,
)


#: Every value has one of these characters, and none goes across a line break.
SOME = re.compile("[0-9@]")


class Permutation:
    """Keyed permutations of ``range(size)``, one for each format and size."""

    def __init__(self, key: bytes, inverse: bool = False):
        self.key, self.inverse = blake2b(key, digest_size=32).digest(), inverse

    def _pass(self, x: int, size: int, kind: str) -> int:
        a = isqrt(size - 1) + 1
        b = -(-size // a)
        left, right = divmod(x, b)
        rounds = range(ROUNDS)
        for i in reversed(rounds) if self.inverse else rounds:
            # Odd and even rounds change one half by a function of the other.
            half, own = (right, a) if i % 2 == 0 else (left, b)
            data = f"{kind}:{size}:{i}:{half}".encode()
            move = int.from_bytes(blake2b(data, key=self.key, digest_size=32).digest(), "big") % own
            move = -move if self.inverse else move
            if i % 2 == 0:
                left = (left + move) % a
            else:
                right = (right + move) % b
        return left * b + right

    def __call__(self, x: int, size: int, kind: str) -> int:
        if size < 2:
            return x
        x = self._pass(x, size, kind)
        while x >= size:
            x = self._pass(x, size, kind)
        return x


def _characters(text: str, permute: Permutation, kind: str, hexadecimal: bool = False) -> str:
    """Digits stay digits, ASCII letters stay letters of their case, all else stays."""
    classes = []
    for c in text:
        if hexadecimal and c in "0123456789abcdefABCDEF":
            classes.append("0123456789ABCDEF" if text.isupper() else "0123456789abcdef")
        elif "0" <= c <= "9":
            classes.append("0123456789")
        elif "a" <= c <= "z":
            classes.append("abcdefghijklmnopqrstuvwxyz")
        elif "A" <= c <= "Z":
            classes.append("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        else:
            classes.append("")
    number, size = 0, 1
    for c, own in zip(text, classes):
        if own:
            number, size = number * len(own) + own.index(c), size * len(own)
    number = permute(number, size, kind)
    out = []
    for c, own in zip(reversed(text), reversed(classes)):
        if own:
            number, at = divmod(number, len(own))
            c = own[at]
        out.append(c)
    return "".join(reversed(out))


def luhn(digits: str) -> int:
    """The Luhn sum of a number, modulo 10; 0 for valid card numbers."""
    turned = [int(d) for d in reversed(digits)]
    return (sum(turned[::2]) + sum(sum(divmod(2 * d, 10)) for d in turned[1::2])) % 10


def _refill(shape: str, digits: str) -> str:
    rest = iter(digits)
    return re.sub(r"\d", lambda _: next(rest), shape)


#: How card numbers begin.
ISSUERS = re.compile("[3-6]|2[2-7]")


def _card(text: str, permute: Permutation) -> str | None:
    """The first two digits stay, the last one makes the number valid again."""
    digits = re.sub(r"\D", "", text)
    if luhn(digits) or not ISSUERS.match(digits):
        return None
    head = digits[:2] + _characters(digits[2:-1], permute, "card")
    return _refill(text, head + str(-luhn(head + "0") % 10))


def _iban(text: str, permute: Permutation) -> str | None:
    plain = text.replace(" ", "")
    value = lambda s: int("".join(str(int(c, 36)) for c in s))
    check = lambda account: f"{98 - value(account + plain[:2] + '00') % 97:02d}"
    if check(plain[4:]) != plain[2:4]:
        return None
    account = _characters(plain[4:], permute, "iban")
    checked = iter(plain[:2] + check(account) + account)
    return re.sub(r"\S", lambda _: next(checked), text)


def _address(text: str, permute: Permutation) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or ".".join(map(str, parts)) != text:
        return None
    moved = permute(int.from_bytes(bytes(parts), "big"), 2**32, "address")
    return ".".join(map(str, moved.to_bytes(4, "big")))


def _moved_day(day: date, permute: Permutation, fits: Callable[[date], bool] = lambda d: True) -> date | None:
    """Another day, the same for all ways of writing; None outside the covered years.

    It has as many digits without leading zeros, and its day of the month exceeds 12 if
    the old one's did, so that it is read in the same order of day and month.
    """
    place = day.toordinal() - FIRST_DAY
    if not 0 <= place <= LAST_DAY - FIRST_DAY:
        return None
    kind = lambda d: (d.month < 10, d.day < 10, d.day > 12)
    while True:
        place = permute(place, LAST_DAY - FIRST_DAY + 1, "day")
        moved = date.fromordinal(FIRST_DAY + place)
        if kind(moved) == kind(day) and fits(moved):
            return moved


def _day(text: str, permute: Permutation) -> str | None:
    """Year first, or day before month unless only the other order is possible."""
    numbers = re.findall(r"\d+", text)
    order = (0, 1, 2) if len(numbers[0]) == 4 else (2, 0, 1) if int(numbers[1]) > 12 else (2, 1, 0)
    try:
        day = date(*(int(numbers[i]) for i in order))
    except ValueError:
        return None
    moved = _moved_day(day, permute)
    if moved is None:
        return None
    for i, n in zip(order, (moved.year, moved.month, moved.day)):
        numbers[i] = f"{n:0{len(numbers[i])}d}"
    return _refill(text, "".join(numbers))


def _written(text: str, permute: Permutation) -> str | None:
    """The month stays in its list of names."""
    name = next(w for w in re.findall(r"[^\W\d]+", text) if w in MONTHS)
    (own, month), (day, year) = MONTHS[name], re.findall(r"\d+", text)
    try:
        old = date(int(year), month, int(day))
    except ValueError:
        return None
    names = MONTH_LISTS[own]
    moved = _moved_day(old, permute, lambda d: MONTHS[names[d.month - 1]][0] == own)
    if moved is None:
        return None
    return _refill(text, f"{moved.day:0{len(day)}d}{moved.year:04d}").replace(name, names[moved.month - 1])


#: Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")


def _phone(text: str, permute: Permutation) -> str | None:
    """The country code, or the 0 before a national number, stays; so does the grouping of the digits."""
    digits = re.sub(r"\D", "", text)
    if not 7 <= len(digits) <= 15:
        return None
    if text[0] == "+":
        code = COUNTRY.match(digits)[0]
    else:
        code = "0" if digits[0] == "0" != digits[1] else ""
    own = rest = digits[len(code) :]
    zeros = lambda s: (s[0] == "0", s[:2] == "00")
    while True:
        rest = _characters(rest, permute, "phone")
        # With other zeros at its start, the number could be read as another kind.
        if zeros(rest) == zeros(own):
            return _refill(text, code + rest)


FORMATS = {
    "email": lambda t, p: _characters(t, p, "email"),
    "iban": _iban,
    "secret": lambda t, p: _characters(t, p, "secret", hexadecimal=True),
    "address": _address,
    "day": _day,
    "written": _written,
    "phone": _phone,
    "social": lambda t, p: _characters(t, p, "social"),
    "card": _card,
}


class Pseudonymiser:
    """Replaces the values in texts; with ``inverse`` it restores them."""

    def __init__(self, key: bytes, inverse: bool = False):
        permute = Permutation(key, inverse)
        self.of = lru_cache(maxsize=100_000)(lambda kind, value: FORMATS[kind](value, permute))

    def __call__(self, text: str) -> tuple[str, Counter]:
        found: Counter = Counter()

        def replace(match: re.Match) -> str:
            new = self.of(match.lastgroup, match[0])
            if new is None:
                return match[0]
            found[match.lastgroup] += 1
            return new

        if not SOME.search(text):
            return text, found
        lines = [PATTERN.sub(replace, line) if SOME.search(line) else line for line in text.split("\n")]
        return "\n".join(lines), found


def pseudonymise(docs: DataFrame, key: bytes, inverse: bool = False) -> DataFrame:
    """Replace personal numbers and dates in whole texts.

    Covers card and account numbers, phone numbers (international, and national ones that
    start with 0 or have the form 555-123-4567), social-security numbers, IP addresses,
    dates of 1900 to 2099 in numbers or with an English, German or French month,
    hexadecimal secrets and the local part of mail addresses. Numbers that fail their
    format's check (card and IBAN check digits, an impossible date) stay as they are.
    Equal values have equal pseudonyms however they are grouped or padded; only a date
    with a month's name may differ from the same date in numbers. Dates such as 1/2/1990
    are read day first. Columns: ``doc_id``, ``text``, and ``replaced``, the number of
    replaced values by format. NULL texts stay NULL. ``inverse`` with the same key
    restores the texts.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pseudonymiser(key, inverse)
        for batch in batches:
            done = [own(t) if t is not None else (None, {}) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([t for t, _ in done], pa.string()),
                    pa.array([list(n.items()) for _, n in done], pa.map_(pa.string(), pa.int64())),
                ],
                names=["doc_id", "text", "replaced"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, text string, replaced map<string, long>"
    )
