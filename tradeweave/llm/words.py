"""Word hashes shared by the operators that work on word sequences."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
#: Random odd factors per byte value and per place in a word.
_factors = np.random.default_rng(1).integers(0, 2**63, 256 + 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE, _PLACE = _factors[:256], _factors[256:]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of several texts, and where each text starts.

    Words are what white space of ASCII parts. ``lower`` folds A-Z first. The second
    array has one entry more than ``texts``: text i has the hashes from its entry to
    the next. NULL is an empty text.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), dtype=np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    firsts = np.cumsum([1, *(len(e) + 1 for e in encoded)])
    bounds = np.searchsorted(starts, firsts)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    value = _BYTE[(_LOWER if lower else _SAME)[data[inside]]]
    ends = np.cumsum(lengths)
    place = np.arange(len(value)) - np.repeat(ends - lengths, lengths)
    value *= _PLACE[place & 4095]
    return mix(np.add.reduceat(value, ends - lengths)), bounds


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; one for a shorter, non-empty text."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    out = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for k in range(width):
        out = mix(out + hashes[k : len(hashes) - width + 1 + k])
    return out
