"""Word and word-run hashes of many texts at once, without a loop over words.

A word is a run of bytes without ASCII white space, so words never depend on a
locale. Its hash is a polynomial over its bytes modulo 2^64 taken from prefix
sums, then mixed; runs of words combine their words' hashes the same way. The
hashes depend on the text alone, so every executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed in slices of about this many characters to bound memory.
SLICE_CHARS = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 3
_STEP = 0xD1342543DE82EF95
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known)
    return known[:length]


def slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose texts hold about ``limit`` characters (or one text)."""
    begin = size = 0
    for i, text in enumerate(texts):
        length = len(text) if text else 0
        if size and size + length > limit:
            yield begin, i
            begin, size = i, 0
        size += length
    if begin < len(texts):
        yield begin, len(texts)


def hash_words(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(words per text, hashes of all words in order); ``lower`` ignores the case of A-Z."""
    encoded = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", dtype=np.uint8)
    white = _WHITE[data]
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    values *= _power_table(_BASE, len(data))
    np.cumsum(values, out=values)
    hashes = values[ends - 1] - values[starts - 1]
    hashes *= _power_table(pow(_BASE, -1, 1 << 64), len(data))[starts]
    hashes = mix(hashes + (ends - starts).astype(np.uint64) * np.uint64(_STEP))
    edges = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])])
    return np.diff(np.searchsorted(starts, edges + 1)), hashes


def hash_runs(
    counts: np.ndarray, hashes: np.ndarray, length: int, whole: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``length`` words inside one text: (text index, first word in the text, hash).

    With ``whole``, only texts of exactly that many words have a run.
    """
    begin = np.cumsum(counts) - counts
    runs = (counts == length).astype(np.int64) if whole else np.maximum(counts - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    at = first + begin[text]
    total = np.zeros(len(at), dtype=np.uint64)
    for k, power in enumerate(_power_table(_STEP, length)):
        total += hashes[at + k] * power
    return text, first, mix(total + np.uint64(length))
