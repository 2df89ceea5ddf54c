"""Sets of word shingles as sorted 64-bit hashes, computed for a whole text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_numbers = np.random.default_rng(20240501)
BYTE_VALUES = _numbers.integers(1, 2 ** 63, 256, dtype=np.uint64)
WORD_WEIGHTS = _numbers.integers(1, 2 ** 63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 2 ** 64)


@lru_cache(maxsize=8)
def powers(base: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of an odd number, modulo 2 ** 64."""
    out = np.ones(1, np.uint64)
    for k in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << k, 2 ** 64))])
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of the values over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """A hash of each word, in order; words are separated by ASCII white space."""
    letters = np.frombuffer(data, np.uint8)
    white = WHITE[letters]
    edges = np.flatnonzero(np.diff(white, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    bits = max(16, len(letters).bit_length())
    # A word's hash is a polynomial in its bytes: a difference of running sums, moved to place 0.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        np.where(white, np.uint64(0), BYTE_VALUES[letters] * powers(BASE, bits)[:len(letters)]))])
    return mixed((sums[ends] - sums[starts]) * powers(UNBASE, bits)[starts])


def shingle_set(data: bytes | None) -> np.ndarray:
    """The distinct shingles of a text, A-Z taken as a-z.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    words = word_hashes((data or b"").lower())
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * WORD_WEIGHTS[k]
    return np.unique(mixed(total))
