"""Words and word shingles of a text as numpy hash arrays, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd 64-bit multipliers that mix hashes (the golden-ratio constant and two of splitmix64).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * MIX_A
    h = (h ^ (h >> np.uint64(27))) * MIX_B
    return h ^ (h >> np.uint64(31))


def split_words(text: str | None) -> list[bytes]:
    """UTF-8 words between runs of ASCII white space; no text has no words."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` neighbours, in order; a shorter input is one run by itself."""
    n = len(hashes)
    size = min(size, n)
    if not n:
        return hashes
    out = np.full(n - size + 1, np.uint64(size))
    for i in range(size):
        out = mix(out * GOLDEN + hashes[i : n - size + 1 + i])
    return out


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles, A to Z in lower case."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    return np.unique(windows(hash_words(words), size))
