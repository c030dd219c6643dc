"""Word shingles of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a random hash."""
    x = (x ^ (x >> HALF)) * MIX
    x = (x ^ (x >> HALF)) * MIX
    return x ^ (x >> HALF)


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of ``text``: A-Z lower-cased, words parted by ASCII white space."""
    words = text.encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of ``text``, as ascending hashes.

    A text of fewer words is one shingle of all its words. NULL and texts
    without words have none.
    """
    if not text:
        return np.empty(0, np.uint64)
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = out * MULTIPLIER + words[i:i + n]
    return np.unique(mixed(out))
