"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of UTF-8 ``text``, with A-Z lower-cased.

    A word is a run of anything but ASCII white space, which is what ``bytes.split`` and
    ``bytes.lower`` go by.
    """
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A text of fewer words, but not none, is a single shingle. No text, no shingles.
    """
    words = word_hashes(text or b"")
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    hashes = np.full(count, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ words[i : i + count]) * _MIX
        hashes ^= hashes >> _SHIFT
    return np.unique(hashes)
