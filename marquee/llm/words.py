"""Words of a text as 64-bit hashes, and hashes of runs of words.

A word is a run of bytes without ASCII white space (space and 0x09 to 0x0D),
which is what ``bytes.split()`` gives for UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash

KEPT_WORDS = 500_000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of a word; the first ``KEPT_WORDS`` words seen are looked up instead of hashed again."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < KEPT_WORDS:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def spread(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, so that any of them can serve as a random order."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words; the whole text is one run if it is shorter."""
    if not len(words):
        return words
    length = min(length, len(words))
    factors = spread(np.arange(1, length + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)) | np.uint64(1)
    count = len(words) - length + 1
    total = np.zeros(count, np.uint64)
    for offset, factor in enumerate(factors):
        total += words[offset:offset + count] * factor
    return spread(total + np.uint64(length))


def shingles(text: str | None, length: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words, with A-Z lower-cased."""
    return np.unique(run_hashes(hashes.of((text or "").encode("utf-8", "surrogatepass").lower().split()), length))
