"""Words of a text and their hashes, for code that runs inside Arrow batches."""

from __future__ import annotations

import numpy as np
import xxhash

# ASCII letters in lower case, digits as they are, every other ASCII character a space.
# Bytes above 127 belong to letters of other scripts and stay.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)

SHINGLE_WORDS = 5
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-cased words in UTF-8; a word is a run of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class WordHashes(dict):
    """Remembers the 64-bit hash of each word, starting anew after ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """The finaliser of the SplitMix64 generator: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, words: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``words`` words, five at most; a shorter text is one shingle, an empty one has none."""
    n = len(hashes)
    size = min(n, words)
    if not size:
        return hashes
    total = np.zeros(n - size + 1, dtype=np.uint64)
    for i in range(size):
        total += mixed(hashes[i:n - size + 1 + i] + np.uint64(i)) * _MULTIPLIERS[i]
    return mixed(total)
