"""Word shingles of a text as sorted 64-bit hashes (numpy, inside tasks).

Words are runs without ASCII white space, with A-Z lower-cased, which is what
``bytes.lower`` and ``bytes.split`` do.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

#: Odd multipliers, one for each place in a shingle: powers of the 64-bit golden ratio constant.
_STEP = 0x9E3779B97F4A7C15
CACHED_WORDS = 100_000


class WordHashes(dict):
    """Hash of each word, remembered for the words met lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, hashes: WordHashes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words, or null, has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(codes))
    total = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        total += codes[i:len(codes) - width + 1 + i] * np.uint64(pow(_STEP, i + 1, 1 << 64))
    return np.unique(mix(total + np.uint64(width)))
