"""Word-shingle sets and their MinHash values, computed with numpy inside tasks.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's shingles are its runs of ``width`` adjacent words; a text with fewer
words has one shingle, its whole word sequence, and a text without words none.
Every shingle is kept as one 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PRIME = (1 << 61) - 1


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * MULTIPLIER
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct shingle hashes of one text (uint64; empty without words)."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    count = len(words) - span + 1
    total = np.full(count, span, np.uint64)
    for j in range(span):
        total = total * MULTIPLIER + hashes[j:j + count]
        total ^= total >> np.uint64(31)
    return np.unique(_mix(total))


def minhash(shingles: np.ndarray, seeds: np.ndarray, block: int = 1024) -> np.ndarray:
    """The smallest 32-bit value of the set under each seeded hash function."""
    best = np.full(len(seeds), np.iinfo(np.uint32).max, np.uint32)
    upper = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(upper), block):
        np.minimum(best, (upper[None, start:start + block] * seeds[:, None]).min(axis=1), out=best)
    return best


def hash_seeds(count: int, seed: int = 7) -> np.ndarray:
    """``count`` odd multipliers, the same for the same seed."""
    return np.random.default_rng(seed).integers(1, 1 << 32, count, dtype=np.uint32) | np.uint32(1)
