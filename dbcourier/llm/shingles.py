"""Word shingle sets of whole texts as sorted 64-bit hashes, computed with numpy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case. A shingle is
``width`` consecutive words; a shorter text is one shingle. The hashes depend only on the
text, so every executor computes the same ones.
"""

from __future__ import annotations

import hashlib

import numpy as np

WIDTH = 5
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE = np.random.RandomState(11).randint(1, 2 ** 63, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2 ** 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for positions below ``n``, grown on demand."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 14)
        _powers = tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64))])
                        for b in (_BASE, _INVERSE))
    return _powers[0][:n], _powers[1][:n]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, in order."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    edge = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]])))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    power, inverse = _up_to(len(data))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * power)])
    return mix((total[end] - total[start]) * inverse[start])


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; empty without words."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + words[i:len(words) - width + 1 + i]
    return np.unique(mix(out + np.uint64(width)))


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that identify a shingle set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


class MinHasher:
    """Band keys: texts of similarity s share one of ``bands`` keys but for (1 - s**rows)**bands."""

    def __init__(self, bands: int, rows: int, seed: int = 7):
        self.bands, self.rows = bands, rows
        self.factors = np.random.RandomState(seed).randint(0, 2 ** 31, bands * rows).astype(np.uint32) * np.uint32(2) + np.uint32(1)
        self.names = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(self.bands * self.rows, 2 ** 32 - 1, np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), 4096):
            np.minimum(least, np.multiply.outer(self.factors, short[i:i + 4096]).min(axis=1), out=least)
        out = self.names.copy()
        for column in least.reshape(self.bands, self.rows).T:
            out = mix(out * np.uint64(_BASE) + column)
        return out.view(np.int64)


def bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` flags as 64-bit words: bit i is set if a shingle hashes to i."""
    flags = np.zeros(bits, np.uint8)
    flags[(shingles % np.uint64(bits)).astype(np.int64)] = 1
    return np.packbits(flags).view(np.uint64)


def overlap_bound(n_a: int, map_a: np.ndarray, n_b: np.ndarray, maps_b: np.ndarray) -> np.ndarray:
    """No set pair shares more shingles than this.

    Each bit that only one set has stands for at least one shingle the other set lacks.
    """
    only_a = np.bitwise_count(map_a & ~maps_b).sum(axis=1, dtype=np.int64)
    only_b = np.bitwise_count(~map_a & maps_b).sum(axis=1, dtype=np.int64)
    return np.minimum(n_a - only_a, n_b - only_b)


def similar(n_a, n_b, shared, percent: int):
    """Whether ``shared`` of ``n_a`` and ``n_b`` shingles reach the Jaccard similarity."""
    return 100 * shared >= percent * (n_a + n_b - shared)
