"""64-bit hashes of words and of word shingles, computed for many texts at once.

Words are runs of bytes other than space and the control characters 9 to 13, with A-Z
lower-cased. A word's hash is a polynomial over random values of its bytes modulo 2**64, read off
running sums, so the cost is a few vector operations per byte whatever the word lengths are.
"""

from __future__ import annotations

import numpy as np

SHINGLE = 5
STEP = 1 << 17
U = np.uint64
_rng = np.random.default_rng(20240304)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.int64).astype(U)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z
_BASE = int(_rng.integers(1, 2**63)) | 1
_POSITION = (_rng.integers(1, 2**63, 64, dtype=np.int64).astype(U) << U(1)) | U(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int) -> np.ndarray:
    out = np.full(STEP + 1, base, U)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of splitmix64)."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every text (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every byte span; the spans are in order and do not overlap."""
    at_start, at_end = np.zeros(len(starts), U), np.zeros(len(ends), U)
    total, factor, inverse = U(0), 1, 1
    shift = np.zeros(len(starts), U)
    for k in range(0, len(data) + 1, STEP):
        part = data[k:k + STEP]
        sums = np.zeros(len(part) + 1, U)
        np.cumsum(_BYTE_VALUES[part] * _POWERS[:len(part)], out=sums[1:])
        sums = sums * U(factor) + total
        a, b = np.searchsorted(starts, (k, k + STEP))
        at_start[a:b] = sums[starts[a:b] - k]
        shift[a:b] = _INVERSES[starts[a:b] - k] * U(inverse)
        a, b = np.searchsorted(ends, (k, k + STEP))
        at_end[a:b] = sums[ends[a:b] - k]
        total = sums[-1]
        factor = factor * int(_POWERS[STEP]) % 2**64
        inverse = inverse * int(_INVERSES[STEP]) % 2**64
    return mix((at_end - at_start) * shift)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the first word of every text (one more at the end)."""
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray,
                   size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles of ``size`` words in order, and each text's first shingle.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    counts = np.diff(first)
    long = np.maximum(counts - size + 1, 0)
    out_counts = np.where(counts > 0, np.maximum(long, 1), 0)
    out_first = np.r_[0, np.cumsum(out_counts)]
    out = np.zeros(out_first[-1], U)
    if len(words) >= size:
        rolled = words[:len(words) - size + 1] * _POSITION[0]
        for k in range(1, size):
            rolled += words[k:len(words) - size + 1 + k] * _POSITION[k]
        at = np.repeat(first[:-1] - out_first[:-1], out_counts) + np.arange(len(out))
        full = np.repeat(long > 0, out_counts)
        out[full] = rolled[at[full]]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[first[row]:first[row + 1]]
        out[out_first[row]] = (np.append(own, U(len(own))) * _POSITION[:len(own) + 1]).sum()
    return mix(out), out_first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> list[np.ndarray]:
    """The distinct shingle hashes of every text, ascending."""
    hashes, first = shingle_hashes(*word_hashes(data, offsets), size)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
