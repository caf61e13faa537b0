"""Hashes of the words of a text, for operators that compare or weigh word sequences."""

from __future__ import annotations

import numpy as np

SLICE_BYTES = 1 << 20

# A word is a run of ASCII letters and digits and of bytes of other characters.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(SLICE_BYTES, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(SLICE_BYTES, pow(_BASE, -1, 1 << 64), np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, so that each part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each lower-cased word, in order. Null or wordless text gives none.

    Each hash is a difference of prefix sums of one polynomial over the bytes, shifted to the word's
    start. Long texts are taken in slices cut between words; only a word above 1 MiB is cut itself.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    if len(data) <= SLICE_BYTES:
        return _slice_hashes(data)
    found, start = [], 0
    while start < len(data):
        part = data[start : start + SLICE_BYTES]
        if start + SLICE_BYTES < len(data):
            gaps = np.flatnonzero(~_IN_WORD[part])
            part = part[: gaps[-1] + 1] if len(gaps) else part
        found.append(_slice_hashes(part))
        start += len(part)
    return np.concatenate(found)


def _slice_hashes(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _POWERS[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _INVERSE[starts])
