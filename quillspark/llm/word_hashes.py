"""Hashes of words and byte strings, computed for a whole text at once.

The hash of bytes ``b[i:j]`` is the sum of ``b[k] * BASE^(k - i)`` modulo 2^64, taken from running sums
over the text, and then mixed.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: ASCII punctuation and control characters, which are dropped from words.
DROPPED = np.array([b < 128 and not chr(b).isalnum() and not SPACES[b] for b in range(256)])


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """The first powers of ``base``, at least ``length`` of them."""
    if len(_POWERS.get(base, ())) < length:
        size = 1 << max(16, int(length).bit_length())
        _POWERS[base] = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, base, dtype=np.uint64))])
    return _POWERS[base]


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(27))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``raw[start:end]`` for every pair."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(raw))[: len(raw)])])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(raw) + 1)[starts])


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of a text, in lower case and without ASCII punctuation."""
    raw = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    raw = raw[~DROPPED[raw]]
    inside = np.concatenate([[False], ~SPACES[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return span_hashes(raw, edges[::2], edges[1::2])
