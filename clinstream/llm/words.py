"""Hashes of words and word shingles, computed on whole arrays of bytes."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: Words are runs of anything but these: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SPACES, np.uint8))
_NEXT_SPACE = re.compile(b"[ \t\n\v\f\r]")
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of every word."""
    space = np.ones(len(data) + 2, np.int8)
    space[1:-1] = _SPACE[np.frombuffer(data, np.uint8)]
    turn = np.diff(space)
    return np.flatnonzero(turn == -1), np.flatnonzero(turn == 1)


def _block_hashes(data: bytes) -> np.ndarray:
    starts, ends = word_bounds(data)
    up, down = _powers(max(_BLOCK * 2, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[np.frombuffer(data, np.uint8)] * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word in order; long texts go through in blocks that end at a space."""
    parts, start = [], 0
    while start < len(data):
        end = len(data)
        if end - start > _BLOCK:
            found = _NEXT_SPACE.search(data, start + _BLOCK)
            end = found.start() if found else end
        parts.append(_block_hashes(data[start:end]))
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of words from ``starts`` up to ``ends``, whatever its length."""
    up, down = _powers(max(_BLOCK * 2, len(words)))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all runs of ``size`` words; with fewer words, one hash of the whole sequence."""
    if not len(words):
        return words
    length = min(size, len(words))
    total = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        total += mixed(words[k:len(words) - length + 1 + k] + np.uint64(k)) * np.uint64(2 * k + 3)
    return mixed(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct shingle hashes of a text with A-Z lower-cased; empty for null or without words."""
    return distinct(shingle_hashes(word_hashes((text or "").encode("utf-8", "replace").lower()), size))
