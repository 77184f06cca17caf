"""Hashes of the words of a text, and of runs of words, as NumPy arrays.

Words are what white space (space, tab, line ends, form feed) separates.  A
word's hash is a polynomial over its bytes; running sums give all words of a
text in a few array operations instead of one Python step per word.
"""

from __future__ import annotations

import re

import numpy as np

_BASE = 0xD6E8FEB86659FD93
_BLOCK_BYTES = 1 << 18
_WHITE = re.compile(rb"[\x20\x09-\x0D]")

WHITE_BYTES = np.zeros(256, bool)
WHITE_BYTES[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, extended when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * _BLOCK_BYTES)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down


_POWERS = _Powers()
powers = _POWERS.upto


def _blocks(data: bytes):
    """Pieces of ``data`` of about the block size, cut at white space only."""
    start = 0
    while len(data) - start > 2 * _BLOCK_BYTES:
        cut = _WHITE.search(data, start + _BLOCK_BYTES)
        if not cut:
            break
        yield data[start : cut.start()]
        start = cut.start()
    yield data[start:]


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash for each word of UTF-8 text, in order."""
    return located_words(data)[0]


def located_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the byte where it starts."""
    found, places, at = [], [], 0
    for block in _blocks(data):
        raw = np.frombuffer(block, np.uint8)
        edges = np.flatnonzero(np.diff(~WHITE_BYTES[raw], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        up, down = _POWERS.upto(len(raw))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * up, out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
        places.append(starts + at)
        at += len(block)
    return (found[0], places[0]) if len(found) == 1 else (np.concatenate(found), np.concatenate(places))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one run, a text without words none."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k]
    return mix(runs)


def repeated_run_words(words: np.ndarray, size: int = 5) -> int:
    """How many words lie in a run of ``size`` words that the text has twice or more."""
    if len(words) <= size:
        return 0
    _, place, count = np.unique(shingle_hashes(words, size), return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[place] > 1)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, again, 1)
    np.add.at(steps, again + size, -1)
    return int(np.count_nonzero(np.cumsum(steps)))


def span_hashes(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash for each ``raw[bounds[k]:bounds[k + 1]]``, taken in blocks so that memory stays small."""
    found, k = np.empty(len(bounds) - 1, np.uint64), 0
    while k < len(found):
        stop = max(k + 1, int(np.searchsorted(bounds, bounds[k] + _BLOCK_BYTES)) - 1)
        block, at = raw[bounds[k] : bounds[stop]], bounds[k : stop + 1] - bounds[k]
        up, down = _POWERS.upto(len(block))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * up, out=sums[1:])
        found[k:stop] = mix(np.diff(sums[at]) * down[at[:-1]] + np.diff(at).astype(np.uint64))
        k = stop
    return found
