"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += 32


@lru_cache(1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd number BASE and of its inverse modulo 2^64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), at


def slices(at: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most so many bytes together, or a single longer text."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, last
        first = last


def shingle_sets(data: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, in one array, and where each text's start in it.

    Words are runs of bytes without ASCII white space, with A-Z lower-cased. A text with fewer than ``words``
    words has its whole sequence as its only shingle; one without words has none.
    """
    data, at = data[at[0] : at[-1]], at - at[0]
    count = len(at) - 1
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(count + 1, np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    solid = ~_SPACE[data]
    before = np.concatenate(([False], solid[:-1]))
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate((solid[1:], [False]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    power, inverse = powers(1 << int(len(data)).bit_length())
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LOWER[data] * power[: len(data)], dtype=np.uint64)))
    word = mixed((total[ends] - total[starts]) * inverse[starts])

    first = np.searchsorted(starts, at)  # of each text's words
    held = np.diff(first)
    owner = np.repeat(np.arange(count), held)
    place = np.arange(len(word)) - first[owner]
    at_word = np.flatnonzero((place + words <= held[owner]) | (place == 0))
    last = first[owner[at_word] + 1]
    hashes = np.zeros(len(at_word), np.uint64)
    for j in range(words):
        inside = at_word + j < last
        hashes[inside] += word[at_word[inside] + j] * np.uint64((BASE * (2 * j + 3) ** 3 | 1) % (1 << 64))
    hashes = mixed(hashes)
    at_text = np.searchsorted(owner[at_word], np.arange(count + 1))
    for a, b in zip(at_text[:-1], at_text[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[at_text[:-1][np.diff(at_text) > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[at_text]
