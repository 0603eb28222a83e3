"""Document fingerprints by context-triggered piecewise hashing, and how alike two of them are."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.shingles import BASE, mixed

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WINDOW = 7
CHUNKS = 64
_CODES = np.frombuffer(ALPHABET.encode(), np.uint8)
_WEIGHTS = [np.uint64(pow(BASE, k, 1 << 64)) for k in range(WINDOW)]
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _chunk_starts(rolling: np.ndarray, power: int) -> list[int]:
    """Where chunks of a block size start, or the first ones if there are over ``CHUNKS``.

    Boundaries that would end a chunk shorter than the block size are passed over.
    """
    after = (np.flatnonzero(rolling & np.uint64((1 << power) - 1) == 0) + 1).tolist()
    starts, at = [0] if len(rolling) else [], 0
    while len(starts) <= CHUNKS and (at := bisect_left(after, starts[-1] + (1 << power), at) if starts else len(after)) < len(after):
        if after[at] == len(rolling):
            break
        starts.append(after[at])
    return starts


def _signature(data: np.ndarray, starts: list[int]) -> str:
    """One character for each chunk."""
    if not starts:
        return ""
    place = np.arange(len(data), dtype=np.uint64)
    place -= np.repeat(starts, np.diff(np.append(starts, len(data)))).astype(np.uint64)
    sums = np.add.reduceat(mixed(_BYTES[data] + place * np.uint64(BASE)), starts)
    return _CODES[(mixed(sums) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def piecewise_hash(text: str | None) -> str:
    """The text's block size and its signatures at that size and at twice that size.

    A hash that rolls over seven bytes decides where chunks end, so an edit changes only the characters of the
    chunks it touches. No chunk but the last is shorter than the block size, which is the smallest power of two that
    cuts the whole text into at most 64 chunks. Null counts as empty.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    padded = np.concatenate((np.zeros(WINDOW - 1, np.uint64), _BYTES[data]))
    rolling = np.zeros(len(data), np.uint64)
    for k, weight in enumerate(_WEIGHTS):
        rolling += padded[k : k + len(data)] * weight
    rolling = mixed(rolling)
    power = max(0, (len(data) - 1) // CHUNKS).bit_length()
    starts, wider = _chunk_starts(rolling, power), None
    while power and len(finer := _chunk_starts(rolling, power - 1)) <= CHUNKS:
        power, starts, wider = power - 1, finer, starts
    wider = _chunk_starts(rolling, power + 1) if wider is None else wider
    return f"{1 << power}:{_signature(data, starts)}:{_signature(data, wider)}"


def edit_distance(one: str, other: str) -> int:
    """Insertions, deletions and replacements between two strings, with a column of the table in each integer."""
    if not one:
        return len(other)
    where: dict[str, int] = {}
    for i, c in enumerate(one):
        where[c] = where.get(c, 0) | 1 << i
    full, last, distance = (1 << len(one)) - 1, 1 << len(one) - 1, len(one)
    up, down = full, 0
    for c in other:
        match = where.get(c, 0)
        level = ((match & up) + up ^ up) | match | down
        more, less = down | ~(level | up) & full, up & level
        distance += bool(more & last) - bool(less & last)
        more = more << 1 | 1
        up, down = (less << 1 | ~(level | more)) & full, more & level & full
    return distance


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1, by the edit distance of signatures of one block size.

    Block sizes must be equal or one twice the other; otherwise, and where the signatures share no run of seven
    characters, the likeness is 0. Equal fingerprints have likeness 1.
    """
    if one == other:
        return 1.0
    (a, *first), (b, *second) = one.split(":"), other.split(":")
    a, b = int(a), int(b)
    pairs = [*zip(first, second, strict=True)] if a == b else [(first[1], second[0])] if b == 2 * a else [(first[0], second[1])] if a == 2 * b else []
    best = 0.0
    for x, y in pairs:
        run = min(WINDOW, len(x), len(y))
        if run and any(x[i : i + run] in y for i in range(len(x) - run + 1)):
            best = max(best, 1 - edit_distance(x, y) / max(len(x), len(y)))
    return best


@F.pandas_udf(T.StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of each text of a column."""
    return text.map(piecewise_hash)


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """The likeness of two columns of fingerprints."""
    return pd.Series([likeness(a, b) for a, b in zip(one, other, strict=True)], dtype=float)
