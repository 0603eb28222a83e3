"""Counts words, distinct words and kinds of characters in one pass over the UTF-8 bytes of many texts.

The pass is a finite-state transducer driven by tables. Its state is whether the last byte stood in a word; ``KINDS``
says what each byte is, and a word starts where a byte of a word follows a state outside of one. Words are spans
of the bytes: they go into a hash table that compares them byte by byte before it calls them equal.
"""

from __future__ import annotations

import numpy as np

from pricelens.llm.shingles import powers, mixed

WORD, CAPITAL, CHARACTER, SYMBOL, DIGIT, MARK, LINE = (1 << i for i in range(7))
KINDS = np.full(256, WORD | CHARACTER, np.uint8)
KINDS[[0x20, 9, 10, 11, 12, 13]] = CHARACTER
KINDS[10] |= LINE
KINDS[0x80:0xC0] = WORD
KINDS[ord("A") : ord("Z") + 1] |= CAPITAL
KINDS[ord("0") : ord("9") + 1] |= DIGIT
KINDS[list(b"#$%&*|")] |= SYMBOL
KINDS[list(b".,;:!?")] |= MARK


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end in ``data``, and the first word of each text; text i lies from at[i] to at[i + 1]."""
    inside = (KINDS[data] & WORD).astype(bool)
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(inside & (~np.concatenate(([False], inside[:-1])) | edge[:-1]))
    ends = np.flatnonzero(inside & (~np.concatenate((inside[1:], [False])) | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span."""
    power, inverse = powers(1 << int(len(data)).bit_length())
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], dtype=np.uint64)))
    return mixed((total[ends] - total[starts]) * inverse[starts])


def _equal_bytes(data: np.ndarray, one: np.ndarray, other: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether pairs of spans of equal lengths over 0 hold the same bytes."""
    if not len(one):
        return np.empty(0, bool)
    first = np.cumsum(lengths) - lengths
    step = np.arange(lengths.sum()) - np.repeat(first, lengths)
    differs = data[np.repeat(one, lengths) + step] != data[np.repeat(other, lengths) + step]
    return np.add.reduceat(differs, first, dtype=np.int64) == 0


def first_occurrences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks one word of each set of equal words with the same owner.

    All words enter an open-addressing table at once. Where several claim a free slot one gets it; the others compare
    their bytes with it and go on to the next slot if they differ.
    """
    size = 1 << int(2 * len(starts) + 1).bit_length()
    table = np.full(size, -1)
    keys = mixed(hashes + owner.astype(np.uint64))
    slot = (keys & np.uint64(size - 1)).astype(np.int64)
    lengths, new, waiting = ends - starts, np.zeros(len(starts), bool), np.arange(len(starts))
    while len(waiting):
        free = waiting[table[slot[waiting]] < 0]
        table[slot[free]] = free
        holder = table[slot[waiting]]
        new[waiting[holder == waiting]] = True
        alike = (holder != waiting) & (owner[holder] == owner[waiting]) & (lengths[holder] == lengths[waiting]) & (keys[holder] == keys[waiting])
        alike[alike] = _equal_bytes(data, starts[holder[alike]], starts[waiting[alike]], lengths[waiting[alike]])
        waiting = waiting[~alike & (holder != waiting)]
        slot[waiting] = (slot[waiting] + 1) % size
    return new


def text_counts(data: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each text: words, distinct_words, characters, capitals, symbols, digits, marks and lines.

    Words are runs without ASCII white space, told apart by case. Characters are code points; symbols are ``#$%&*|``,
    marks ``.,;:!?`` and lines line feeds. An empty text has zeros.
    """
    data, at = data[at[0] : at[-1]], at - at[0]
    starts, ends, first = word_spans(data, at)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(first))
    new = first_occurrences(data, starts, ends, owner, word_hashes(data, starts, ends)) if len(starts) else np.empty(0, bool)
    kinds = KINDS[data]
    held = lambda kind: np.diff(np.searchsorted(np.flatnonzero(kinds & kind), at))
    return {
        "words": np.diff(first), "distinct_words": np.bincount(owner[new], minlength=len(at) - 1), "characters": held(CHARACTER),
        "capitals": held(CAPITAL), "symbols": held(SYMBOL), "digits": held(DIGIT), "marks": held(MARK), "lines": held(LINE)}
