"""Tokenised documents packed into fixed-length training sequences by multiway differencing."""

from __future__ import annotations

import heapq
import math
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.storage import stored, whole_groups

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"


# Letters, single digits and runs of signs, as the tokenizer's pattern splits lower-case text of these characters.
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")
_PLAIN = re.compile(r"[a-zß-öø-ÿ0-9!-&(-~ \t-\r]*")
# Byte-level vocabularies write these letters' UTF-8 bytes as characters: 0xC3 as itself, others from 0x100 on.
_OTHER_BYTES = [*range(33), *range(127, 161), 173]
_LETTERS = {c: "".join(chr(256 + _OTHER_BYTES.index(b) if b in _OTHER_BYTES else b) for b in chr(c).encode()) for c in range(0xDF, 0x100)}


class _Remembered(dict):
    """The results of a function, each computed when first asked for."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        self[key] = value = self.function(key)
        return value


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache:
    """Token ids of texts, from the ids of their words.

    Valid for lower-casing byte-level tokenizers that drop white space and never join text across it. Text of common
    letters and signs skips the tokenizer's normalising and splitting, which can't change it. Remembers about ``most``
    words.
    """

    def __init__(self, tokenizer: str, most: int = 600_000):
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer), most
        model = self.tokenizer.model
        self.parts = _Remembered(lambda part: _id_bytes([t.id for t in model.tokenize(part if part.isascii() else part.translate(_LETTERS))]))
        self.words = _Remembered(lambda word: self._plain(word) or _id_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids))

    def _plain(self, text: str) -> bytes | None:
        lower = text.lower()
        if "<|" in text or not _PLAIN.fullmatch(lower):
            return None
        return b"".join(map(self.parts.__getitem__, _PARTS.findall(lower)))

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
        if len(self.parts) + len(self.words) > self.most:
            self.parts.clear()
            self.words.clear()
        ids = self._plain(text.decode())
        return b"".join([self.words[word.decode()] for word in text.split()]) if ids is None else ids


@lru_cache(1)
def _word_cache(tokenizer: str) -> WordCache:
    """One cache for all tasks of a worker process."""
    return WordCache(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, sequence: int = 2048, piece: int = 512) -> DataFrame:
    """Tokenises whole documents and cuts them into pieces.

    ``tokenizer`` is the content of a tokenizer file. Each document's ids are followed by ``end_id``. Runs of
    ``sequence`` ids become pieces of their own, and what is left is cut into equal pieces of at most ``piece`` ids,
    which pack tightly. Returns ``doc_id``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit) and
    ``doc_tokens``. A null or empty text gives one piece with the end id alone; repeated rows each give their own.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _word_cache(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = part.column(1).cast(pa.large_binary()).fill_null(b"").to_pylist()
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), map(cache.encode, texts), strict=True):
                    ids += end
                    total = len(ids) // 4
                    full = total // sequence * sequence
                    parts = -(-(total - full) // piece)
                    at = [*range(0, full, sequence), *(full + (total - full) * k // parts for k in range(parts)), total]
                    rows += [(doc_id, a, b - a, ids[4 * a : 4 * b], total) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()), strict=True)],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def differenced(sizes: list[int], windows: int) -> list[list[int]]:
    """Splits items into ``windows`` groups with nearly equal sums, by Karmarkar-Karp multiway differencing.

    Starts from one partial partition for each item. The two with the largest spread between their groups are
    merged, the fullest group of one with the emptiest of the other, until one partition is left. Returns the
    positions of each group's items; groups may be empty.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, serial, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        alone, other = windows - len(other), other[::-1]
        both = max(0, len(one) - alone)
        merged = one[: len(one) - both]
        merged += [(a + b, x + y) for (a, x), (b, y) in zip(one[len(one) - both :], other, strict=False)]
        merged += other[both:]
        merged.sort(key=lambda group: -group[0])
        least = merged[-1][0] if len(merged) == windows else 0
        merged = [(size - least, items) for size, items in merged] if least else merged
        heapq.heappush(heap, (-merged[0][0], serial, merged))
    groups = [items for _, items in heap[0][2]] if heap else []
    return groups + [[] for _ in range(windows - len(groups))]


def windows_of(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups of items of at most ``capacity`` each: as few as the total allows, and more while any is too full."""
    windows = math.ceil(sum(sizes) / capacity)
    while True:
        groups = differenced(sizes, windows)
        over = max((sum(sizes[i] for i in group) for group in groups), default=0) - capacity
        if over <= 0:
            return groups
        windows += max(1, over * windows // (4 * capacity))


def packed(pieces: DataFrame, sequence: int = 2048, group_pieces: int = 1000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces, so that sequences hold at most ``sequence`` ids.

    Needs a ``length`` from 1 to ``sequence``; other columns are carried along. Pieces of full length have a
    sequence of their own. The others are dealt into groups of about ``group_pieces``, each packed by one task into
    near-equal windows, so padding is about one window in a group. No pieces give no rows.
    """
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    short = pieces.where(F.col("length") < sequence)
    groups = max(1, math.ceil(short.count() / group_pieces))
    short = short.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_group"):
            group, rows, lengths = (table[c].to_pylist() for c in ("_group", "_row", "length"))
            edges = [0, *(i for i in range(1, len(group)) if group[i] != group[i - 1]), len(group)]
            placed = []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                for window, items in enumerate(windows_of(lengths[a:b], sequence)):
                    offset = 0
                    for i in items:
                        placed.append((rows[a + i], (group[a] * (1 << 24) + window) * 2, offset))
                        offset += lengths[a + i]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in placed], pa.int64()) for k in range(3)], ["_row", "sequence_id", "offset"])

    placed = short.repartition("_group").sortWithinPartitions("_group", "_row").mapInArrow(pack, "_row bigint, sequence_id bigint, offset bigint")
    full = pieces.where(F.col("length") >= sequence).withColumns({"sequence_id": F.col("_row") * 2 + 1, "offset": F.lit(0).cast("bigint")})
    return pieces.join(placed, "_row").unionByName(full).drop("_row")
