"""A uniform shuffle of a table into shards of exact size, with DataFrame operations only."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import stored


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without return from ``good + bad`` are good.

    Inverts the distribution from its mode outwards, so the time follows its spread, not its range.
    """
    low, high = max(0, draws - bad), min(draws, good)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    down = up = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left, below, above = rng.random() - down, mode, mode
    while left > 0 and (below > low or above < high):
        if above < high:
            up *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1))
            above += 1
            left -= up
            if left <= 0:
                return above
        if below > low:
            down *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1))
            below -= 1
            left -= down
            if left <= 0:
                return below
        if up + down == 0:
            break
    return mode


def communication_matrix(counts: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each part sends to each shard, as a uniform shuffle of all rows would.

    Rows sum to ``counts``; columns sum to the shard sizes, which differ by one at most.
    """
    rng, total = random.Random(seed), sum(counts)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = []
    for count in counts:
        rest, sent = sum(room), []
        for j in range(shards):
            rest -= room[j]
            taken = hypergeometric(rng, room[j], rest, count) if count and room[j] else 0
            sent.append(taken)
            count -= taken
        room = [r - s for r, s in zip(room, sent, strict=True)]
        matrix.append(sent)
    return matrix


def uniform_shards(rows: DataFrame, key: str, shards: int, seed: int = 0, part_rows: int = 1_000_000) -> DataFrame:
    """Deals all rows into shards whose sizes differ by one at most, in uniformly random order.

    ``key`` is a column of 64-bit hashes that tells rows apart. Rows fall into parts by it; the driver counts the
    parts and draws a matrix of how many rows each part sends to each shard. Each part is permuted and sends its
    rows in that order; each shard then is permuted again, in ranges of bounded size. Adds ``shard`` and ``slot``
    (gapless from 0 in each shard). Rows with equal keys are dealt like others, in any order among themselves.
    The driver holds ``shards`` numbers for each part of about ``part_rows`` rows; no rows give no rows.
    """
    parts = max(64, math.ceil(rows.count() / part_rows))
    mix = lambda salt: F.xxhash64(F.col(key), F.lit(seed), F.lit(salt))
    dealt = rows.withColumn("_part", F.pmod(mix("part"), F.lit(parts)).cast("int"))
    counts = sorted(tuple(x) for x in dealt.groupBy("_part").count().collect())
    if not counts:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    ends = []
    for (part, _), sent in zip(counts, communication_matrix([n for _, n in counts], shards, seed), strict=True):
        total, upto = 0, []
        for n in sent:
            total += n
            upto.append(total)
        ends.append((part, upto))
    matrix = rows.sparkSession.createDataFrame(ends, "_part int, _ends array<bigint>")

    order = Window.partitionBy("_part").orderBy(mix("send"), key)
    dealt = dealt.withColumn("_place", F.row_number().over(order)).join(matrix, "_part")
    shard = F.size(F.filter("_ends", lambda end: end < F.col("_place")))
    dealt = dealt.withColumn("shard", shard).drop("_ends", "_place", "_part")

    dealt = dealt.withColumn("_range", F.pmod(mix("range"), F.lit(parts)).cast("int"))
    dealt = stored(dealt, "dealt")
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_range").count()
    starts = starts.withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    order = Window.partitionBy("shard", "_range").orderBy(mix("receive"), key)
    dealt = dealt.withColumn("slot", F.row_number().over(order) - 1).join(starts, ["shard", "_range"])
    return dealt.withColumn("slot", F.col("slot") + F.col("_start")).drop("_start", "_range")


def document_shards(docs: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Shuffles documents uniformly into ``shards`` shards whose row counts differ by one at most.

    Reads ``doc_id`` and ``text`` and returns, for each row, ``doc_id``, ``size`` (UTF-8 bytes plus 16),
    ``text_crc32``, ``shard`` and ``slot``. A null text counts as empty, a null doc_id as a value of its own, and
    repeated rows each take a slot. Further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    narrow = stored(narrow.withColumn("_key", F.xxhash64("doc_id", "text_crc32")), "narrow")
    return uniform_shards(narrow, "_key", shards, seed).drop("_key")
