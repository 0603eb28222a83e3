"""Repairs the structure of conversations with the cheapest edits of their turns.

A sound conversation is a system turn at most, then pairs of a user turn and an assistant turn. Turns are edited as a
weighted grammar in Chomsky normal form says. Its symbols ``(p, q)`` are spans that lead from state p to state q of
a sound conversation; a rule joins ``(p, r)`` and ``(r, q)`` to ``(p, q)``. Each span of turns has a cell for each
symbol with the least cost and, at that cost, the least string of edits. Spans are joined bottom-up, shorter ones
first. As every symbol can be cut at every turn, one cut of a span finds what all cuts would, so that the work grows
with the length of a conversation and not with its cube.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import stored

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn, by the state before it and the initial of the turn's role.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: What an edit costs. A turn that stays without a full stop costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: One letter for each turn: the row is its fault, the column the initial of its role, with x for any other.
LETTERS = {"sound": "suax", "truncated": "SUAX", "deleted": "0123"}
FAULTS = ("blank", "duplicate", "truncated")
BLOCK_BITS = 10

Cells = dict[tuple[int, int], tuple[int, str]]
PLAN = "illegal bigint, cost bigint, audit string, repaired array<struct<place: bigint, role: string>>"


def _joined(left: Cells, right: Cells) -> Cells:
    """The cells of two adjacent spans together."""
    found: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (middle, q), (more, rest) in right.items():
            if middle == r:
                cell = (cost + more, audit + rest)
                if (p, q) not in found or cell < found[p, q]:
                    found[p, q] = cell
    return found


def _inserted() -> Cells:
    """The cells of a span without turns: what can be inserted there. No sound conversation needs over two in a row."""
    one = {(p, p): (0, "") for p in range(4)} | {(p, q): (INSERT, "I") for (p, role), q in NEXT.items() if role != "s"}
    return _joined(one, one)


@lru_cache
def _turn(letter: str) -> Cells:
    """The cells of one turn, with insertions before and after it."""
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if letter not in LETTERS["deleted"]:
        extra = TRUNCATED if letter in LETTERS["truncated"] else 0
        for (p, role), q in NEXT.items():
            if role == letter.lower():
                cells[p, q] = (extra, "K")
            elif role != "s":
                cells[p, q] = (REROLE + extra, "R")
    return _joined(_joined(_inserted(), cells), _inserted())


def cheapest_repair(letters: str) -> tuple[int, str]:
    """The cost and the edits, one letter each, that repair turns given as letters: keep, rerole, delete or insert."""
    spans = [_turn(letter) for letter in letters] or [_inserted()]
    while len(spans) > 1:
        spans = [_joined(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(cell for (p, q), cell in spans[0].items() if p == START and q in (START, ASSISTANT))


def _repaired(places: list[int], audit: str) -> list[dict]:
    """The turns of a repaired conversation: where each comes from (None: inserted), and its role unless it is kept."""
    roles = "au" if (len(audit) - audit.count("D")) % 2 else "ua"
    turns, at = [], 0
    for edit in audit:
        if edit != "D":
            role = {"u": "user", "a": "assistant"}[roles[len(turns) % 2]]
            turns.append({"place": None if edit == "I" else places[at], "role": None if edit == "K" else role})
        at += edit != "I"
    return turns


def _plans(blocks: pd.Series) -> pd.DataFrame:
    """Repairs conversations given as sorted blocks of their turns' places and letters."""
    plans = []
    for parts in blocks:
        letters = "".join(part["letters"] for part in parts)
        initials = letters.lower().translate(str.maketrans("0123", "suax"))
        cost, audit = cheapest_repair(letters)
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        plans.append((illegal, cost, audit, _repaired([place for part in parts for place in part["places"]], audit)))
    return pd.DataFrame(plans, columns=["illegal", "cost", "audit", "repaired"])


def _text_key(text: str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def repair_plans(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How to repair each conversation, and the places that its plan names.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns count in the order of
    ``turn``, nulls first; those that share a number are ordered by role and then by a hash of their text, so that
    repeated rows are adjacent. A turn is blank (null, or only white space), else a duplicate (role and text stood
    earlier in the conversation), else truncated (its last character isn't one of ``.!?``), or sound. Blank ones and
    duplicates are deleted. An unknown or null role can't be kept.

    The first table has a row for each conversation: ``conv_id``, ``gaps`` (numbers missing between the first and the
    last turn), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (adjacent roles that may not follow each other),
    ``cost``, ``audit`` (the edits: K, R, D or I) and ``repaired`` (places and new roles). The second has ``place``
    with ``conv_id``, ``turn``, ``role`` and ``text_key``. Empty tables give empty tables.

    Texts aren't shuffled. The turns of a conversation spread over tasks until each is a letter; only the letters and
    places of one conversation come together, like the audit itself.
    """
    text = F.coalesce("text", F.lit(""))
    order = ["conv_id", "turn", "role", "text_key"]
    narrow = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), "role", _text_key("text").alias("text_key"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"))
    placed = narrow.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = placed.groupBy("conv_id", "role", "text_key").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("open"), "truncated")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNull(), initial)
    judged = placed.join(firsts, "place", "left").withColumn("fault", fault)
    judged = judged.withColumn("letter", F.coalesce(letter, F.translate(initial, LETTERS["sound"], LETTERS["deleted"])))
    # A block holds turns next to each other, so that no task collects those of a whole conversation one by one.
    turn = F.array_sort(F.collect_list(F.struct("place", "letter")))
    blocks = judged.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        turn.alias("turns"), *(F.count_if(F.col("fault") == name).alias(name) for name in FAULTS))
    blocks = blocks.select("conv_id", *FAULTS, F.struct(
        "block", F.col("turns.place").alias("places"), F.array_join("turns.letter", "").alias("letters")).alias("block"))
    plans = blocks.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("block")).alias("blocks"), *(F.sum(name).alias(name) for name in FAULTS))
    plans = plans.withColumn("plan", F.pandas_udf(_plans, PLAN)("blocks")).select("conv_id", *FAULTS, "plan.*")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    numbers = placed.groupBy("conv_id").agg(gaps.alias("gaps"))
    plans = stored(plans.join(numbers.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id"), "plans")
    return plans, placed.select("place", "conv_id", "turn", "role", "text_key")


def repaired_turns(turns: DataFrame, plans: DataFrame, places: DataFrame) -> DataFrame:
    """The turns of all conversations after their repair: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    Takes the turns and what ``repair_plans`` returned for them. Inserted turns have an empty text. A conversation of
    which nothing is left has no row.
    """
    steps = plans.select("conv_id", F.posexplode("repaired").alias("position", "step")).select("conv_id", "position", "step.*")
    inserted = steps.where("place is null").select("conv_id", "position", "role", F.lit("").alias("text"))
    kept = steps.where("place is not null").select("position", "place", F.col("role").alias("new_role")).join(places, "place")
    texts = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", _text_key("text").alias("text_key"), "text")
    key = ["conv_id", "turn", "role", "text_key"]
    same = F.lit(True)
    for name in key:
        same &= texts[name].eqNullSafe(kept[name])
    found = texts.join(kept, same).select(
        kept["conv_id"], kept["turn"], kept["text_key"], "position", F.coalesce("new_role", kept["role"]).alias("role"), "text")
    # Repeated rows are equal in all that is returned; one of them stays.
    found = found.dropDuplicates(["conv_id", "position"])
    return found.select("conv_id", "position", "role", "text").unionByName(inserted)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the lines of each conversation one after the other; equal ids are adjacent."""
    ids, digests, current = [], [], None
    for batch in batches:
        for conv_id, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is not None and ids[-1] == conv_id:
                current.update(b"\n")
            else:
                if current is not None:
                    digests.append(current.hexdigest())
                ids.append(conv_id)
                current = hashlib.sha256()
            current.update(line.encode())
    if current is not None:
        digests.append(current.hexdigest())
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the turns of each conversation as lines ``role:text``: ``conv_id`` and ``sha256``.

    A hash takes its input in order, so one task reads all turns of a conversation, one batch at a time.
    """
    lines = repaired.select(F.col("conv_id").cast("bigint").alias("conv_id"), "position", F.concat("role", F.lit(":"), F.coalesce("text", F.lit(""))).alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
    return lines.mapInArrow(_digests, "conv_id bigint, sha256 string")
