"""How filters of a corpus overlap: what each removes, alone and after others, in every order of applying them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.shingles import slices, text_bytes
from pricelens.llm.storage import stored
from pricelens.llm.text_counts import text_counts

#: Letter and condition of each filter; a document that meets the condition fails it. E, copies, looks at the whole table.
CONDITIONS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * characters",
    "D": "symbols > 0",
}
COPIES = "E"
LETTERS = "".join(CONDITIONS) + COPIES
COUNTS = ("words", "distinct_words", "characters", "capitals", "symbols")
AUDITED = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text, the last column, with its counts and a key of its bytes."""
    for batch in batches:
        data, at = text_bytes(batch.column(batch.num_columns - 1))
        for first, last in slices(at):
            counts = text_counts(data, at[first : last + 1])
            keys = [hashlib.sha256(data[a:b]).digest() for a, b in zip(at[first:last], at[first + 1 : last + 1], strict=True)]
            columns = [column.slice(first, last - first) for column in batch.columns[:-1]]
            columns += [pa.array(counts[name], pa.int64()) for name in COUNTS] + [pa.array(keys, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], *COUNTS, "text_key"])


def counted_texts(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part``, the counts of ``COUNTS`` and ``text_key`` (SHA-256) of each document."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    schema = "doc_id bigint, part string, " + ", ".join(f"{name} bigint" for name in COUNTS) + ", text_key binary"
    return rows.mapInArrow(_counted, schema)


def _bit(letter: str) -> int:
    return 1 << LETTERS.index(letter)


def failed_sets(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents by part and by the set of filters that they fail, as bits: ``part``, ``failed``, ``n``, ``good``, ``toxic``.

    Equal texts agree on all filters but E. Within a group of them the row with the smallest id passes E. So the
    groups are only asked for that row, and what fails E is the difference from all rows: no copies are joined.
    """
    failed = F.lit(0)
    for letter, condition in CONDITIONS.items():
        failed = failed + F.when(F.expr(condition), _bit(letter)).otherwise(0)
    marked = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("labelled")).agg(
        *(F.coalesce(F.max((F.col(name) == 1).cast("int")), F.lit(0)).alias(new) for name, new in (("quality", "good"), ("toxic", "toxic"))))
    rows = counted_texts(docs, part).select("doc_id", "part", failed.alias("failed"), "text_key")
    rows = rows.join(marked, F.col("doc_id") == F.col("labelled"), "left")
    rows = stored(rows.select("doc_id", "part", "failed", "text_key", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("good", "toxic"))), "failed")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "failed", "good", "toxic"))
    firsts = rows.groupBy("text_key").agg(first.alias("first")).select("first.*")
    counts = lambda table: table.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    every, first = counts(rows), counts(firsts)
    minus = first.select("part", "failed", *(-F.col(name) for name in ("n", "good", "toxic")))
    copies = every.union(minus).withColumn("failed", F.col("failed") + _bit(COPIES))
    names = ("n", "good", "toxic")
    return first.union(copies).groupBy("part", "failed").agg(*(F.sum(name).alias(name) for name in names))


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes in every order of applying them, for each value of the column ``part``.

    ``docs`` has ``doc_id``, ``text`` and ``part``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. The filters
    drop documents under 200 words (A), with less than half of their words distinct (B), with over 2 percent capitals (C),
    with any of ``#$%&*|`` (D), and copies of the text of a smaller id anywhere in the table (E). Returns a row for each
    part, ``filter_order`` and ``step`` with numbers of documents:

    - ``removed`` here, ``kept`` after it, and ``good_lost`` and ``toxic_lost``: removed ones that are labelled so
    - ``redundant``: fail this filter, but an earlier one has removed them
    - ``unique_fails``: fail this filter only
    - ``shapley``: what the filter removes, summed over all orders

    A null text counts as empty, and a null part as the empty one. Of equal texts, rows without an id come last;
    rows that share their id as well count as copies but for one. Labels that repeat an id add up. An empty table gives no rows.

    Documents are counted by part and set of failed filters, 32 at most, before orders come in.
    """
    sets = failed_sets(docs, labels, part).groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(LETTERS)))
    steps = sets.select("part", "sets", F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))).alias("step"))
    place = lambda letter: F.instr("filter_order", letter)
    bits = lambda chosen: sum((F.when(chosen(letter), _bit(letter)).otherwise(0) for letter in LETTERS), F.lit(0))
    steps = steps.withColumns({"own": bits(lambda x: place(x) == F.col("step")), "before": bits(lambda x: place(x) < F.col("step"))})
    fails = lambda s, name: s["failed"].bitwiseAND(F.col(name)) != 0
    orders_count = len(list(permutations(LETTERS)))

    def total(chosen, value=lambda s: s["n"]) -> Column:
        return F.aggregate(F.filter("sets", chosen), F.lit(0).cast("bigint"), lambda found, s: found + value(s))

    removed = lambda s: fails(s, "own") & ~fails(s, "before")
    found = (
        total(lambda s: ~fails(s, "own") & ~fails(s, "before")), total(removed), total(lambda s: fails(s, "own") & fails(s, "before")),
        total(lambda s: s["failed"] == F.col("own")), total(removed, lambda s: s["good"]), total(removed, lambda s: s["toxic"]),
        # A document with k failed filters falls to each of them in 1 of k orders.
        total(lambda s: fails(s, "own"), lambda s: s["n"] * (F.lit(orders_count) / F.bit_count(s["failed"])).cast("bigint")))
    return steps.select("part", "filter_order", "step", *(column.alias(name) for name, column in zip(AUDITED, found, strict=True)))
