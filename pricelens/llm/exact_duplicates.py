"""Exact duplicates by deterministic block naming, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text) -> F.Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``name``: an integer for each distinct value of the keys, by their place in a sorted table.

    The table is sorted by a hash first, so that Spark samples numbers, not whole blocks, to balance the sort.
    """
    order = [F.xxhash64(*keys), *keys]
    names = rows.select(*keys).distinct().repartitionByRange(order[0]).sortWithinPartitions(*order)
    names = names.withColumn("name", F.monotonically_increasing_id())
    return rows.join(stored(names, "names"), keys)


def exact_duplicates(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """Finds documents whose normalised texts are identical, character by character.

    Each text is cut into blocks of ``block_chars`` characters. Sorting the distinct blocks gives each an integer
    name. Adjacent names are then paired, and the distinct pairs sorted and named in turn, until one name is left
    for each document. Two documents get the same name after the same number of steps exactly when their texts
    are equal, so no hash decides. A document whose checksum no other document has needs no name.

    Reads ``doc_id`` and ``text`` and returns, for each input row, ``doc_id``, ``keep_id`` (smallest doc_id of the
    group), ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty, and empty texts are equal.
    A null doc_id never names a group unless all of its ids are null; then the group's rows all stay. Rows that
    repeat both id and text stay or go together. Further columns are ignored; no rows give no rows.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("checksum", F.xxhash64("text"))
    repeated = texts.groupBy("checksum").count().where("count > 1").select("checksum")
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    cut = texts.join(repeated, "checksum", "left_semi").withColumn("row", F.monotonically_increasing_id())
    cut = cut.select("row", "doc_id", "checksum", blocks.alias("blocks"))
    cut = cut.select("row", "doc_id", "checksum", F.size("blocks").alias("parts"), F.posexplode("blocks").alias("place", "block"))
    cut = stored(cut, "blocks")
    longest = cut.agg(F.max("parts")).first()[0] or 0

    names = _named(cut.select("row", "parts", "place", "block"), ["block"]).drop("block")
    step, whole = 0, []
    while True:
        whole.append(names.where("parts = 1").select("row", F.lit(step).alias("step"), "name"))
        if longest <= 1:
            break
        pairs = names.where("parts > 1").groupBy(
            "row", F.expr("parts - parts div 2").cast("int").alias("parts"), F.expr("place div 2").alias("place"),
        ).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
        )
        names = stored(_named(pairs, ["first", "second"]).drop("first", "second"), "pairs")
        step, longest = step + 1, longest - longest // 2
    identity = whole[0]
    for more in whole[1:]:
        identity = identity.union(more)

    rows = identity.join(cut.where("place = 0").select("row", "doc_id", "checksum"), "row")
    groups = rows.groupBy("step", "name").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    copies = rows.join(groups, ["step", "name"]).select(
        F.col("doc_id").alias("copy_id"), F.col("checksum").alias("copy_checksum"), "keep_id", "group_size",
    ).dropDuplicates(["copy_id", "copy_checksum"])
    every = texts.select("doc_id", "checksum", F.sha2("text", 256).alias("text_sha256"))
    same = F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.col("checksum") == F.col("copy_checksum"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return every.join(copies, same, "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )
