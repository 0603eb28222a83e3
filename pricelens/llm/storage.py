"""Intermediate tables of multi-step jobs, and whole groups from sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared work folder and reads it back.

    This cuts the lineage with a copy that survives lost executors, and fixes values that a recomputation
    could change, such as generated ids.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(rows: DataFrame) -> DataFrame:
    """Adds ``row_key``, a bigint of its own for each row that stays the same whenever the rows are read.

    Rows straight from files are keyed by the number of their file and their place in it, without a copy. Other rows
    are stored first.
    """
    try:
        placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return stored(rows.withColumn("row_key", F.monotonically_increasing_id()), "keyed")
    files = placed.select("_file").distinct().repartition(1).withColumn("_number", F.monotonically_increasing_id())
    # One short row for each input file: the driver holds a longer list of them anyway.
    numbered = placed.join(F.broadcast(stored(files, "files")), "_file")
    return numbered.select(*rows.columns, (F.shiftleft("_number", 40) + F.col("_row")).alias("row_key"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of one or more complete groups, from batches in which rows of equal ``key`` are adjacent."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key))
        if waiting and waiting[-1].column(waiting[-1].schema.get_field_index(key))[-1] != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        changes = pc.indices_nonzero(pc.not_equal(keys[1:], keys[:-1])) if len(keys) > 1 else []
        cut = changes[-1].as_py() + 1 if len(changes) else 0
        if cut:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)
