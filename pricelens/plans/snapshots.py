"""Parquet tables that change in one step: readers see all of a write or nothing of it.

Each write puts its files into a folder of its own. A snapshot, one small JSON file, then names the folders that
hold each partition. It appears under its final name by a rename, and readers follow the one with the highest number.
A writer that stops earlier leaves files that no snapshot names, so the table is as it was, and the write can be
repeated. Of two writers that start from one snapshot only one can publish the next; the other fails.

A partition holds the rows of some values, such as a month, and of one bucket of keys, so that a write of few keys
replaces few files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Half the size of Spark's default for ids in hexadecimal digits, which make up most of a fact.
COMPRESSION = "zstd"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class SnapshotTable:
    """A table under ``path``, partitioned by the date columns ``by`` and by ``buckets`` of the column ``key``.

    The number of buckets is that of the first write; a table that exists keeps its own.
    """

    path: str
    key: str
    by: tuple[str, ...] = ()
    buckets: int = 1

    # Snapshots

    def _hadoop(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        found = jvm.org.apache.hadoop.fs.Path(path)
        return jvm, found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _latest(self, spark: SparkSession) -> int:
        _, pattern, files = self._hadoop(spark, f"{self.path}/snapshots/*.json")
        return max((int(f.getPath().getName().removesuffix(".json")) for f in files.globStatus(pattern) or []), default=0)

    def snapshot(self, spark: SparkSession, number: int | None = None) -> dict | None:
        """The latest snapshot, or one by number: its ``number``, ``buckets``, and the folders of each partition.

        None before the first write.
        """
        number = self._latest(spark) if number is None else number
        if not number:
            return None
        jvm, path, files = self._hadoop(spark, f"{self.path}/snapshots/{number}.json")
        stream = files.open(path)
        try:
            return {"number": number, **json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))}
        finally:
            stream.close()

    def _publish(self, spark: SparkSession, number: int, content: dict) -> None:
        jvm, draft, files = self._hadoop(spark, f"{self.path}/snapshots/draft-{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        final = jvm.org.apache.hadoop.fs.Path(f"{self.path}/snapshots/{number}.json")
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"{self.path} was changed by another writer; repeat the write")

    def changed(self, spark: SparkSession, since: int, until: int) -> list[str]:
        """The partitions that differ between two snapshots, new and dropped ones included. Number 0 is the empty table."""
        before, after = ((self.snapshot(spark, number) or {"partitions": {}})["partitions"] for number in (since, until))
        return sorted(name for name in before.keys() | after.keys() if before.get(name) != after.get(name))

    # Partitions

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.hash(self.key), F.lit(buckets))

    def partition(self, spark: SparkSession) -> Column:
        """The name of a row's partition."""
        found = self.snapshot(spark)
        parts = [F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION))) for name in self.by]
        bucket = self._bucket(found["buckets"] if found else self.buckets).cast("string")
        return F.concat_ws("/", *parts, F.concat(F.lit("bucket="), bucket))

    def touched(self, spark: SparkSession, rows: DataFrame) -> list[str]:
        """The partitions that rows belong to; their number is bounded by months and buckets, not by rows."""
        return [row[0] for row in rows.select(self.partition(spark)).distinct().collect()]

    # Reading and writing

    def read(self, spark: SparkSession, schema: T.StructType, partitions: list[str] | None = None, number: int | None = None) -> DataFrame:
        """The table, or some partitions of it, as of the latest snapshot or one by number. Columns that files lack are null."""
        found = (self.snapshot(spark, number) or {"partitions": {}})["partitions"]
        chosen = found if partitions is None else [name for name in partitions if name in found]
        paths = [f"{self.path}/data/{folder}/{name}" for name in chosen for folder in found[name]]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*paths).select(*schema.fieldNames())

    def write_files(self, rows: DataFrame, folder: str, buckets: int) -> None:
        """Writes rows into a folder of their own. Tasks take whole partitions; Spark splits those that are too large."""
        rows = rows.withColumn("bucket", self._bucket(buckets))
        columns = [*self.by, "bucket"]
        rows.hint("rebalance", *map(F.col, columns)).write.partitionBy(*columns).option("compression", COMPRESSION).parquet(f"{self.path}/data/{folder}")

    def write(self, spark: SparkSession, rows: DataFrame, replaced: list[str] | None = None, source: dict | None = None) -> None:
        """Adds rows in place of the partitions ``replaced`` (None: of the whole table). ``rows`` may read the table.

        The snapshot keeps ``source``, which says what a derived table was made from.
        """
        found = self.snapshot(spark) or {"number": 0, "buckets": self.buckets, "partitions": {}}
        buckets = self.buckets if replaced is None else found["buckets"]
        folder = f"write=w{uuid.uuid4().hex[:16]}"
        self.write_files(rows, folder, buckets)
        kept = {} if replaced is None else {name: held for name, held in found["partitions"].items() if name not in set(replaced)}
        root = f"{self.path}/data/{folder}"
        _, pattern, files = self._hadoop(spark, "/".join([root, *["*=*"] * (len(self.by) + 1)]))
        for status in files.globStatus(pattern) or []:
            name = "/".join(status.getPath().toString().split("/")[-len(self.by) - 1 :])
            kept[name] = [*kept.get(name, []), folder]
        self._publish(spark, found["number"] + 1, {"buckets": buckets, "partitions": kept, "source": source})

    def upsert(self, spark: SparkSession, rows: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> None:
        """Adds rows for new and known keys; ``resolve`` makes one row of all that share a key.

        Only partitions that the rows belong to are read and written. If ``resolve`` doesn't mind repeated rows, the
        upsert can be repeated as well.
        """
        if self.snapshot(spark) is None:
            self.write(spark, resolve(rows))
        elif touched := self.touched(spark, rows):
            self.write(spark, resolve(self.read(spark, rows.schema, touched).unionByName(rows)), replaced=touched)
