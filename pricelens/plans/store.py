"""The raw store: landed DATA rows, batch-control markers, alert outbox and quarantine, as Parquet.

Writes are idempotent. Each write unit goes under its own `epoch=<tag>` folder with overwrite: a
streaming micro-batch uses its batch id, a batch landing a tag of the exact offset ranges it lands.
A replayed unit therefore replaces exactly what it wrote before. A batch landing also skips topic
positions at or below the highest offset already landed in that partition, which is how a consumer
group's committed offsets behave.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.messages import batch_control, position_id
from pricelens.plans.sinks import read_sink
from pricelens.sources.tables import CLOSED_BATCHES, PRICE_EVENTS

MARKERS = T.StructType([
    *CLOSED_BATCHES.fields,
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
ALERTS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sale_price", T.IntegerType()),
    T.StructField("alert_text", T.StringType()),
])
QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored Parquet table, or an empty one with the schema when nothing was written yet."""
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class RawStore:
    """Folder layout of one raw store."""

    root: str

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw"

    @property
    def markers_path(self) -> str:
        return f"{self.root}/control_markers"

    @property
    def alerts_path(self) -> str:
        return f"{self.root}/alert_outbox"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def raw(self, spark: SparkSession) -> DataFrame:
        return read_sink(spark, self.raw_path, PRICE_EVENTS)

    def markers(self, spark: SparkSession) -> DataFrame:
        return read_sink(spark, self.markers_path, MARKERS)

    def control(self, spark: SparkSession) -> DataFrame:
        """The control table: the latest marker per batch (a repeated EOF refreshes the time)."""
        return batch_control(self.markers(spark))

    def alerts(self, spark: SparkSession) -> DataFrame:
        return read_sink(spark, self.alerts_path, ALERTS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return read_sink(spark, self.quarantine_path, QUARANTINE)

    # One folder per write unit (micro-batch id or landed-range tag), replaced on replay.

    @staticmethod
    def write_epoch(df: DataFrame, path: str, epoch_id: int | str) -> None:
        df.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    # Batch writes: skip positions already landed.

    def unlanded(self, spark: SparkSession, records: DataFrame) -> DataFrame:
        """Records that belong in the raw or the quarantine table and aren't there yet, by exact position.

        What has landed is read from the two tables themselves, so a run that stopped between them can be repeated,
        and records that arrive late at lower offsets still land.
        """
        landed = self.raw(spark).select(F.col("id").alias("landed_id")).union(
            self.quarantine(spark).select(position_id(F.col("partition"), F.col("offset"))))
        records = records.where("kind != 'EOF'")
        return records.join(landed, position_id(records["partition"], records["offset"]) == F.col("landed_id"), "left_anti")

    @staticmethod
    def range_tag(records: DataFrame) -> str:
        """A tag naming the offset ranges of a set of records (one small row per topic partition)."""
        bounds = records.groupBy("partition").agg(F.min("offset"), F.max("offset")).orderBy("partition").collect()
        return "landing-" + hashlib.sha1(repr([tuple(b) for b in bounds]).encode()).hexdigest()[:16]
