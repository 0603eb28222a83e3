"""Tables that follow the price topic: real price drops, and batches that stay open too long.

Each micro-batch reads and replaces only the partitions of its own products or batches. What is stored doesn't depend on
the split into micro-batches or on the order of arrival, and taking in messages again changes nothing. A stopped stream
can therefore start again from its saved position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelens.config import BATCH_WAIT_SECONDS
from pricelens.functions.keys import position_id
from pricelens.operators import live as L
from pricelens.operators import messages as Msg
from pricelens.plans.snapshots import SnapshotTable

LOWS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("batch_id", T.StringType()), T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()), T.StructField("sale_price", T.IntegerType()),
    T.StructField("scraped_at", T.TimestampNTZType()), T.StructField("month", T.DateType()), T.StructField("previous_low", T.IntegerType()),
])
TIMES = T.StructType([
    T.StructField("batch_id", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", T.LongType()),
])
CLOCK = T.StructType([T.StructField("latest", T.TimestampType())])


class LiveTable:
    """A table kept by a stream over the topic."""

    def update(self, batch: DataFrame, epoch_id: int) -> None:
        raise NotImplementedError

    def start(self, topic: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Follows the topic from the saved position, or from its start; with ``available_now`` up to what it holds."""
        writer = topic.writeStream.foreachBatch(self.update).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()


@dataclass
class NewLows(LiveTable):
    """Messages that took a product below its lowest price so far in the month."""

    root: str
    buckets: int = 8

    @property
    def table(self) -> SnapshotTable:
        return SnapshotTable(f"{self.root}/new_lows", key="product_id", by=("month",), buckets=self.buckets)

    def update(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = L.price_drops(L.priced_messages(Msg.decode(batch))).persist()
        try:
            touched = self.table.touched(spark, fresh)
            if touched:
                stored = self.table.read(spark, LOWS, touched)
                self.table.write(spark, L.price_drops(stored.unionByName(fresh)), replaced=touched)
        finally:
            fresh.unpersist()

    def rows(self, spark: SparkSession) -> DataFrame:
        """The drops so far. A product's first price of a month is kept to compare with, but isn't one."""
        return self.table.read(spark, LOWS).where("previous_low is not null").select(
            "id", "batch_id", "product_id", "product_name", "sale_price", "previous_low", "scraped_at")


@dataclass
class StalledBatches(LiveTable):
    """Batches that weren't closed within ``wait_seconds`` of their first message."""

    root: str
    wait_seconds: int = BATCH_WAIT_SECONDS
    buckets: int = 8

    @property
    def times(self) -> SnapshotTable:
        return SnapshotTable(f"{self.root}/message_times", key="batch_id", buckets=self.buckets)

    @property
    def clock(self) -> SnapshotTable:
        return SnapshotTable(f"{self.root}/clock", key="latest")

    def update(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        decoded = Msg.decode(batch).select("kind", "batch_id", "timestamp", position_id(F.col("partition"), F.col("offset")).alias("id"))
        decoded = decoded.persist()
        try:
            fresh = decoded.where("kind in ('DATA', 'EOF') and batch_id is not null").select(*L.MESSAGE_TIMES)
            touched = self.times.touched(spark, fresh)
            if touched:
                stored = self.times.read(spark, TIMES, touched)
                self.times.write(spark, L.message_times(stored.unionByName(fresh), self.wait_seconds), replaced=touched)
            latest = self.clock.read(spark, CLOCK).union(decoded.select("timestamp")).agg(F.max("latest").alias("latest"))
            self.clock.write(spark, latest)
        finally:
            decoded.unpersist()

    def rows(self, spark: SparkSession) -> DataFrame:
        """The batches that are stalled by now; what the stream has taken in so far decides what time it is."""
        latest = self.clock.read(spark, CLOCK).agg(F.max(F.unix_micros("latest"))).first()[0]
        return L.stalled_batches(self.times.read(spark, TIMES), F.timestamp_micros(F.lit(latest).cast("bigint")), self.wait_seconds)
