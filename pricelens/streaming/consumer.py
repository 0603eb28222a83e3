"""The price-topic consumer as Structured Streaming queries.

Two queries read the same topic with separate checkpoints, so an alert failure never stops
landing, nor the reverse, and each can be restarted alone:

* landing: per micro-batch, writes accepted DATA rows to the raw store, rejected records to the
  quarantine, then EOF markers to batch control. Raw rows are written before markers, so a batch
  is closed only after every DATA message before its EOF has landed. With a warehouse attached it
  then moves rows of closed batches into the star and renews the shared deals report.
* alerts: per micro-batch, appends low-price alerts to the outbox.

Every sink is written under an `epoch=<batch id>` folder with overwrite, so a micro-batch that is
replayed after a failure replaces exactly what it wrote; ids derive from topic positions, so a
replay lands the same ids. Folders of older micro-batches are merged, so their number stays small.
The stream position lives in each query's checkpoint, which belongs to the store: a new checkpoint needs a new store.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.config import ALERT_THRESHOLD
from pricelens.operators import dimensions as M
from pricelens.operators import fact as X
from pricelens.operators import messages as Msg
from pricelens.operators.staging import staging_prices
from pricelens.plans.sinks import StreamSink, live_folders, read_sink
from pricelens.plans.snapshots import SnapshotTable
from pricelens.plans.store import ALERTS, MARKERS, QUARANTINE, RawStore, _exists, read_or_empty
from pricelens.plans.warehouse import Warehouse
from pricelens.sources.tables import CLOSED_BATCHES, PRICE_EVENTS, PRICE_FEED


def read_topic_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or glob) of topic records (partition, offset, value, timestamp) as a stream."""
    reader = spark.readStream.schema(PRICE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_topic_file(spark: SparkSession, file_path: str) -> DataFrame:
    """A single Parquet file of topic records as a stream (a glob keeps its folder as base path)."""
    return read_topic_folder(spark, file_path[:-1] + "[" + file_path[-1] + "]")


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The price topic from Kafka, from the earliest offset, as topic records.

    Needs the spark-sql-kafka package on the classpath.
    """
    return (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
        .option("startingOffsets", "earliest").load()
        .select("partition", "offset", F.col("value").cast("string").alias("value"), "timestamp")
    )


@dataclass
class PriceConsumer:
    """Landing, control, alert and optional star refresh for the price topic."""

    store: RawStore
    warehouse: Warehouse | None = None
    threshold: int = ALERT_THRESHOLD
    merge_every: int = 10
    queries: list[StreamingQuery] = field(default_factory=list)

    def __post_init__(self) -> None:
        sink = lambda path, schema: StreamSink(path, schema, self.merge_every)
        self.raw_sink, self.markers_sink = sink(self.store.raw_path, PRICE_EVENTS), sink(self.store.markers_path, MARKERS)
        self.quarantine_sink, self.alerts_sink = sink(self.store.quarantine_path, QUARANTINE), sink(self.store.alerts_path, ALERTS)
        self.pending_sink = sink(f"{self.store.root}/pending", PRICE_EVENTS)
        self.admitted_sink = sink(f"{self.store.root}/admitted", PRICE_EVENTS)

    @staticmethod
    def _replayed(sink: StreamSink, rows: DataFrame, epoch_id: int, keys: list[str]) -> bool:
        """Whether a micro-batch was merged with others before, so that nothing is left to do.

        Fails if the table lacks some of its rows: then the store was filled from another checkpoint.
        """
        spark = rows.sparkSession
        if not sink.covered(spark, epoch_id):
            return False
        if not rows.join(read_sink(spark, sink.path, sink.schema).select(*keys), keys, "left_anti").isEmpty():
            raise RuntimeError(f"{sink.path} was filled from another checkpoint; use that one, or a new store")
        return True

    # Landing query

    def land_batch(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        now = F.lit(_dt.datetime.now()).cast("timestamp_ntz")
        decoded = Msg.decode(batch).persist()
        try:
            if self._replayed(self.raw_sink, Msg.raw_rows(decoded), epoch_id, ["id"]):
                return
            for sink in (self.raw_sink, self.quarantine_sink, self.markers_sink):
                sink.merge(spark, epoch_id)
            self.write_raw(decoded, epoch_id, now)
            self.write_quarantine(decoded, epoch_id)
            self.write_markers(decoded, epoch_id, now)
            if self.warehouse is not None:
                self.refresh_star(spark, epoch_id)
        finally:
            decoded.unpersist()

    def write_raw(self, decoded: DataFrame, epoch_id: int, now) -> None:
        self.raw_sink.write(Msg.raw_rows(decoded, now), epoch_id)

    def write_quarantine(self, decoded: DataFrame, epoch_id: int) -> None:
        self.quarantine_sink.write(Msg.quarantine_rows(decoded), epoch_id)

    def write_markers(self, decoded: DataFrame, epoch_id: int, now) -> None:
        self.markers_sink.write(Msg.eof_rows(decoded, now), epoch_id)

    # Star refresh

    def refresh_star(self, spark: SparkSession, epoch_id: int) -> None:
        """Moves raw rows of closed batches into the fact and dimensions, and renews the report.

        Rows of batches still open wait in a small pending table (one folder per micro-batch),
        so a micro-batch reads only its own rows and the pending ones, never the whole raw store.
        A row landing after its batch's EOF enters at once.
        """
        pending = self._pending(spark, epoch_id)
        landed = read_or_empty(spark, f"{self.store.raw_path}/epoch={epoch_id}", PRICE_EVENTS)
        waiting = pending.unionByName(landed)
        control = self._closed_batches(spark, epoch_id, waiting)
        closed = control.select("batch_id")
        self.pending_sink.write(waiting.join(closed, "batch_id", "left_anti"), epoch_id)
        self.admitted_sink.write(waiting.join(closed, "batch_id", "left_semi"), epoch_id)
        admitted = spark.read.schema(PRICE_EVENTS).parquet(f"{self.admitted_sink.path}/epoch={epoch_id}")
        candidates = X.build_fact(admitted, control, keep_month=True, flagged=False)
        self.warehouse.merge(spark, candidates, ids_within_month=True)
        self.warehouse.merge_products(spark, staging_prices(admitted))
        self._refresh_calendar(spark, admitted)
        self.warehouse.deals_view(spark, shared=True)
        # A restart begins with this micro-batch or the next, which needs nothing older than the one before.
        for sink in (self.pending_sink, self.admitted_sink):
            sink.remove(spark, [folder for epoch, _, folder in live_folders(spark, sink.path) if epoch < epoch_id - 1])

    def _pending(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        """The rows of open batches after the micro-batch before this one."""
        earlier = [(epoch, folder) for epoch, _, folder in live_folders(spark, self.pending_sink.path) if epoch < epoch_id]
        return read_or_empty(spark, max(earlier)[1], PRICE_EVENTS) if earlier else spark.createDataFrame([], PRICE_EVENTS)

    @property
    def control_table(self) -> SnapshotTable:
        return SnapshotTable(f"{self.store.root}/control", key="batch_id", buckets=self.warehouse.buckets)

    def _closed_batches(self, spark: SparkSession, epoch_id: int, waiting: DataFrame) -> DataFrame:
        """The control rows of the batches that rows wait for, after adding this micro-batch's markers.

        Reads and rewrites only the buckets concerned. A table that doesn't exist starts from all markers landed so far.
        """
        if self.control_table.snapshot(spark) is None:
            markers = self.store.markers(spark)
        else:
            markers = read_or_empty(spark, f"{self.store.markers_path}/epoch={epoch_id}", MARKERS)
        self.control_table.upsert(spark, markers.select(*CLOSED_BATCHES.fieldNames()), Msg.batch_control)
        return self.control_table.read(spark, CLOSED_BATCHES, self.control_table.touched(spark, waiting))

    def _refresh_calendar(self, spark: SparkSession, admitted: DataFrame) -> None:
        """Widens the stored calendar to the admitted rows' dates, if it lacks any of them.

        The span comes from the stored calendar (one row per day) and this micro-batch's rows, never
        from a scan of the whole fact.
        """
        path = self.warehouse.dim_date_path
        dates = admitted.select("scraped_at")
        current = self.warehouse.read_dimension(spark, path)
        if current is None:
            self.warehouse.write_dimension(spark, M.dim_date_covering(dates), path)
        else:
            days = dates.where("scraped_at is not null").select(F.to_date("scraped_at").alias("date_day"))
            if not days.join(current, "date_day", "left_anti").isEmpty():
                stored = current.select(F.col("date_day").cast("timestamp_ntz").alias("scraped_at"))
                self.warehouse.write_dimension(spark, M.dim_date_covering(stored.unionByName(dates)), path)
        if not _exists(spark, self.warehouse.dim_time_path):
            M.dim_time(spark).write.parquet(self.warehouse.dim_time_path)

    # Alert query

    def alert_batch(self, batch: DataFrame, epoch_id: int) -> None:
        alerts = Msg.deal_alerts(Msg.decode(batch), self.threshold)
        if not self._replayed(self.alerts_sink, alerts, epoch_id, ["partition", "offset"]):
            self.alerts_sink.merge(batch.sparkSession, epoch_id)
            self.alerts_sink.write(alerts, epoch_id)

    # Running

    def start(self, topic: DataFrame, checkpoint_root: str, available_now: bool = True,
              processing_time: str | None = None, landing: bool = True, alerts: bool = True) -> list[StreamingQuery]:
        """Starts the landing and alert queries over a topic stream; returns them."""
        def trig(writer):
            if processing_time:
                return writer.trigger(processingTime=processing_time)
            return writer.trigger(availableNow=True) if available_now else writer

        started = []
        if landing:
            w = topic.writeStream.foreachBatch(self.land_batch).option("checkpointLocation", f"{checkpoint_root}/landing")
            started.append(trig(w).start())
        if alerts:
            w = topic.writeStream.foreachBatch(self.alert_batch).option("checkpointLocation", f"{checkpoint_root}/alerts")
            started.append(trig(w).start())
        self.queries.extend(started)
        return started

    def run_available(self, topic_factory, checkpoint_root: str, landing: bool = True, alerts: bool = True) -> None:
        """Processes everything available in the topic and waits for both queries to finish."""
        for q in self.start(topic_factory(), checkpoint_root, landing=landing, alerts=alerts):
            q.awaitTermination()
