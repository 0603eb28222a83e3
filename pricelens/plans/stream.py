"""Streaming jobs over the price topic, run to completion over what the topic holds.

The topic here is the stored `price_feed` table read as a file stream; in production the same
consumer reads Kafka (`pricelens.streaming.consumer.read_kafka`) and runs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.config import POSITION_PARTITION_FACTOR
from pricelens.functions.keys import fact_id
from pricelens.operators import messages as Msg
from pricelens.plans import feed
from pricelens.plans.store import RawStore
from pricelens.plans.warehouse import Warehouse
from pricelens.session import new_run_dir, prepare
from pricelens.sources import tables as T
from pricelens.streaming.consumer import PriceConsumer, read_topic_file, read_topic_folder
from pricelens.streaming.live_tables import LiveTable, NewLows, StalledBatches


def consume(spark: SparkSession, topic_factory, root: str, with_star: bool = False) -> PriceConsumer:
    """Runs the landing and alert queries over everything in the topic, under one run folder."""
    prepare(spark)
    store = RawStore(f"{root}/store")
    consumer = PriceConsumer(store, Warehouse(f"{root}/star", buckets=8) if with_star else None)
    consumer.run_available(topic_factory, f"{root}/checkpoints")
    return consumer


def _consume_feed(spark: SparkSession, tables_dir: str, label: str, with_star: bool = False) -> PriceConsumer:
    path = T.table_path(tables_dir, "price_feed")
    return consume(spark, lambda: read_topic_file(spark, path), new_run_dir(spark, label), with_star)


def stream_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer over the whole topic; returns the landed raw rows."""
    return _consume_feed(spark, tables_dir, "consume").store.raw(spark)


def alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer over the whole topic; returns the alert outbox."""
    return _consume_feed(spark, tables_dir, "outbox").store.alerts(spark)


def position_of(raw: DataFrame) -> DataFrame:
    """(partition, offset) of raw rows, recovered from the position-derived id."""
    pid = F.col("id") - 1
    return raw.select(
        F.floor(pid / F.lit(POSITION_PARTITION_FACTOR)).cast("int").alias("partition"),
        (pid % F.lit(POSITION_PARTITION_FACTOR)).cast("long").alias("offset"),
        "batch_id",
    )


def stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows each sink received: every accepted DATA message to raw, cheap ones also to alerts."""
    store = _consume_feed(spark, tables_dir, "fanout").store
    raw = position_of(store.raw(spark)).select(F.lit("raw").alias("sink"), "partition", "offset")
    alerts = store.alerts(spark).select(F.lit("alerts").alias("sink"), "partition", "offset")
    return raw.unionByName(alerts)


def barrier_report(store: RawStore, spark: SparkSession) -> DataFrame:
    """Per closed batch: its last EOF offset and the landed DATA before and after it, from the stored tables."""
    markers = store.markers(spark).groupBy("batch_id").agg(
        F.max_by("partition", "offset").alias("_eof_partition"), F.max("offset").alias("closed_at_offset"))
    data = position_of(store.raw(spark))
    joined = markers.join(data, "batch_id", "left")
    same = F.col("partition") == F.col("_eof_partition")
    return joined.groupBy("batch_id", "closed_at_offset").agg(
        F.count_if(same & (F.col("offset") < F.col("closed_at_offset"))).alias("data_before_close"),
        F.count_if(same & (F.col("offset") > F.col("closed_at_offset"))).alias("data_after_close"),
    ).select("batch_id", "closed_at_offset", "data_before_close", "data_after_close")


def stream_batch_barrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer over the whole topic; per closed batch, DATA landed before and after its EOF."""
    store = _consume_feed(spark, tables_dir, "barrier").store
    return barrier_report(store, spark)


def stream_to_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer with the star attached, from an empty star; returns the fact it maintained."""
    consumer = _consume_feed(spark, tables_dir, "stream-star", with_star=True)
    return consumer.warehouse.fact(spark)


def _followed_feed(spark: SparkSession, tables_dir: str, table: LiveTable) -> DataFrame:
    topic = read_topic_file(spark, T.table_path(tables_dir, "price_feed"))
    table.start(topic, f"{table.root}/checkpoint").awaitTermination()
    return table.rows(spark)


def stream_new_lows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follows the topic; returns each message that took a product below its lowest price so far in the month."""
    return _followed_feed(prepare(spark), tables_dir, NewLows(new_run_dir(spark, "new-lows")))


def stream_stalled_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follows the topic; returns the batches that weren't closed in time, with the data that had arrived by then."""
    return _followed_feed(prepare(spark), tables_dir, StalledBatches(new_run_dir(spark, "stalled-batches")))


def reconcile_stored(topic: DataFrame, raw: DataFrame, control: DataFrame, fact: DataFrame) -> DataFrame:
    """Batches whose messages in the topic, stored raw rows and stored fact rows differ in number, or that are open.

    Fact rows are traced to their batch through the topic, so a raw row that was lost or doubled doesn't hide.
    """
    decoded = Msg.decode(topic)
    sent = Msg.raw_rows(decoded).select(fact_id(F.col("id"), F.col("scraped_at")).alias("fact_id"), "batch_id")
    return feed.batch_reconcile_from(decoded, raw, control, fact.select("fact_id").join(sent, "fact_id").select("batch_id"))


def dq_batch_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumes the whole topic, then reconciles each batch with the stored raw table, control table and fact."""
    consumer = _consume_feed(spark, tables_dir, "reconcile", with_star=True)
    store = consumer.store
    return reconcile_stored(T.price_feed(spark, tables_dir), store.raw(spark), store.control(spark), consumer.warehouse.fact(spark))


def price_ingestion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run end to end; returns the refreshed deals report.

    Landed search responses are published to a topic folder (DATA before EOF), the consumer lands
    them into a raw store and closes their batches, and the star is rebuilt from the existing raw
    store and control table plus what this run landed. Topic offsets continue after the highest
    existing raw id, so new landing ids never collide with stored ones.
    """
    prepare(spark)
    root = new_run_dir(spark, "ingestion")
    raw_before = T.price_events(spark, tables_dir)
    base = raw_before.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    topic_dir = f"{root}/topic"
    feed.publish(spark, tables_dir, topic_dir, base_offset=int(base))
    consumer = consume(spark, lambda: read_topic_folder(spark, f"{topic_dir}/*"), root)
    raw = raw_before.unionByName(consumer.store.raw(spark))
    control = T.closed_batches(spark, tables_dir).unionByName(consumer.store.control(spark))
    wh = Warehouse(f"{root}/star")
    wh.full_refresh(spark, raw, Msg.batch_control(control))
    return wh.deals_view(spark)
