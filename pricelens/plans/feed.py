"""Jobs over the producer's landed responses and the price topic, in batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import messages as Msg
from pricelens.operators import offers as O
from pricelens.plans.store import RawStore
from pricelens.session import new_run_dir, prepare
from pricelens.sources import tables as T


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.search_responses(prepare(spark), tables_dir)


def _decoded_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Msg.decode(T.price_feed(prepare(spark), tables_dir))


def offers_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result item of every usable response as a normalised offer."""
    return O.offers_normalize(_responses(spark, tables_dir))


def offers_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five results of each keyword search."""
    return O.offers_per_keyword(_responses(spark, tables_dir))


def _limited_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.offers_per_keyword(_responses(spark, tables_dir))


def offers_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limited offers of all keywords and marketplaces as one bag."""
    return O.offers_union(_limited_offers(spark, tables_dir))


def platform_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and lowest unit price per marketplace."""
    return O.platform_comparison(O.offers_union(_limited_offers(spark, tables_dir)))


def data_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATA message text per published offer."""
    offers = O.offers_union(_limited_offers(spark, tables_dir), keep=("fetched_at",))
    return Msg.data_messages(offers)


def eof_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One EOF message per batch of landed responses."""
    return Msg.eof_messages(O.unique_responses(_responses(spark, tables_dir)))


def publish(spark: SparkSession, tables_dir: str, topic_dir: str, num_partitions: int = 1,
            base_offset: int = 0) -> DataFrame:
    """Writes the producer's batch to a topic folder: all DATA first, then the EOF markers.

    Records carry (partition, offset, value, timestamp) like a Kafka topic; returns the written
    topic as a DataFrame.
    """
    responses = O.unique_responses(_responses(spark, tables_dir))
    offers = O.offers_per_keyword(responses).select(*O.NORMALIZED_COLUMNS)
    rows = Msg.assign_positions(Msg.publish_rows(offers, responses), num_partitions, base_offset)
    Msg.to_transport(rows.where(F.col("_kind") == 0)).write.mode("append").parquet(f"{topic_dir}/data")
    Msg.to_transport(rows.where(F.col("_kind") == 1)).write.mode("append").parquet(f"{topic_dir}/eof")
    return spark.read.schema(T.PRICE_FEED).parquet(f"{topic_dir}/data", f"{topic_dir}/eof")


def scrape_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the producer's batch to a topic folder and returns the messages read back, flat."""
    topic = publish(spark, tables_dir, new_run_dir(spark, "topic"))
    schema = ("type string, batch_id string, product_id string, product_name string, brand string, unit string, "
              "pack_quantity int, sale_price int, product_link string, scraped_at string, timestamp string")
    return topic.select(F.from_json("value", schema).alias("m")).select("m.*").select(*Msg.MESSAGE_COLUMNS)


def message_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind and reason for every topic record."""
    return Msg.message_route(_decoded_feed(spark, tables_dir))


def raw_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands accepted DATA records into a raw store, skipping positions already landed."""
    store = RawStore(new_run_dir(spark, "raw-store"))
    decoded = _decoded_feed(spark, tables_dir)
    fresh = store.unlanded(spark, decoded).persist()
    landed_at = F.lit(Msg.now_ntz()).cast("timestamp_ntz")
    try:
        tag = RawStore.range_tag(fresh)
        RawStore.write_epoch(Msg.raw_rows(fresh, landed_at), store.raw_path, tag)
        RawStore.write_epoch(Msg.quarantine_rows(fresh), store.quarantine_path, tag)
    finally:
        fresh.unpersist()
    return store.raw(spark)


def batch_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control rows for every batch closed by an EOF in the feed."""
    store = RawStore(new_run_dir(spark, "control"))
    markers = Msg.eof_rows(_decoded_feed(spark, tables_dir), F.lit(Msg.now_ntz()))
    markers.write.mode("append").parquet(store.markers_path)
    return store.control(spark)


def deal_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-price alerts for the whole feed, appended to an outbox table."""
    store = RawStore(new_run_dir(spark, "alerts"))
    Msg.deal_alerts(_decoded_feed(spark, tables_dir)).write.mode("append").parquet(store.alerts_path)
    return store.alerts(spark)


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic records with value and reason, written to the quarantine table."""
    store = RawStore(new_run_dir(spark, "quarantine"))
    Msg.quarantine_rows(_decoded_feed(spark, tables_dir)).write.mode("append").parquet(store.quarantine_path)
    return store.quarantine(spark)


def batch_barrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATA landed before and after each batch's closing EOF, by topic position."""
    return Msg.batch_barrier(_decoded_feed(spark, tables_dir))


def batch_reconcile_from(decoded: DataFrame, raw: DataFrame, control: DataFrame, fact_batches: DataFrame) -> DataFrame:
    """Per batch: accepted messages, raw rows, control status and fact rows; batches that disagree or are open.

    The three counts are tagged and unioned, then grouped once, instead of outer-joining three tables.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    msgs = decoded.where(F.col("kind") == "DATA").select("batch_id", one.alias("m"), zero.alias("r"), zero.alias("f"))
    eofs = decoded.where(F.col("kind") == "EOF").select("batch_id", zero.alias("m"), zero.alias("r"), zero.alias("f"))
    raws = raw.select("batch_id", zero.alias("m"), one.alias("r"), zero.alias("f"))
    facts = fact_batches.select("batch_id", zero.alias("m"), zero.alias("r"), one.alias("f"))
    counts = msgs.unionByName(eofs).unionByName(raws).unionByName(facts).groupBy("batch_id").agg(
        F.sum("m").alias("messages"), F.sum("r").alias("raw_rows"), F.sum("f").alias("fact_rows"))
    status = control.select("batch_id", "status")
    joined = counts.join(status, "batch_id", "left")
    bad = (F.col("messages") != F.col("raw_rows")) | (F.col("raw_rows") != F.col("fact_rows")) | ~F.coalesce(
        F.col("status") == "DONE", F.lit(False))
    return joined.where(bad).select("batch_id", "messages", "raw_rows", "fact_rows", "status")
