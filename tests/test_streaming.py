import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType, StructField, StructType

from pricelens.operators import fact as X
from pricelens.operators import messages as Msg
from pricelens.plans.sinks import StreamSink, live_folders, merged_folders, read_sink
from pricelens.plans.snapshots import SnapshotTable
from pricelens.plans.store import RawStore
from pricelens.plans.stream import barrier_report, reconcile_stored
from pricelens.plans.warehouse import Warehouse
from pricelens.session import work_root
from pricelens.sources import tables as T
from pricelens.streaming.consumer import PriceConsumer, read_topic_folder

PARTS = 4


class CrashMidBatch(PriceConsumer):
    """Fails after landing raw rows and before writing markers of the given micro-batch."""

    crash_epoch = 2

    def write_markers(self, decoded, epoch_id, now):
        if epoch_id == self.crash_epoch:
            raise RuntimeError("stopped in the middle of a micro-batch")
        super().write_markers(decoded, epoch_id, now)


class UnpublishedProducts(SnapshotTable):
    """Stops after its files are written and before a snapshot names them."""

    def _publish(self, spark, number, content):
        raise RuntimeError("stopped while writing the product dimension")


class CrashInStar(PriceConsumer):
    """Fails in the given micro-batch, after the fact has new rows and halfway through the product dimension."""

    crash_epoch = 2

    def refresh_star(self, spark, epoch_id):
        if epoch_id == self.crash_epoch:
            self.warehouse = CrashingWarehouse(self.warehouse.root, self.warehouse.buckets)
        super().refresh_star(spark, epoch_id)


class CrashingWarehouse(Warehouse):
    @property
    def product_table(self):
        return UnpublishedProducts(f"{self.root}/dim_product", key="product_key", buckets=self.buckets)


@pytest.fixture(scope="module")
def topic(spark, sf0001, tmp_path_factory):
    """The stored feed split by offset range into files written in order, as arriving topic files."""
    folder = str(tmp_path_factory.mktemp("topic"))
    feed = T.price_feed(spark, sf0001)
    n = feed.count()
    bounds = [n * i // PARTS for i in range(PARTS + 1)]
    for i in range(PARTS):
        part = feed.where((F.col("offset") >= bounds[i]) & (F.col("offset") < bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/part-{i}")
    return folder


def _run(spark, consumer, topic, root):
    stream = read_topic_folder(spark, f"{topic}/part-*", max_files_per_trigger=1)
    for q in consumer.start(stream, f"{root}/checkpoints"):
        q.awaitTermination()


def _fresh(spark):
    root = f"{work_root(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    return root, RawStore(f"{root}/store"), Warehouse(f"{root}/star")


def _raw_state(store, spark):
    return sorted(tuple(r) for r in store.raw(spark).drop("consumed_at").collect())


def test_restart_equals_uninterrupted_run_and_batch(spark, topic, sf0001):
    root_a, store_a, wh_a = _fresh(spark)
    _run(spark, PriceConsumer(store_a, wh_a), topic, root_a)

    root_b, store_b, wh_b = _fresh(spark)
    for crashing in (CrashMidBatch, CrashInStar):
        with pytest.raises(StreamingQueryException):
            _run(spark, crashing(store_b, wh_b), topic, root_b)
        for q in spark.streams.active:
            q.stop()
    _run(spark, PriceConsumer(store_b, wh_b), topic, root_b)

    decoded = Msg.decode(T.price_feed(spark, sf0001))
    batch_raw = sorted(tuple(r) for r in Msg.raw_rows(decoded).drop("consumed_at").collect())
    assert _raw_state(store_a, spark) == batch_raw
    assert _raw_state(store_b, spark) == batch_raw
    alerts = sorted(tuple(r) for r in Msg.deal_alerts(decoded).collect())
    assert sorted(tuple(r) for r in store_a.alerts(spark).collect()) == alerts
    assert sorted(tuple(r) for r in store_b.alerts(spark).collect()) == alerts
    closed = sorted(r.batch_id for r in Msg.batch_control(Msg.eof_rows(decoded)).collect())
    assert sorted(r.batch_id for r in store_b.control(spark).collect()) == closed

    expected = sorted((r.fact_id, r.is_lowest_in_month) for r in
                      X.build_fact(store_a.raw(spark), store_a.control(spark)).collect())
    for wh in (wh_a, wh_b):
        assert sorted((r.fact_id, r.is_lowest_in_month) for r in wh.fact(spark).collect()) == expected
        calendar = wh.dim_date(spark)
        lo, hi = wh.fact(spark).agg(F.min(F.to_date("scraped_at")), F.max(F.to_date("scraped_at"))).first()
        assert calendar.where(F.col("date_day").isin(lo, hi)).count() == (1 if lo == hi else 2)
        assert calendar.count() == calendar.select("date_key").distinct().count() >= 1096
    products = [sorted(map(repr, wh.dim_product(spark).collect())) for wh in (wh_a, wh_b)]
    assert products[0] == products[1] and len(products[0]) == wh_a.fact(spark).select("product_key").distinct().count()
    # The shared report was renewed by the last micro-batch of the second run.
    report = sorted(map(repr, wh_a.deals_view(spark, name=None).collect()))
    assert report and sorted(map(repr, spark.table("global_temp.rpt_daily_deals").collect())) == report

    feed, control, fact = T.price_feed(spark, sf0001), store_a.control(spark), wh_a.fact(spark)
    differing = lambda raw: {r.batch_id for r in reconcile_stored(feed, raw, control, fact).where("status = 'DONE'").collect()}
    raw = store_a.raw(spark)
    lost = raw.join(control, "batch_id", "left_semi").orderBy("id").first()
    assert differing(raw) == set()
    assert differing(raw.where(F.col("id") != lost.id)) == differing(raw.union(raw.where(F.col("id") == lost.id))) == {lost.batch_id}


def test_markers_never_precede_their_data(spark, topic):
    root, store, _ = _fresh(spark)
    _run(spark, PriceConsumer(store), topic, root)
    raw_epochs = spark.read.parquet(store.raw_path).select(
        "batch_id", F.col("epoch").alias("data_epoch"), ((F.col("id") - 1) % (1 << 48)).alias("offset"))
    markers = spark.read.parquet(store.markers_path).select(
        "batch_id", F.col("epoch").alias("marker_epoch"), F.col("offset").alias("eof_offset"))
    early = raw_epochs.join(markers, "batch_id").where(
        (F.col("offset") < F.col("eof_offset")) & (F.col("data_epoch") > F.col("marker_epoch")))
    assert early.count() == 0
    report = barrier_report(store, spark)
    assert report.count() == store.control(spark).count()


def test_each_sink_runs_and_restarts_alone(spark, topic, sf0001):
    root, store, _ = _fresh(spark)
    stream = read_topic_folder(spark, f"{topic}/part-*", max_files_per_trigger=1)
    for q in PriceConsumer(store).start(stream, f"{root}/checkpoints", alerts=False):
        q.awaitTermination()
    landed = _raw_state(store, spark)
    assert landed and store.alerts(spark).count() == 0
    for q in PriceConsumer(store).start(stream, f"{root}/checkpoints", landing=False):
        q.awaitTermination()
    decoded = Msg.decode(T.price_feed(spark, sf0001))
    assert store.alerts(spark).count() == Msg.deal_alerts(decoded).count()
    for q in PriceConsumer(store).start(stream, f"{root}/checkpoints"):
        q.awaitTermination()
    assert _raw_state(store, spark) == landed


def test_calendar_is_written_only_for_new_dates(spark):
    _, store, warehouse = _fresh(spark)
    consumer = PriceConsumer(store, warehouse)
    for day, version in (("2026-05-01", 1), ("2026-06-01", 1), (None, 1), ("2027-02-03", 2)):
        consumer._refresh_calendar(spark, spark.createDataFrame([(day,)], "day string").select(F.col("day").cast("timestamp_ntz").alias("scraped_at")))
        assert warehouse.latest_version(spark, warehouse.dim_date_path) == version
    assert warehouse.dim_date(spark).agg(F.max("date_day")).first()[0].isoformat() == "2027-02-03"


def test_folders_of_micro_batches_are_merged(spark):
    root, *_ = _fresh(spark)
    table = lambda first, last: spark.range(10 * first, 10 * last).selectExpr("id")
    path, kept = f"{root}/table", StructType([StructField("id", LongType())])
    stored = lambda: sorted(r.id for r in read_sink(spark, path, kept).collect())
    assert stored() == []
    sink = StreamSink(path, kept, every=2)
    for epoch in range(9):
        if epoch == 5:
            sink = StreamSink(path, kept, every=2)  # a restart
        sink.merge(spark, epoch)
        sink.write(table(epoch, epoch + 1), epoch)
        assert stored() == list(range(10 * epoch + 10))
        assert len(live_folders(spark, path)) <= 4
    assert sink.covered(spark, 7) and not sink.covered(spark, 8)
    assert [(first, last) for first, last, _ in live_folders(spark, path)] == [(0, 7), (8, 8)]
    sink.write(table(50, 60), 3)  # a late write to a micro-batch that was merged isn't read
    sink.merge(spark, 8)
    assert stored() == list(range(90))


def test_a_consumer_that_merges_folders_lands_the_same_rows(spark, topic, sf0001):
    root, store, warehouse = _fresh(spark)
    _run(spark, PriceConsumer(store, warehouse, merge_every=2), topic, root)
    decoded = Msg.decode(T.price_feed(spark, sf0001))
    assert merged_folders(spark, store.raw_path) and merged_folders(spark, store.alerts_path)
    assert _raw_state(store, spark) == sorted(tuple(r) for r in Msg.raw_rows(decoded).drop("consumed_at").collect())
    assert store.alerts(spark).count() == Msg.deal_alerts(decoded).count()
    assert warehouse.fact(spark).count() == X.build_fact(store.raw(spark), store.control(spark)).count()
    consumer, landed = PriceConsumer(store, merge_every=2), _raw_state(store, spark)
    consumer.land_batch(spark.read.schema(T.PRICE_FEED).parquet(f"{topic}/part-0"), 0)
    assert _raw_state(store, spark) == landed
    unknown = T.price_feed(spark, sf0001).withColumn("partition", F.lit(7))
    with pytest.raises(RuntimeError, match="another checkpoint"):
        consumer.land_batch(unknown, 0)
