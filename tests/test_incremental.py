import datetime as dt
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from pricelens.functions.keys import fact_id
from pricelens.operators import dimensions as M
from pricelens.operators import fact as X
from pricelens.operators import rollup as R
from pricelens.operators import semantic
from pricelens.plans.warehouse import Warehouse
from pricelens.session import work_root
from tests.helpers import golden_control, golden_events, write_tables


def _wh(spark):
    return Warehouse(f"{work_root(spark)}/test-wh-{uuid.uuid4().hex[:8]}")


def _candidates(spark, batches):
    raw = spark.createDataFrame(golden_events(), "id long, batch_id string, raw_data string, product_id string, "
                                "product_name string, sale_price int, scraped_at timestamp_ntz, consumed_at timestamp_ntz")
    control = spark.createDataFrame(golden_control(batches), "batch_id string, status string, completed_at timestamp_ntz")
    return X.build_fact(raw, control, keep_month=True)


def _state(df):
    return sorted((r.fact_id, r.is_lowest_in_month, str(r.unit_price)) for r in df.collect())


def test_merging_in_pieces_equals_full_refresh(spark):
    full = _state(_candidates(spark, ("b1", "b2", "b3", "b4")))
    for order in [(("b1", "b2"), ("b3", "b4")), (("b3",), ("b1",), ("b4", "b2")), (("b4",), ("b3",), ("b2",), ("b1",))]:
        wh = _wh(spark)
        for part in order:
            wh.merge(spark, _candidates(spark, part))
        assert _state(wh.fact(spark)) == full
        assert wh.merge(spark, _candidates(spark, ("b1", "b2", "b3", "b4"))) == 0
        assert _state(wh.fact(spark)) == full


def test_only_one_of_two_writers_can_publish_a_snapshot(spark):
    table = _wh(spark).fact_table
    table._publish(spark, 1, {"buckets": 1, "partitions": {}})
    with pytest.raises(RuntimeError, match="another writer"):
        table._publish(spark, 1, {"buckets": 1, "partitions": {"month=2026-03-01/bucket=0": ["write=x"]}})
    assert table.snapshot(spark) == {"number": 1, "buckets": 1, "partitions": {}}


def test_a_merge_leaves_partitions_of_other_products_alone(spark):
    wh = Warehouse(_wh(spark).root, buckets=16)
    wh.merge(spark, _candidates(spark, ("b1", "b2", "b3")))
    before = wh.fact_table.snapshot(spark)["partitions"]
    wh.merge(spark, _candidates(spark, ("b4",)))  # one row, of product 303 in April
    after = wh.fact_table.snapshot(spark)["partitions"]
    assert len([name for name in after if after[name] != before.get(name)]) == 1
    assert _state(wh.fact(spark)) == _state(_candidates(spark, ("b1", "b2", "b3", "b4")))


def test_removed_rows_stay_out_and_pass_their_low_on(spark):
    wh = _wh(spark)
    every = _candidates(spark, ("b1", "b2", "b3", "b4"))
    wh.merge(spark, every)
    cheapest = every.where("sale_price = 299999").select("fact_id")
    for _ in range(2):
        wh.remove(spark, cheapest)
        wh.merge(spark, every)
        left = X.flag_lowest_in_month(every.where("sale_price != 299999"))
        assert _state(wh.fact(spark)) == _state(left)


def test_delta_flags_inflate_deals(spark):
    wh = _wh(spark)
    for b in ("b1", "b2", "b3", "b4"):
        wh.merge(spark, _candidates(spark, (b,)), flag_scope="delta")
    assert wh.fact(spark).where("is_lowest_in_month").count() == 9


def _history_folder(spark, tmp_path):
    stale = ("f" * 32, 20251201, 1200, "101", 999, 1, None, True, dt.datetime(2025, 12, 1, 12, 0))
    older = [(r.fact_id, r.date_key, r.time_key, r.product_key, r.sale_price, r.pack_quantity, r.unit_price,
              False, r.scraped_at) for r in _candidates(spark, ("b1",)).collect()]
    return write_tables(spark, tmp_path, price_events=golden_events(), closed_batches=golden_control(),
                        fact_history=[stale] + older)


@settings(max_examples=4, deadline=None)
@given(st.permutations(["b1", "b2", "b3", "b4"]), st.integers(min_value=1, max_value=3))
def test_any_split_and_order_equals_full_refresh(spark, order, cut):
    full = _state(_candidates(spark, ("b1", "b2", "b3", "b4")))
    wh = _wh(spark)
    for part in (order[:cut], order[cut:]):
        wh.merge(spark, _candidates(spark, tuple(part)))
    wh.merge(spark, _candidates(spark, tuple(order[:cut])))
    assert _state(wh.fact(spark)) == full


def test_upserts_rewrite_only_the_buckets_of_their_products(spark):
    wh = Warehouse(f"{work_root(spark)}/test-wh-{uuid.uuid4().hex[:8]}", buckets=8)
    schema = "product_id string, product_name string, brand string, unit string, product_link string, scraped_at timestamp_ntz, event_id long"
    seen = lambda key, name, day, event: (key, name, "b", "u", None, dt.datetime(2027, 1, day), event)
    known = [seen(f"p{i}", "first", 2, i) for i in range(40)] + [seen(None, "no id", 2, 99)]
    wh.merge_products(spark, spark.createDataFrame(known, schema))
    before = wh.product_table.snapshot(spark)["partitions"]
    fresh = [seen("p1", "late", 1, 500), seen("p1", "newer", 3, 1), seen("p1", "newest", 3, 2), seen(None, "still no id", 4, 1)]
    for _ in range(2):
        wh.merge_products(spark, spark.createDataFrame(fresh, schema))
        after = wh.product_table.snapshot(spark)["partitions"]
        assert len(before) > 2 and 1 <= sum(after[name] != before[name] for name in before) <= 2
        names = {r.product_key: r.product_name for r in wh.dim_product(spark).collect()}
        assert names == {f"p{i}": "first" for i in range(40)} | {"p1": "newest", None: "still no id"}
        assert wh.dim_product(spark).count() == 41
    wh.merge_products(spark, spark.createDataFrame([], schema))
    assert wh.product_table.snapshot(spark)["partitions"] == after


@pytest.mark.parametrize("buckets", [1, 4])
def test_rollup_follows_merges_and_changed_brands(spark, buckets):
    wh = Warehouse(_wh(spark).root, buckets)
    schema = "product_id string, product_name string, brand string, unit string, product_link string, scraped_at timestamp_ntz, event_id long"
    named = lambda day, **brands: wh.merge_products(spark, spark.createDataFrame(
        [(key.removeprefix("p"), "n", brand, "u", None, dt.datetime(2026, 5, day), 1) for key, brand in brands.items()], schema))
    state = lambda rows: sorted(map(repr, rows.collect()))

    def from_scratch():
        rows = wh.read_fact(spark).withColumn("bucket", F.lit(0))
        return state(R.combined(R.partial_sums(rows, wh.dim_product(spark))))

    assert wh.refresh_rollup(spark) == [] and wh.rollup(spark).count() == 0
    named(1, p101="Alpha", p303="Gamma")
    wh.merge(spark, _candidates(spark, ("b1", "b2", "b3")))
    assert len(wh.refresh_rollup(spark)) >= 2
    assert state(wh.rollup(spark)) == from_scratch()
    wh.merge(spark, _candidates(spark, ("b4",)))  # one row, in April
    replaced = wh.refresh_rollup(spark)
    assert len(replaced) == 1 and replaced[0].startswith("month=2026-04-01/")
    assert state(wh.rollup(spark)) == from_scratch()
    before = wh.rollup_table.snapshot(spark)
    assert wh.refresh_rollup(spark) == [] and wh.rollup_table.snapshot(spark) == before
    named(2, p101="Alpha", p202="Beta", p303="New name")
    assert wh.refresh_rollup(spark) and state(wh.rollup(spark)) == from_scratch()
    assert {r.brand for r in wh.rollup(spark).collect()} == {"Alpha", "Beta", "New name"}
    named(3, p101="Alpha")
    assert wh.refresh_rollup(spark) == []

    view = semantic.market_view(wh.read_fact(spark), wh.dim_product(spark))
    assert state(R.metrics_from_rollup(wh.rollup(spark), ["brand"])) == state(semantic.market_metrics(view, ["brand"]))
    assert state(R.metrics_from_rollup(wh.rollup(spark), [])) == state(semantic.market_metrics(view))


@pytest.mark.parametrize("buckets", [1, 4])
def test_every_merge_of_a_catch_up_leaves_its_own_fact(spark, buckets):
    every = _candidates(spark, ("b1", "b2", "b3", "b4"))
    # Rows of earlier runs with stale flags: one in a month that batches touch, one without a price, one in another month.
    stale = [("f" * 32, "101", 300000, True, dt.datetime(2026, 3, 1)), ("e" * 32, "303", None, True, dt.datetime(2026, 4, 2)),
             ("d" * 32, "101", 9, False, dt.datetime(2026, 1, 2))]
    known = spark.createDataFrame(stale, "fact_id string, product_key string, sale_price int, is_lowest_in_month boolean, scraped_at timestamp_ntz")
    known = every.drop("month").limit(0).unionByName(known, allowMissingColumns=True).unionByName(_candidates(spark, ("b1",)).drop("month").where("sale_price = 450000"))
    closed = [("b3", dt.datetime(2026, 4, 3)), ("b4", None), ("b1", dt.datetime(2026, 4, 3)), ("b2", dt.datetime(2026, 4, 4))]
    raw = spark.createDataFrame(golden_events(), "id long, batch_id string, raw_data string, product_id string, "
                                "product_name string, sale_price int, scraped_at timestamp_ntz, consumed_at timestamp_ntz")
    control = spark.createDataFrame([(b, "DONE", at) for b, at in closed], "batch_id string, status string, completed_at timestamp_ntz")

    at_once, in_turn = (Warehouse(_wh(spark).root, buckets) for _ in range(2))
    for wh in (at_once, in_turn):
        wh.load_existing_fact(spark, known)
    at_once.merge_in_turn(spark, X.build_fact(raw, control, keep=("batch_id",), keep_month=True, flagged=False), control)
    assert at_once.fact_table.snapshot(spark)["number"] == 2
    assert _state(at_once.fact_after(spark, 0)) == _state(in_turn.fact(spark))
    merges = at_once.merged_batches(spark).orderBy("merged_in").collect()
    assert [m.batch_id for m in merges] == ["b4", "b1", "b3", "b2"]
    for m in merges:
        in_turn.merge(spark, _candidates(spark, (m.batch_id,)))
        assert _state(at_once.fact_after(spark, m.merged_in)) == _state(in_turn.fact(spark))
    assert _state(at_once.fact(spark)) == _state(in_turn.fact(spark))


def test_products_are_described_by_their_latest_known_observation(spark):
    schema = "product_id string, product_name string, brand string, unit string, product_link string, scraped_at timestamp_ntz, event_id long"
    day = lambda n: dt.datetime(2026, 5, n)
    rows = [("p", "old", "A", "u", None, day(1), 1), ("p", "new", None, "u", None, day(2), 2), ("p", "unknown", "C", "u", None, day(3), 3),
            (None, "no id", "A", "u", "x", None, 4), (None, "no id", "A", "u", "y", None, 5), ("q", "unknown", "A", "u", None, day(1), 6)]
    staged = spark.createDataFrame(rows, schema)
    ids = staged.where("event_id in (1, 2, 4, 5)").select(fact_id(F.col("event_id"), F.col("scraped_at")).alias("fact_id"))
    found = M.latest_among(staged, ids)
    assert {tuple(r) for r in found.select(*staged.columns).collect()} == {rows[1], rows[4]}
    # Texts stay out of the join with all facts.
    joined = next(line for line in found._jdf.queryExecution().optimizedPlan().toString().split("LeftSemi")[1].splitlines()[1:] if "Project" in line)
    assert "digest" in joined and "AS product_name" not in joined
