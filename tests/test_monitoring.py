"""Price watching on small made-up tables with ties, gaps and odd ids."""

import datetime as dt
import random
import re
from decimal import Decimal

from pricelens.operators import dashboard, monitoring
from pricelens.plans import monitoring as plans
from pricelens.session import prepare

DAY = dt.datetime(2026, 5, 4)


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def test_returning_price_starts_a_new_period(spark):
    prices = [(0, 10), (15, 10), (15, 12), (30, 9), (60, 10), (75, None), (90, 0), (105, 10)]
    rows = [("a", at(m), p) for m, p in prices] + [("a", None, 5), (None, at(0), 5), ("b", at(0), 7)]
    found = monitoring.price_periods(spark.createDataFrame(rows, "product_key string, scraped_at timestamp_ntz, sale_price int"))
    assert sorted((r.product_key, r.valid_from, r.valid_to, r.sale_price, r.observations, r.price_change) for r in found.collect()) == [
        ("a", at(0), at(30), 10, 2, None), ("a", at(30), at(60), 9, 1, -1), ("a", at(60), None, 10, 2, 1), ("b", at(0), None, 7, 1, None)]


def test_anomalies_compare_with_an_exact_median(spark):
    prices = {"a": ["1.00", "2.00", "3.01", "5.01", "1.25"], "even": ["1.00", "2.01", "0.75", "3.02"], "one": ["9.00"], "odd": ["0.00", "-4.00", "3.00", "3.00"]}
    rows = [(f"{k}{i}", k, Decimal(p)) for k, ps in prices.items() for i, p in enumerate(ps)] + [("x", None, Decimal("1.00")), ("y", "a", None)]
    found = monitoring.price_anomalies(spark.createDataFrame(rows, "fact_id string, product_key string, unit_price decimal(13,2)")).collect()
    assert {(r.fact_id, r.kind, r.typical_unit_price) for r in found} == {
        ("a0", "low", 2.0), ("a3", "high", 2.0), ("even2", "low", 1.505), ("even3", "high", 1.505)}


def test_anomalies_parse_each_payload_once_in_a_scan(spark, sf0001):
    plan = plans.price_anomalies(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2  # one for the medians, one for the rows


def test_undercut_is_exact(spark):
    offers = [("p", "s", 100, 3), ("p", "m", 80, 3), ("p", "m", 90, 1), ("q", "s", 1000, 1), ("q", "m", 801, 1), ("r", "s", 5, 1), ("", "s", 5, 1), ("", "m", 1, 1), ("q", "t", 7, 0)]
    found = monitoring.platform_price_gaps(spark.createDataFrame(offers, "product_id string, platform string, sale_price int, pack_quantity int"))
    assert {(r.product_id, r.platform, str(r.unit_price), r.undercut) for r in found.collect()} == {
        ("p", "s", "33.33", True), ("p", "m", "26.67", False), ("q", "s", "1000.00", False), ("q", "m", "801.00", False)}


def test_missed_runs_ignore_other_ids(spark):
    ids = ["price_20260504T000000", "price_20260504T000000_2", "price_20260504T001500_a\nb", "price_20260504T010000", "price_20260504T003000x",
           "Price_20260504T003000", "real_1777852800_1", "price_20260504T004000", "price_20260504T246000", "price_20260230T000000", None]
    found = monitoring.missed_runs(prepare(spark).createDataFrame([(i,) for i in ids], "batch_id string")).collect()
    assert [tuple(r) for r in found] == [(at(30), at(45), 2, "price_20260504T003000", "price_20260504T004500")]


def test_digest_has_a_line_for_each_alert(spark):
    rows = [(0, 11, "b", "two\nlines"), (0, 2, "b", "first"), (0, 3, None, "x"), (0, 12, "b", "first")]
    found = monitoring.alert_digest(spark.createDataFrame(rows, "partition int, offset bigint, batch_id string, alert_text string"))
    assert {tuple(r) for r in found.collect()} == {("b", 3, "first\ntwo | lines\nfirst"), (None, 1, "x")}


def test_total_stays_without_matching_rows(spark):
    view = spark.createDataFrame([("a", 5, Decimal("5.00"), True)], "brand string, sale_price int, unit_price decimal(13,2), is_lowest_in_month boolean")
    found = dashboard.metrics_with_total(view, "brand", view["sale_price"] > 9).collect()
    assert [tuple(r) for r in found] == [(True, None, 0, None, None, None, 0)]


def test_waiting_looks_exactly_so_many_days_ahead(spark):
    rng, second = random.Random(5), dt.timedelta(seconds=1)
    edge = dt.datetime(1970, 1, 1) + 2940 * dt.timedelta(days=7)
    times = [edge + n * dt.timedelta(days=7) + s * second for n in (0, 1, 2, 4) for s in (-1, 0, 1)] + [DAY + rng.randrange(40 * 86400) * second for _ in range(150)]
    prices = {(key, t): rng.randrange(1, 60) for key in "ab" for t in times if rng.random() < 0.7}
    expected = {}
    for (key, t), price in prices.items():
        ahead = [p for (k, u), p in prices.items() if k == key and t < u <= t + dt.timedelta(days=7)]
        if ahead:
            expected.setdefault(key, []).append(max(price - min(ahead), 0) / price * 100)
    rows = [(k, t, p) for (k, t), p in prices.items()] + [(k, t, p + 5) for (k, t), p in prices.items()] + [(None, DAY, 1), ("a", None, 1), ("c", DAY, 7)]
    found = monitoring.wait_or_buy(spark.createDataFrame(rows, "product_key string, scraped_at timestamp_ntz, sale_price int"))
    assert {r.product_key: (r.judged_times, r.cheaper_later, round(r.average_saving_pct, 9)) for r in found.collect()} == {
        key: (len(s), sum(x > 0 for x in s), round(sum(s) / len(s), 9)) for key, s in expected.items()}
    # A frame whose start moves is searched anew for each row.
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", found._jdf.queryExecution().optimizedPlan().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}
