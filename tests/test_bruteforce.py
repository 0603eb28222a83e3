"""Jobs compared with plain-Python versions of the same rules over the stored tables."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from pricelens.plans import feed, star

INT_MAX = 2**31 - 1
WS = "[\\s   -     　\u0085]*"
RULES = [r"x" + WS + r"([0-9]+)", r"(?:combo|set|mua|lốc|thùng)" + WS + r"([0-9]+)",
         r"([0-9]+)" + WS + r"(?:gói|hộp|bịch|chai|lon|cuộn)"]


def pack_size(name):
    if name is None:
        return 1
    low = name.lower()
    for rule in RULES:
        m = re.search(rule, low)
        if m and int(m.group(1)) <= INT_MAX:
            return int(m.group(1))
    return 1


def parse(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def strict_int(v, signed):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v <= INT_MAX else None
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+" if signed else r"[0-9]+", v):
        return int(v) if -2**31 <= int(v) <= INT_MAX else None
    return None


def route(value):
    d = parse(value)
    if not isinstance(d, dict):
        return "REJECTED", "malformed"
    t = d.get("type")
    if not isinstance(t, str) or t not in ("DATA", "EOF"):
        return "REJECTED", "unknown_type"
    if t == "EOF":
        return ("EOF", None) if isinstance(d.get("batch_id"), str) else ("REJECTED", "missing_key")
    if any(k not in d for k in ("batch_id", "product_id", "product_name", "sale_price", "scraped_at")):
        return "REJECTED", "missing_key"
    price_ok = d["sale_price"] is None or strict_int(d["sale_price"], True) is not None
    s = d["scraped_at"]
    ts_ok = s is None
    if isinstance(s, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        try:
            dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
            ts_ok = True
        except ValueError:
            ts_ok = False
    return ("DATA", None) if price_ok and ts_ok else ("REJECTED", "bad_value")


@pytest.fixture(scope="module")
def events(sf001):
    return pq.read_table(f"{sf001}/price_events.parquet").to_pylist()


def test_pack_quantity_matches_python_rules(spark, sf001):
    got = {r.product_name: r.pack_quantity for r in star.pack_quantity(spark, sf001).collect()}
    assert got and all(got[n] == pack_size(n) for n in got)


def test_staging_matches_python_json(spark, sf001, events):
    got = {r.event_id: r for r in star.staging_prices(spark, sf001).collect()}
    assert len(got) == len(events)
    for e in events:
        d = parse(e["raw_data"])
        o = d if isinstance(d, dict) else {}
        q = strict_int(o.get("pack_quantity"), False)
        r = got[e["id"]]
        assert (r.brand, r.unit, r.product_link) == (as_text(o.get("brand")), as_text(o.get("unit")),
                                                      as_text(o.get("product_link")))
        assert r.pack_quantity == (1 if q is None else q)


def test_message_route_matches_python_json(spark, sf001):
    feed_rows = pq.read_table(f"{sf001}/price_feed.parquet").to_pylist()
    got = {(r.partition, r.offset): (r.kind, r.reason) for r in feed.message_route(spark, sf001).collect()}
    assert len(got) == len(feed_rows)
    assert all(got[(m["partition"], m["offset"])] == route(m["value"]) for m in feed_rows)


def test_every_priced_product_month_has_a_flagged_row_and_report_matches_fact(spark, sf001):
    from pyspark.sql import functions as F

    from pricelens.operators.fact import with_month

    fact = with_month(star.fact(spark, sf001))
    groups = fact.where(F.col("sale_price").isNotNull()).groupBy("product_key", "month").agg(
        F.count_if("is_lowest_in_month").alias("flagged"))
    assert groups.where("flagged = 0").count() == 0
    assert star.deals_report(spark, sf001).count() == fact.count()
