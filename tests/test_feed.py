import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from pricelens.operators import messages as Msg
from pricelens.operators import offers as O
from pricelens.plans import feed
from pricelens.plans.marketplaces import MarketplaceStar
from pricelens.session import work_root
from pricelens.sources.tables import PRICE_FEED, SEARCH_RESPONSES
from tests.helpers import write_tables

T0 = dt.datetime(2026, 12, 1, 9, 0, 0)

# Topic records made up for the test, one per routing case.
MESSAGES = [
    ('{"type": "DATA", "batch_id": "b1", "product_id": "1", "product_name": "Tã", "brand": "A", "unit": "Cái", '
     '"pack_quantity": 1, "sale_price": 250000, "product_link": "L", "scraped_at": "2026-12-01 09:00:01"}', "DATA", None),
    ('{"type": "DATA", "batch_id": null, "product_id": null, "product_name": null, "sale_price": null, '
     '"scraped_at": null}', "DATA", None),
    ('{"type": "DATA", "batch_id": "b1", "product_id": 7, "product_name": "n", "sale_price": "-5", '
     '"scraped_at": "2026-12-01 09:00:02"}', "DATA", None),
    ('{"type": "DATA", "batch_id": "b1", "product_id": "1", "product_name": "n", "sale_price": 5.5, '
     '"scraped_at": "2026-12-01 09:00:02"}', "REJECTED", "bad_value"),
    ('{"type": "DATA", "batch_id": "b1", "product_id": "1", "product_name": "n", "sale_price": 3000000000, '
     '"scraped_at": "2026-12-01 09:00:02"}', "REJECTED", "bad_value"),
    ('{"type": "DATA", "batch_id": "b1", "product_id": "1", "product_name": "n", "sale_price": 5, '
     '"scraped_at": "2026-12-01T09:00:02"}', "REJECTED", "bad_value"),
    ('{"type": "DATA", "batch_id": "b1", "product_name": "n", "sale_price": 5, "scraped_at": null}',
     "REJECTED", "missing_key"),
    ('{"type": "EOF", "batch_id": "b1", "timestamp": "2026-12-01 09:00:09"}', "EOF", None),
    ('{"type": "EOF", "timestamp": "2026-12-01 09:00:09"}', "REJECTED", "missing_key"),
    ('{"type": "EOF", "batch_id": 12, "timestamp": "x"}', "REJECTED", "missing_key"),
    ('{"type": "data", "batch_id": "b1"}', "REJECTED", "unknown_type"),
    ('{"type": "PING", "batch_id": "b1"}', "REJECTED", "unknown_type"),
    ('{"batch_id": "b1"}', "REJECTED", "unknown_type"),
    ('{"type": "DATA", "batch_id": "b1", "product_id": "1"', "REJECTED", "malformed"),
    ('[1, 2]', "REJECTED", "malformed"),
    ("{'type': 'DATA'}", "REJECTED", "malformed"),
    ("", "REJECTED", "malformed"),
]


def _feed(spark, messages):
    rows = [(0, i, v, T0) for i, (v, _, _) in enumerate(messages)]
    return spark.createDataFrame(rows, PRICE_FEED)


def test_message_route_reasons(spark):
    decoded = Msg.decode(_feed(spark, MESSAGES))
    got = [(r.kind, r.reason) for r in Msg.message_route(decoded).orderBy("offset").collect()]
    assert got == [(k, r) for _, k, r in MESSAGES]


def test_raw_rows_alerts_and_control(spark):
    decoded = Msg.decode(_feed(spark, MESSAGES))
    raw = Msg.raw_rows(decoded, F.lit(T0)).orderBy("id").collect()
    assert [r.id for r in raw] == [1, 2, 3]
    assert raw[2].product_id == "7" and raw[2].sale_price == -5
    assert raw[1].batch_id is None and raw[1].sale_price is None
    alerts = Msg.deal_alerts(decoded).orderBy("offset").collect()
    assert [a.offset for a in alerts] == [0, 2]
    assert alerts[0].alert_text.splitlines()[2] == "💰 Giá: 250,000đ"
    assert alerts[1].alert_text.splitlines()[1] == "🔖 Brand: No Brand"
    control = Msg.batch_control(Msg.eof_rows(decoded, F.lit(T0))).collect()
    assert [(c.batch_id, c.status) for c in control] == [("b1", "DONE")]


def _responses():
    # Landed responses made up for the test: odd items, a failed status, a bad body, a copy.
    body = json.dumps({"data": [
        {"id": 11, "name": "Combo 2 bỉm", "brand_name": "A", "price": 199999.5, "url_path": "p11"},
        {"id": "12", "name": None, "price": 1},
        {"id": 13, "name": "Khăn", "price": None},
        "not an item",
        {"name": "Tã x3", "price": "120000"},
        {"id": 15, "name": 5, "price": 1},
        {"id": 16, "name": "Sữa", "price": "12.5"},
        {"id": 17, "brand_name": None, "url_path": None},
    ]})
    at = dt.datetime(2027, 1, 1, 9, 0, 3, 250000)
    rows = [
        ("price_1", "shop_a", "bỉm", 200, body, at),
        ("price_1", "shop_a", "bỉm", 200, body, at),
        ("price_1", "market_b", "tã", 200, '{"data": null}', at),
        ("price_1", "shop_a", "khăn", 500, "<html>", at),
        ("price_2", "shop_a", "sữa", 429, "", at),
        ("price_1", "shop_a", "sữa", 200, '{"data": [{"id": 1, "name": "x"', at),
    ]
    return rows


def test_offers_normalize_edge_items(spark):
    responses = spark.createDataFrame(_responses(), SEARCH_RESPONSES)
    got = {r.item_pos: r for r in O.offers_normalize(responses).collect()}
    assert sorted(got) == [1, 5, 8]
    assert (got[1].product_id, got[1].sale_price, got[1].pack_quantity, got[1].product_link) == (
        "11", 199999, 2, "https://shop.example/p11")
    assert (got[5].product_id, got[5].brand, got[5].sale_price, got[5].pack_quantity) == ("", "No Brand", 120000, 3)
    assert (got[8].product_name, got[8].sale_price, got[8].brand, got[8].product_link) == (
        "", 0, "No Brand", "https://shop.example/")
    limited = O.offers_per_keyword(responses, limit=5).collect()
    assert sorted(r.item_pos for r in limited) == [1, 5]


def test_messages_round_trip_and_eof_per_batch(spark, tmp_path):
    folder = write_tables(spark, tmp_path, search_responses=_responses())
    published = feed.scrape_publish(spark, folder)
    rows = published.collect()
    data = [r for r in rows if r.type == "DATA"]
    eofs = {r.batch_id: r.timestamp for r in rows if r.type == "EOF"}
    assert eofs == {"price_1": "2027-01-01 09:00:03", "price_2": "2027-01-01 09:00:03"}
    assert len(data) == 2 and all(r.scraped_at == "2027-01-01 09:00:03" for r in data)
    decoded = Msg.decode(feed.publish(spark, folder, str(tmp_path / "topic2"))).collect()
    assert {r.kind for r in decoded} == {"DATA", "EOF"}
    by_offset = sorted(decoded, key=lambda r: r.offset)
    assert [r.kind for r in by_offset if r.batch_id == "price_1"][-1] == "EOF"
    values = [json.loads(r.value) for r in feed.data_messages(spark, folder).collect()]
    assert all(set(v) == {"type", "batch_id", "product_id", "product_name", "brand", "unit", "pack_quantity",
                          "sale_price", "product_link", "scraped_at"} for v in values)


def test_platform_comparison(spark, tmp_path):
    folder = write_tables(spark, tmp_path, search_responses=_responses())
    got = {r.platform: (r.offers, str(r.min_unit_price)) for r in feed.platform_comparison(spark, folder).collect()}
    assert got == {"shop_a": (2, "40000.00")}


def test_batch_landings_in_any_order_land_each_position_once(spark, sf0001):
    """Three landings, one of them of late lower offsets, and one that stopped before the quarantine was written."""
    from pricelens.plans.store import RawStore
    from pricelens.session import new_run_dir
    from pricelens.sources import tables as T

    store = RawStore(new_run_dir(spark, "test-landing"))
    decoded = Msg.decode(T.price_feed(spark, sf0001))
    middle = decoded.agg(F.percentile_approx("offset", 0.5)).first()[0]
    for landing, stopped in ((decoded.where(F.col("offset") >= middle), False), (decoded.where(F.col("offset") < middle), True), (decoded, False), (decoded, False)):
        fresh = store.unlanded(spark, landing).persist()
        tag = RawStore.range_tag(fresh)
        RawStore.write_epoch(Msg.raw_rows(fresh), store.raw_path, tag)
        if not stopped:
            RawStore.write_epoch(Msg.quarantine_rows(fresh), store.quarantine_path, tag)
    ids = [r.id for r in store.raw(spark).select("id").collect()]
    assert len(ids) == len(set(ids)) == decoded.where("kind = 'DATA'").count()
    assert store.quarantine(spark).count() == decoded.where("kind = 'REJECTED'").count()


def test_latest_marker_decides_the_status(spark):
    markers = spark.createDataFrame([("a", "FAILED", dt.datetime(2027, 1, 1)), ("a", "DONE", dt.datetime(2027, 1, 2))], "batch_id string, status string, completed_at timestamp_ntz")
    assert [r.status for r in Msg.batch_control(markers).collect()] == ["DONE"]


def test_odd_json_values(spark):
    """Digits before a line break aren't a number; a repeated key keeps its last value. Messages are made up."""
    from pricelens.session import prepare

    message = '{"type": "DATA", "batch_id": "b", "product_id": "1", "product_name": "n", "sale_price": %s, "scraped_at": null}'
    values = [message % '"123\\n"', message % '7, "sale_price": 8', '{"type": "DATA", "batch_id": "b"}']
    feed = prepare(spark).createDataFrame([(0, i, v, dt.datetime(2027, 1, 1)) for i, v in enumerate(values)], "partition int, offset bigint, value string, timestamp timestamp")
    found = {r.offset: r for r in Msg.decode(feed).collect()}
    assert (found[0].reason, found[0].batch_id) == ("bad_value", None)
    assert (found[1].kind, found[1].sale_price) == ("DATA", 8)
    assert (found[2].reason, found[2].batch_id) == ("missing_key", None)


def test_scheduled_run_lands_new_batches_into_the_report(spark, tmp_path):
    from pricelens.plans.stream import price_ingestion_run
    from tests.helpers import golden_control, golden_events

    folder = write_tables(spark, tmp_path, search_responses=_responses(), price_events=golden_events(),
                          closed_batches=golden_control(), fact_history=[])
    report = price_ingestion_run(spark, folder)
    rows = report.collect()
    assert len(rows) == 9 + 2
    new = [r for r in rows if r.scraped_at == dt.datetime(2027, 1, 1, 9, 0, 3)]
    assert sorted(r.sale_price for r in new) == [120000, 199999]
    assert all(r.is_lowest_in_month for r in new)


def test_publish_across_topic_partitions_keeps_batches_together(spark, tmp_path):
    at = dt.datetime(2027, 1, 1, 9, 0, 3)
    # Landed responses made up for the test: eight batches of one response each.
    rows = [(f"price_{i}", "shop_a", "bỉm", 200,
             json.dumps({"data": [{"id": i * 10 + j, "name": f"Combo {j + 1} bỉm", "price": 1000 * (j + 1)}
                                  for j in range(i % 4)]}), at + dt.timedelta(minutes=i)) for i in range(8)]
    folder = write_tables(spark, tmp_path, search_responses=rows)
    topic = feed.publish(spark, folder, str(tmp_path / "topic"), num_partitions=3)
    decoded = sorted(Msg.decode(topic).collect(), key=lambda r: (r.partition, r.offset))
    by_partition = {}
    for r in decoded:
        by_partition.setdefault(r.partition, []).append(r)
    for part, recs in by_partition.items():
        assert [r.offset for r in recs] == list(range(len(recs)))
    for i in range(8):
        msgs = [r for r in decoded if r.batch_id == f"price_{i}"]
        assert len({r.partition for r in msgs}) == 1
        assert [r.kind for r in msgs] == ["DATA"] * (i % 4) + ["EOF"]


def test_marketplaces_with_other_response_layouts(spark):
    # Search responses made up for the test: three marketplaces, two of which share a layout of their own.
    default = {"data": [{"id": 1, "name": "Tã 20 miếng", "price": 100000, "brand_name": "A", "url_path": "tã"}, {"id": 2}, {"id": 3, "price": None}]}
    other = {"result": {"found": [
        {"key": "x9", "title": "Tã 20 miếng", "cost": {"amount": 10000099, "currency": "VND"}, "maker": {"name": "B"}, "path": "p"},
        {"title": 5, "cost": {"amount": 100}}, {"title": "no cost"}, {"title": "text", "cost": {"amount": "500000000000"}},
        {"title": "too dear", "cost": {"amount": 10**15}}]}}
    bodies = {"shop_a": default, "market_b": other, "market_c": other, None: default}
    rows = [("b", platform, "k", 200, json.dumps(body), T0) for platform, body in bodies.items()] + [("b2", "market_b", "k", 200, json.dumps(default), T0)]
    responses = spark.createDataFrame(rows, SEARCH_RESPONSES)
    layout = O.ResponseLayout(items="result.found", name="title", price="cost.amount", ident="key", brand="maker.name", link="path", price_parts=100)
    offers = O.offers_normalize(responses, base_urls={"market_b": "http://b/"}, layouts={"market_b": layout, "market_c": layout, "shop_a": O.ResponseLayout()})
    found = {}
    for r in offers.orderBy("item_pos").collect():
        found.setdefault(r.platform, []).append((r.item_pos, r.product_id, r.brand, r.pack_quantity, r.sale_price, r.product_link))
    quantity = found["shop_a"][0][3]
    assert found["shop_a"] == found[None] == [(1, "1", "A", quantity, 100000, None), (2, "2", "No Brand", 1, 0, None)]
    assert found["market_b"] == [(1, "x9", "B", quantity, 100000, "http://b/p"), (3, "", "No Brand", 1, 0, "http://b/")]
    assert [row[:5] for row in found["market_c"]] == [row[:5] for row in found["market_b"]]


def test_marketplaces_share_a_star_but_not_their_monthly_lows(spark):
    # Search responses made up for the test; the second marketplace numbers its products like the first.
    item = lambda price, **more: {"id": 7, "name": "Combo 4 bỉm", "price": price, **more}
    bodies = [("shop_a", 200, {"data": [item(100), item(90), {"name": 5}]}), ("shop_a", 500, {"data": [item(1)]}),
              ("market_b", 200, {"goods": [item(95), item(None)]}), (None, 200, {"data": [item(80)]})]
    rows = [(f"b{i}", platform, "k", status, json.dumps(body), T0) for i, (platform, status, body) in enumerate(bodies)]
    responses = spark.createDataFrame([*rows, rows[0], ("b9", "shop_a", "k", 200, "no JSON", T0)], SEARCH_RESPONSES)
    star = MarketplaceStar(f"{work_root(spark)}/test-marketplaces-{uuid.uuid4().hex[:8]}")
    star.load(spark, responses, {"market_b": O.ResponseLayout(items="goods")})
    found = sorted((str(r.platform), r.item_pos, r.sale_price, str(r.unit_price), r.is_lowest_in_month) for r in star.fact(spark).collect())
    assert found == [("None", 1, 80, "20.00", True), ("market_b", 1, 95, "23.75", True),
                     ("shop_a", 1, 100, "25.00", False), ("shop_a", 2, 90, "22.50", True)]
    assert sorted((str(r.platform), r.responses, r.failed_responses) for r in star.platforms(spark).collect()) == [
        ("None", 1, 0), ("market_b", 1, 0), ("shop_a", 3, 1)]
    star.load(spark, responses.limit(0), {})
    assert star.fact(spark).count() == star.platforms(spark).count() == 0
