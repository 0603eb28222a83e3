"""Property tests: Spark expressions against plain-Python statements of the same rules."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.functions.money import pct_above_floor, unit_price
from pricelens.functions.pack import pack_quantity

INT_MAX = 2**31 - 1
WS = "[\\s   -     　\u0085\u000b]*"
RULES = [r"x" + WS + r"([0-9]+)", r"(?:combo|set|mua|lốc|thùng)" + WS + r"([0-9]+)",
         r"([0-9]+)" + WS + r"(?:gói|hộp|bịch|chai|lon|cuộn)"]

TOKENS = ["x", "X", "×", "combo", "COMBO", "Set", "mua", "lốc", "LỐC", "thùng", "gói", "hộp", "bịch", "chai",
          "lon", "cuộn", "bỉm", "tã", "Max", " ", "  ", " ", "\t", "３", "0", "7", "12", "800", "99999999999",
          "-", "cm", "g", "size"]


def python_pack_size(name):
    low = name.lower()
    for rule in RULES:
        m = re.search(rule, low)
        if m and int(m.group(1)) <= INT_MAX:
            return int(m.group(1))
    return 1


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TOKENS), min_size=0, max_size=8).map("".join), min_size=1, max_size=40))
def test_pack_quantity_matches_rules(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(pack_quantity(F.col("name"))).collect()]
    assert got == [python_pack_size(n) for n in names]


ints = st.integers(min_value=-(2**31), max_value=2**31 - 1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(ints, ints), min_size=1, max_size=40))
def test_unit_price_and_percentage_are_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "p int, q int")
    rows = df.select(unit_price(F.col("p"), F.col("q")).alias("u"),
                     pct_above_floor(F.col("p"), F.least("p", "q")).alias("pct")).collect()
    for (p, q), row in zip(pairs, rows):
        expected = None if q == 0 else (Decimal(p) / Decimal(q)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.u == expected
        floor = min(p, q)
        pct = (Decimal(p - floor) * 100 / Decimal(p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if p > 0 \
            else Decimal("0.00")
        assert row.pct == pct


VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["DATA", "EOF", "data", "b1", "12", "-7", "x1", "2026-12-01 09:00:01", "2026-13-01 09:00:01",
                     "2026-12-01T09:00:01", "", "Tã quần", "3000000000"]),
)
KEYS = ["type", "batch_id", "product_id", "product_name", "sale_price", "scraped_at", "brand", "timestamp"]


def python_route(text):
    import datetime as dt
    import json

    try:
        d = json.loads(text)
    except ValueError:
        return "REJECTED", "malformed"
    if not isinstance(d, dict):
        return "REJECTED", "malformed"
    t = d.get("type")
    if not isinstance(t, str) or t not in ("DATA", "EOF"):
        return "REJECTED", "unknown_type"
    if t == "EOF":
        return ("EOF", None) if isinstance(d.get("batch_id"), str) else ("REJECTED", "missing_key")
    if any(k not in d for k in ("batch_id", "product_id", "product_name", "sale_price", "scraped_at")):
        return "REJECTED", "missing_key"
    p = d["sale_price"]
    if isinstance(p, bool):
        price_ok = False
    elif isinstance(p, int):
        price_ok = -(2**31) <= p <= INT_MAX
    elif isinstance(p, str) and re.fullmatch(r"-?[0-9]+", p):
        price_ok = -(2**31) <= int(p) <= INT_MAX
    else:
        price_ok = p is None
    s = d["scraped_at"]
    ts_ok = s is None
    if isinstance(s, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        try:
            dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
            ts_ok = True
        except ValueError:
            ts_ok = False
    return ("DATA", None) if price_ok and ts_ok else ("REJECTED", "bad_value")


# Messages made up for the test: random key sets and value types, some cut short.
messages = st.tuples(st.dictionaries(st.sampled_from(KEYS), VALUES, max_size=8), st.integers(min_value=0, max_value=3))


@settings(max_examples=20, deadline=None)
@given(st.lists(messages, min_size=1, max_size=40))
def test_message_route_matches_rules(spark, cases):
    import datetime as dt
    import json

    from pricelens.operators import messages as Msg
    from pricelens.sources.tables import PRICE_FEED

    texts = []
    for doc, cut in cases:
        text = json.dumps(doc)
        texts.append(text[: len(text) // 2] if cut == 0 and len(text) > 2 else text)
    feed = spark.createDataFrame([(0, i, t, dt.datetime(2027, 1, 1)) for i, t in enumerate(texts)], PRICE_FEED)
    got = [(r.kind, r.reason) for r in Msg.message_route(Msg.decode(feed)).orderBy("offset").collect()]
    assert got == [python_route(t) for t in texts]


PAYLOAD_KEYS = ["brand", "unit", "product_link", "pack_quantity"]
PAYLOAD_VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**40), max_value=2**40),
    st.sampled_from(["Mầm Xanh", "Cái", "4", "-4", "04", "4.0", " 4", "https://shop.example/p1", ""]),
    st.lists(st.integers(min_value=0, max_value=3), max_size=2),
)
# Payloads made up for the test: random key sets and value types, some not objects at all.
payloads = st.one_of(st.dictionaries(st.sampled_from(PAYLOAD_KEYS), PAYLOAD_VALUES, max_size=4),
                     st.sampled_from([[1, 2], "text", 5, None]))


def python_staging(doc):
    import json

    obj = doc if isinstance(doc, dict) else {}

    def text(v):
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    q = obj.get("pack_quantity")
    if isinstance(q, bool):
        qty = 1
    elif isinstance(q, int):
        qty = q if -(2**31) <= q <= INT_MAX else 1
    elif isinstance(q, str) and re.fullmatch(r"[0-9]+", q) and int(q) <= INT_MAX:
        qty = int(q)
    else:
        qty = 1
    return text(obj.get("brand")), text(obj.get("unit")), text(obj.get("product_link")), qty


@settings(max_examples=20, deadline=None)
@given(st.lists(payloads, min_size=1, max_size=40))
def test_staging_payload_rules(spark, docs):
    import json

    from pricelens.operators.staging import staging_prices
    from pricelens.sources.tables import PRICE_EVENTS

    rows = [(i, "b", json.dumps(d), "p", "n", 1, None, None) for i, d in enumerate(docs)]
    got = [(r.brand, r.unit, r.product_link, r.pack_quantity)
           for r in staging_prices(spark.createDataFrame(rows, PRICE_EVENTS)).orderBy("event_id").collect()]
    assert got == [python_staging(d) for d in docs]
