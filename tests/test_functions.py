import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens.functions import json as J
from pricelens.functions.keys import fact_id
from pricelens.functions.money import pct_above_floor, pct_above_floor_integer_division, unit_price
from pricelens.functions.pack import pack_quantity
from pricelens.functions.text import alert_text
from pricelens.operators.dimensions import dim_date, dim_time
from pricelens.session import prepare

PACK_CASES = [
    ("Combo 3 bỉm", 3),
    ("Mua 2 tặng 1", 2),
    ("Lốc 4 hộp", 4),
    ("LỐC 4 HỘP", 4),
    ("Khăn ướt x 4", 4),
    ("Thùng 6 gói x2", 2),
    ("3 bịch tã", 3),
    ("Bỉm size XL 62 miếng", 1),
    ("Bỉm Max 60", 60),
    ("Khăn 20x15cm", 15),
    ("Sữa 2 x 800g", 800),
    ("Sunset 5", 5),
    ("Khăn x0", 0),
    ("Khăn ×3", 1),
    ("Combo\u00a03", 3),  # no-break space
    (unicodedata.normalize("NFD", "Lốc 4"), 1),  # decomposed text does not match the keyword
    ("", 1),
    (None, 1),
    ("x99999999999", 1),
    ("x99999999999 combo 7", 7),
    ("Combo ３", 1),
    ("6 chai", 6),
]


def test_pack_quantity_rules(spark):
    df = spark.createDataFrame([(n,) for n, _ in PACK_CASES], "name string")
    got = [r[0] for r in df.select(pack_quantity(F.col("name"))).collect()]
    assert got == [q for _, q in PACK_CASES]


@pytest.mark.parametrize("price,qty,expected", [
    (100001, 8, Decimal("12500.13")), (450000, 3, Decimal("150000.00")), (299999, 3, Decimal("99999.67")),
    (400000, 3, Decimal("133333.33")), (0, 5, Decimal("0.00")), (-1, 8, Decimal("-0.13")),
    (5, 0, None), (None, 3, None), (2147483647, 1, Decimal("2147483647.00")), (1, 2147483647, Decimal("0.00")),
])
def test_unit_price_is_exact_half_away_from_zero(spark, price, qty, expected):
    df = spark.createDataFrame([(price, qty)], "p int, q int")
    row = df.select(unit_price(F.col("p"), F.col("q")).alias("u")).first()
    assert df.select(unit_price(F.col("p"), F.col("q")).alias("u")).schema["u"].dataType.simpleString() == "decimal(13,2)"
    assert row.u == expected


def test_percentages(spark):
    df = spark.createDataFrame(
        [(450000, 300000), (300000, 90000), (540000, 520000), (0, 0), (-1, -1), (None, 5), (5, None), (100, 0)],
        "p int, f int")
    out = df.select(pct_above_floor(F.col("p"), F.col("f")).alias("a"),
                    pct_above_floor_integer_division(F.col("p"), F.col("f")).alias("b")).collect()
    assert [r.a for r in out] == [Decimal("33.33"), Decimal("70.00"), Decimal("3.70"), Decimal("0.00"),
                                  Decimal("0.00"), Decimal("0.00"), None, Decimal("100.00")]
    assert [r.b for r in out] == [Decimal("0.00")] * 6 + [None, Decimal("100.00")]


def test_fact_id_golden(spark):
    df = spark.createDataFrame([(1, "2026-03-19 09:00:05"), (7, None)], "id long, t string")
    df = df.select("id", F.to_timestamp_ntz("t").alias("t"))
    got = [r[0] for r in df.select(fact_id(F.col("id"), F.col("t"))).collect()]
    assert got[0] == "3d6a12d63022c3121e71423b0ad07be4"
    assert got[1] == "8f14e45fceea167a5a36dedd4bea2543"


def test_alert_text(spark):
    df = spark.createDataFrame([("Tã", None, 1234567, None, "2026-03-19 09:00:05"), (None, "B", -1000, "L", None)],
                               "n string, b string, p int, l string, s string")
    got = [r[0] for r in df.select(alert_text(*[F.col(c) for c in "nbpls"])).collect()]
    assert got[0] == "🚨 DEAL HOT: Tã\n🔖 Brand: No Brand\n💰 Giá: 1,234,567đ\n🔗 Link: No Link\n⏰ Lúc: 2026-03-19 09:00:05"
    assert got[1] == "🚨 DEAL HOT: \n🔖 Brand: B\n💰 Giá: -1,000đ\n🔗 Link: L\n⏰ Lúc: "


def test_dimensions(spark):
    dd = dim_date(spark)
    assert dd.count() == 1096
    first = dd.where("date_key = 20260319").first()
    assert (first.day_name, first.is_weekend, first.year, first.month, first.day) == ("Thursday", False, 2026, 3, 19)
    assert dd.where("date_key = 20260321").first().is_weekend
    padded = dim_date(spark, pad_day_name=True).where("date_key = 20260319").first().day_name
    assert padded == "Thursday "
    dt = dim_time(spark)
    assert dt.count() == 1440
    assert dt.where("is_flash_sale_frame").orderBy("time_key").select("time_key").collect() == [
        (0,), (900,), (1200,), (2100,)]
    slots = {r.hour_24: r.time_slot for r in dt.select("hour_24", "time_slot").distinct().collect()}
    assert slots[0] == "Sáng sớm" and slots[6] == "Sáng" and slots[12] == "Chiều" and slots[18] == "Tối"
    assert slots[5] == "Sáng sớm" and slots[23] == "Tối"


def test_exponents_become_plain_digits(spark):
    rows = ['{"b": 12e6}', '{"b": 7}', '{"b": "12e6"}', '{"a": {"b": 2.0}, "b": null}', '{"a": {"b": 2.0}}']
    number = J.whole_number_text(J.field(J.parse(F.col("j")), "b"))
    found = spark.createDataFrame([(r,) for r in rows], "j string").select(number).collect()
    assert [r[0] for r in found] == ["12000000", "7", "12e6", None, None]


@pytest.mark.parametrize("number", ["1.50", "1e3", "-0", "-2.0E-5", "1234567890123456789012345678901234567890", "7"])
def test_numbers_keep_the_form_they_were_written_in(spark, number):
    texts = [
        '{"brand": %s}', '{"a": {"brand": 9.90}, "n": [1.0, "2.0"], "brand":%s }', '{"b\\"rand": "5.0 \\\\", "brand": %s, "z": 1.10}',
        '{"brand": 3.30, "brand": %s}', '{"unit": "x-1.0\\"", "brand": %s}',
    ]
    prepare(spark)  # repeated keys are allowed, and the last one counts
    rows = spark.createDataFrame([(text % number,) for text in texts], "raw_data string")
    brand = rows.select("raw_data", J.parse(F.col("raw_data")).alias("doc")).select("raw_data", J.field(F.col("doc"), "brand").alias("brand"))
    quoted = brand.select("brand", J.with_quoted_numbers(F.col("raw_data"), F.col("brand")).alias("quoted"))
    assert [r[0] for r in quoted.select(J.text_as_written(F.col("brand"), F.col("quoted"), "brand")).collect()] == [number] * len(texts)
