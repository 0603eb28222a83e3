import pytest

from pricelens.plans import star
from tests.helpers import golden_control, golden_events, write_tables

UNIT = {1: "150000.00", 2: "520000.00", 3: "12500.13", 4: "99999.67", 5: "520000.00", 6: "300000.00",
        7: "133333.33", 8: "540000.00", 9: "11250.00"}
LOW = {1: False, 2: True, 3: True, 4: True, 5: True, 6: False, 7: True, 8: True, 9: True}
PCT_MONTH = {1: "33.33", 2: "0.00", 3: "0.00", 4: "0.00", 5: "0.00", 6: "66.67", 7: "0.00", 8: "0.00", 9: "0.00"}
PCT_ALL = {1: "33.33", 2: "0.00", 3: "10.00", 4: "0.00", 5: "0.00", 6: "70.00", 7: "25.00", 8: "3.70", 9: "0.00"}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    return write_tables(spark, folder, price_events=golden_events(), closed_batches=golden_control(),
                        fact_history=[])


def _by_event(spark, df):
    keys = {r.fact_id: r.event_id for r in star.fact_keys(spark, df).collect()}
    return keys


def test_fact_golden(spark, golden):
    ids = _by_event(spark, golden)
    rows = {ids[r.fact_id]: r for r in star.fact(spark, golden).collect()}
    assert sorted(rows) == list(range(1, 10))
    assert {k: str(r.unit_price) for k, r in rows.items()} == UNIT
    assert {k: r.is_lowest_in_month for k, r in rows.items()} == LOW
    assert rows[1].fact_id == "3d6a12d63022c3121e71423b0ad07be4"
    assert (rows[1].date_key, rows[1].time_key, rows[6].pack_quantity) == (20260319, 900, 1)


def test_floors_golden(spark, golden):
    ids = _by_event(spark, golden)
    month = {ids[r.fact_id]: str(r.price_above_floor_pct) for r in star.price_above_floor(spark, golden).collect()}
    alltime = {ids[r.fact_id]: str(r.price_above_floor_pct) for r in star.product_floor(spark, golden).collect()}
    literal = {ids[r.fact_id]: str(r.price_above_floor_pct) for r in star.price_above_floor_literal(spark, golden).collect()}
    assert month == PCT_MONTH
    assert alltime == PCT_ALL
    assert set(literal.values()) == {"0.00"}


def test_measures_by_product_golden(spark, golden):
    got = {r.product_key: r for r in star.measures_by_product(spark, golden).collect()}
    assert (got["101"]["count"], got["101"].min_sale_price, got["101"].deals_count) == (3, 299999, 2)
    assert got["101"].average_sale_price == pytest.approx(383333.0, rel=1e-12)
    assert got["101"].average_unit_price == pytest.approx(127777.666667, rel=1e-9)
    assert got["202"].deals_count == 3 and got["303"].deals_count == 2
    assert got["303"].average_unit_price == pytest.approx(107916.71, rel=1e-12)


def test_product_dimension_latest_and_versions(spark, golden):
    latest = {r.product_key: r.product_name for r in star.dim_product(spark, golden).collect()}
    assert latest == {"101": "Combo 3 bỉm", "202": "Sữa bột 800g mới", "303": "Khăn ướt 8 gói"}
    versions = star.dim_product_versions(spark, golden)
    assert versions.count() == 4
    dupes = {(r.table_name, r.key_value) for r in star.dq_unique(spark, golden).collect()}
    assert ("dim_product_versions", "202") in dupes


def test_coverage_keeps_empty_members(spark, golden):
    dates = star.date_coverage(spark, golden)
    assert dates.count() == 1096
    assert dates.where("date_key = 20260321").first().observations == 3
    assert dates.where("observations = 0").count() == 1096 - 3
    minutes = star.time_coverage(spark, golden)
    assert minutes.count() == 1440 and minutes.where("time_key = 0").first().observations == 3


def test_open_batches_and_gate(spark, tmp_path):
    folder = write_tables(spark, tmp_path, price_events=golden_events(), closed_batches=golden_control(("b1", "b3"))
                          + [("b2", "FAILED", None)], fact_history=[])
    assert star.batch_gate(spark, folder).count() == 5
    open_rows = {r.batch_id: (r.raw_rows, r.status) for r in star.open_batches(spark, folder).collect()}
    assert open_rows == {"b2": (3, "FAILED"), "b4": (1, None)}
    assert star.fact(spark, folder).count() == 5
