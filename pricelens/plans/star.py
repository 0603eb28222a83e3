"""Jobs over a folder of stored tables: staging, star, reports and data tests.

Each job takes a session and the folder holding `<table>.parquet` tables and returns a lazy
DataFrame; nothing is collected. The fact F below is the one a full refresh builds from the raw
store and batch control; the jobs compute it as part of their own plan, so Catalyst prunes it to
the columns each job needs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.config import DEFAULT_AS_OF
from pricelens.functions.pack import pack_quantity as pack_quantity_of
from pricelens.operators import deals as D
from pricelens.operators import dimensions as M
from pricelens.operators import fact as X
from pricelens.operators import quality as Q
from pricelens.operators import reports as R
from pricelens.operators import semantic as S
from pricelens.operators import staging as G
from pricelens.session import prepare
from pricelens.sources import tables as T


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.price_events(prepare(spark), tables_dir)


def _control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.closed_batches(spark, tables_dir)


def fact_of(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = (), keep_month: bool = False,
            keep_minimum: bool = False, flagged: bool = True) -> DataFrame:
    """The fact F a full refresh builds from the raw store and batch control."""
    return X.build_fact(_raw(spark, tables_dir), _control(spark, tables_dir), keep=keep,
                        keep_month=keep_month, keep_minimum=keep_minimum, flagged=flagged)


def gated_staging_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.gated_staging(_raw(spark, tables_dir), _control(spark, tables_dir))


def dim_product_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dim_product(gated_staging_of(spark, tables_dir))


def market_view_of(spark: SparkSession, tables_dir: str, needed=None) -> DataFrame:
    flagged = needed is None or "is_lowest_in_month" in needed
    return S.market_view(fact_of(spark, tables_dir, flagged=flagged), dim_product_of(spark, tables_dir), needed=needed)


# Staging and gate

def staging_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging view over the raw store."""
    return G.staging_prices(T.spread(_raw(spark, tables_dir)))


def batch_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of batches marked DONE."""
    return G.batch_gate(_raw(spark, tables_dir), _control(spark, tables_dir))


def open_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw batches held back because they are not DONE."""
    return G.open_batches(_raw(spark, tables_dir), _control(spark, tables_dir))


def fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate and foreign keys of every staged observation."""
    return X.fact_keys(G.staging_prices(T.spread(_raw(spark, tables_dir))))


def unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact unit price of every staged observation."""
    return X.unit_prices(G.staging_prices(T.spread(_raw(spark, tables_dir))))


def pack_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack size of every distinct product name in the raw store."""
    names = _raw(spark, tables_dir).select("product_name").distinct()
    return names.select("product_name", pack_quantity_of(F.col("product_name")).alias("pack_quantity"))


# Dimensions and fact

def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest attributes per product key."""
    return dim_product_of(spark, tables_dir)


def dim_product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct product attribute tuple."""
    return M.dim_product_versions(gated_staging_of(spark, tables_dir))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price fact of a full refresh, computed lazily."""
    return fact_of(spark, tables_dir)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar a full refresh stores: 2024-01-01 to 2026-12-31, widened to every fact date."""
    return M.dim_date_covering(fact_of(spark, tables_dir))


def lowest_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly-low flags of the existing fact, recomputed over whole months."""
    return X.lowest_in_month(T.fact_history(prepare(spark), tables_dir))


def monthly_min_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum sale price per product and month of the fact."""
    return X.monthly_min_price(fact_of(spark, tables_dir))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten rows of the fact."""
    return fact_of(spark, tables_dir).limit(10)


# Floors and deals

def product_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.product_floor(fact_of(spark, tables_dir))


def price_above_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.price_above_floor(fact_of(spark, tables_dir, keep_month=True, keep_minimum=True))


def price_above_floor_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.price_above_floor_all_time(fact_of(spark, tables_dir))


def price_above_floor_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.price_above_floor_literal(fact_of(spark, tables_dir))


def deals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deals report computed lazily from the tables (attributes derived, floors reused)."""
    return D.daily_deals(fact_of(spark, tables_dir, keep_month=True, keep_minimum=True), dim_product_of(spark, tables_dir))


def deal_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.deal_list(deals_report(spark, tables_dir))


# Names chosen for the dashboard filter job: one brand and one spring quarter.
DASHBOARD_BRAND = "Mầm Xanh"
DASHBOARD_START = _dt.datetime(2026, 3, 1)
DASHBOARD_END = _dt.datetime(2026, 6, 1)


def dashboard_filters(spark: SparkSession, tables_dir: str, brand: str = DASHBOARD_BRAND,
                      start: _dt.datetime = DASHBOARD_START, end: _dt.datetime = DASHBOARD_END) -> DataFrame:
    """Deals of one brand's product names within a time range, flags from the unfiltered data."""
    names = dim_product_of(spark, tables_dir).where(F.col("brand") == brand).select("product_name")
    return D.dashboard_filters(deals_report(spark, tables_dir), names, start, end)


# Semantic layer and reports

def market_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_view_of(spark, tables_dir)


def market_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = market_view_of(spark, tables_dir, needed=["brand", "year", "month", "sale_price", "unit_price", "is_lowest_in_month"])
    return S.market_metrics(view, ["brand", "year", "month"])


def metrics_by_time_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = market_view_of(spark, tables_dir, needed=["scraped_at", "sale_price", "unit_price", "is_lowest_in_month"])
    return S.metrics_by_time_grain(view, "day", "day")


def measures_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.measures_by_product(fact_of(spark, tables_dir))


def price_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = market_view_of(spark, tables_dir, needed=["brand", "sale_price", "unit_price"])
    return R.price_leaderboard(view)


def product_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = market_view_of(spark, tables_dir, needed=["product_name", "sale_price", "unit_price"])
    return R.product_leaderboard(view)


def brand_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.brand_price_trend(market_view_of(spark, tables_dir, needed=["date_day", "brand", "unit_price"]))


def deals_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.deals_per_day(market_view_of(spark, tables_dir, needed=["date_day", "is_lowest_in_month"]))


def deals_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.deals_heatmap(market_view_of(spark, tables_dir, needed=["hour_24", "day_name", "is_lowest_in_month"]))


def deals_heatmap_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly-low observations as an hour-by-weekday grid, one column per weekday."""
    return R.deals_heatmap_grid(market_view_of(spark, tables_dir, needed=["hour_24", "day_name", "is_lowest_in_month"]))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.product_price_history(market_view_of(spark, tables_dir, needed=["product_name", "scraped_at", "unit_price"]))


def product_price_history_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily average unit price per product key, so that products sharing a name keep separate histories."""
    history = R.product_price_history(fact_of(spark, tables_dir, flagged=False).withColumnRenamed("product_key", "product_name"))
    names = dim_product_of(spark, tables_dir).select("product_key", "product_name")
    history = history.withColumnRenamed("product_name", "product_key").join(names, "product_key", "left")
    return history.select("product_key", "day", "product_name", "average_unit_price", "observations")


def brand_monthly_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand and month: observations at their product's monthly low, and how many products those are."""
    rows = S.attach_product(fact_of(spark, tables_dir), dim_product_of(spark, tables_dir))
    low = F.col("is_lowest_in_month")
    return rows.groupBy("brand", F.trunc(F.to_date("scraped_at"), "month").alias("month")).agg(
        F.count_if(low).alias("deals_count"), F.count_distinct(F.when(low, F.col("product_key"))).alias("products_at_low"))


def golden_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.golden_hour_heatmap(market_view_of(spark, tables_dir, needed=["scraped_at", "unit_price"]))


def brand_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.brand_comparison(market_view_of(spark, tables_dir, needed=["brand", "unit_price"]))


def flash_sale_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = market_view_of(spark, tables_dir, needed=["time_slot", "is_flash_sale_frame", "unit_price", "is_lowest_in_month"])
    return R.flash_sale_profile(view)


def product_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.coverage(dim_product_of(spark, tables_dir), fact_of(spark, tables_dir), "product_key",
                      ["product_key", "product_name"])


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.coverage(M.dim_date(prepare(spark)), fact_of(spark, tables_dir), "date_key", ["date_key", "date_day"])


def time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.coverage(M.dim_time(prepare(spark)), fact_of(spark, tables_dir), "time_key", ["time_key", "time_slot"])


# Data tests

def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.dq_not_null(_raw(spark, tables_dir), dim_product_of(spark, tables_dir), fact_of(spark, tables_dir),
                         M.dim_date(spark), M.dim_time(spark))


def dq_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.dq_unique([
        ("dim_product_versions", M.dim_product_versions(gated_staging_of(spark, tables_dir)), "product_key"),
        ("fact", fact_of(spark, tables_dir), "fact_id"),
        ("fact_history", T.fact_history(spark, tables_dir), "fact_id"),
        ("dim_date", M.dim_date(spark), "date_key"),
        ("dim_time", M.dim_time(spark), "time_key"),
    ])


def dq_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.dq_relationships(fact_of(spark, tables_dir), dim_product_of(spark, tables_dir), M.dim_date(spark),
                              M.dim_time(spark))


def dq_positive_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.dq_positive_price(fact_of(spark, tables_dir, flagged=False))


def dq_not_future(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return Q.dq_not_future(fact_of(spark, tables_dir, flagged=False), as_of)


def dq_lowest_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stale monthly-low flags in the existing fact."""
    return Q.dq_lowest_flag(T.fact_history(prepare(spark), tables_dir))


def dq_test_run(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The whole data-test suite over the rebuilt star, failures per test.

    The fact and the product dimension feed fifteen tests, so they are checkpointed once into the
    shared checkpoint folder instead of being recomputed by every test.
    """
    from pricelens.session import work_root

    work_root(prepare(spark))
    raw = _raw(spark, tables_dir)
    staged = G.gated_staging(raw, _control(spark, tables_dir)).checkpoint()
    f = X.fact_from_staging(staged).checkpoint()
    dp = M.dim_product(staged)
    dd, dt = M.dim_date(spark), M.dim_time(spark)
    rel = Q.dq_relationships(f, dp, dd, dt)
    tests = [
        ("not_null_raw_product_id", raw.where(F.col("product_id").isNull())),
        ("not_null_raw_sale_price", raw.where(F.col("sale_price").isNull())),
        ("not_null_dim_product_key", dp.where(F.col("product_key").isNull())),
        ("not_null_fact_id", f.where(F.col("fact_id").isNull())),
        ("not_null_date_key", dd.where(F.col("date_key").isNull())),
        ("not_null_time_key", dt.where(F.col("time_key").isNull())),
        ("unique_product_key", Q.dq_unique([("dim_product", dp, "product_key")])),
        ("unique_fact_id", Q.dq_unique([("fact", f, "fact_id")])),
        ("unique_date_key", Q.dq_unique([("dim_date", dd, "date_key")])),
        ("unique_time_key", Q.dq_unique([("dim_time", dt, "time_key")])),
        ("relationships_product_key", rel.where(F.col("column_name") == "product_key")),
        ("relationships_date_key", rel.where(F.col("column_name") == "date_key")),
        ("relationships_time_key", rel.where(F.col("column_name") == "time_key")),
        ("positive_price", Q.dq_positive_price(f)),
        ("not_future", Q.dq_not_future(f, as_of)),
        ("lowest_flag", Q.dq_lowest_flag(f)),
    ]
    return Q.test_counts(tests)


# Raw-store lookups

def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and latest scrape time of the raw store, the rebuilt fact and the existing fact."""
    def stats(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.max("scraped_at").alias("max_scraped_at")).select(
            F.lit(name).alias("table_name"), "row_count", "max_scraped_at")
    return (
        stats(_raw(spark, tables_dir), "price_events")
        .unionByName(stats(fact_of(spark, tables_dir), "fact"))
        .unionByName(stats(T.fact_history(spark, tables_dir), "fact_history"))
    )


def replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads landed more than once under different ids."""
    raw = _raw(spark, tables_dir)
    first = F.min_by(F.struct("batch_id", "product_id", "scraped_at"), F.col("id"))
    return (
        raw.where(F.col("raw_data").isNotNull())
        .groupBy("raw_data")
        .agg(
            F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"),
            F.min("consumed_at").alias("first_consumed_at"), F.max("consumed_at").alias("last_consumed_at"),
            first.alias("_first"),
        )
        .where(F.col("copies") >= 2)
        .select("first_id", "last_id", "copies", F.col("_first.batch_id").alias("batch_id"),
                F.col("_first.product_id").alias("product_id"), F.col("_first.scraped_at").alias("scraped_at"),
                "first_consumed_at", "last_consumed_at")
    )


def batch_lookup(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    """One batch's raw rows with its control status; by default the batch of the least raw id."""
    raw = _raw(spark, tables_dir)
    control = _control(spark, tables_dir)
    if batch_id is None:
        target = raw.agg(F.min_by("batch_id", "id").alias("_target"))
    else:
        target = spark.range(1).select(F.lit(batch_id).alias("_target"))
    rows = raw.join(target, raw["batch_id"] == target["_target"], "inner")
    status = control.select(F.col("batch_id").alias("_c_batch"), "status", "completed_at")
    return rows.join(status, rows["batch_id"] == status["_c_batch"], "left").select(
        "id", "batch_id", "product_id", "sale_price", "scraped_at", "status", "completed_at"
    )
