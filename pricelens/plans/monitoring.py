"""Jobs over a folder of stored tables that watch prices and feed whole dashboards."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.config import TIME_SLOTS
from pricelens.operators import dashboard as B
from pricelens.operators import messages as Msg
from pricelens.operators import monitoring as N
from pricelens.operators.offers import offers_normalize
from pricelens.plans import star
from pricelens.session import prepare
from pricelens.sources import tables as T

EVENING = TIME_SLOTS[-1][1]


def price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price change log of every product."""
    return N.price_periods(star.fact_of(spark, tables_dir, flagged=False))


def wait_or_buy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether waiting a week pays, for each product."""
    return N.wait_or_buy(star.fact_of(spark, tables_dir, flagged=False))


def sale_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether products are cheaper on double days and in mid-month than on other days."""
    return N.sale_cycle(star.fact_of(spark, tables_dir))


def price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose unit price is far from what their product usually costs."""
    return N.price_anomalies(star.fact_of(spark, tables_dir, flagged=False))


def platform_price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where another marketplace sells the same product cheaper per unit."""
    return N.platform_price_gaps(offers_normalize(T.search_responses(prepare(spark), tables_dir)))


def sale_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best hour of day to remind shoppers of each product."""
    return N.sale_reminders(star.fact_of(spark, tables_dir), star.dim_product_of(spark, tables_dir))


def missed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled collection runs that left no batch."""
    raw, control = T.price_events(prepare(spark), tables_dir), T.closed_batches(spark, tables_dir)
    return N.missed_runs(raw.select("batch_id").union(control.select("batch_id")))


def alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message with all low-price alerts of each batch."""
    return N.alert_digest(Msg.deal_alerts(Msg.decode(T.price_feed(prepare(spark), tables_dir))))


def dashboard_refresh(spark: SparkSession, tables_dir: str, brand: str = star.DASHBOARD_BRAND,
                      start: _dt.datetime = star.DASHBOARD_START, end: _dt.datetime = star.DASHBOARD_END) -> DataFrame:
    """The data of every chart, for one brand's product names within a time range."""
    names = star.dim_product_of(spark, tables_dir).where(F.col("brand") == brand).select("product_name").distinct()
    view = star.market_view_of(spark, tables_dir, needed=[
        "scraped_at", "product_name", "brand", "date_day", "hour_24", "day_name", "sale_price", "unit_price", "is_lowest_in_month"])
    at = F.col("scraped_at")
    inside = (at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz"))
    return B.dashboard_charts(view.where(inside).join(names, "product_name", "left_semi"))


def filtered_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market measures of weekend evenings, by brand and over all brands."""
    view = star.market_view_of(spark, tables_dir, needed=[
        "brand", "is_weekend", "time_slot", "sale_price", "unit_price", "is_lowest_in_month"])
    return B.metrics_with_total(view, "brand", F.col("is_weekend") & (F.col("time_slot") == EVENING))


def metrics_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market measures by week, month, hour of day and weekday."""
    return B.metrics_by_period(star.market_view_of(spark, tables_dir, needed=["scraped_at", "sale_price", "unit_price", "is_lowest_in_month"]))
