"""Data of whole dashboards: every chart at once, all time groupings, and filtered measures with a grand total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import calendar as C
from pricelens.operators.semantic import MEASURE_NAMES, market_metrics, measures


def dashboard_charts(view: DataFrame) -> DataFrame:
    """The points of every chart over one selection of observations: ``chart``, ``x``, ``series``, ``value``.

    Each row goes to its point in every chart, so that a single aggregation serves all of them.
    """
    text = lambda c: F.col(c).cast("string")
    points = {
        "leaderboard": (text("product_name"), F.lit(None).cast("string")),
        "price_trend": (text("date_day"), text("brand")),
        "price_history": (text("date_day"), text("product_name")),
        "deals": (text("date_day"), F.lit(None).cast("string")),
        "deals_heatmap": (text("hour_24"), text("day_name")),
        "golden_hours": (text("hour_24"), text("day_name")),
    }
    point = F.explode(F.array(*(F.struct(F.lit(c).alias("chart"), x.alias("x"), s.alias("series")) for c, (x, s) in points.items())))
    rows = view.select(point.alias("point"), "sale_price", "unit_price", "is_lowest_in_month").select("point.*", "sale_price", "unit_price", "is_lowest_in_month")
    chosen = {**measures(), "min_unit_price": F.min("unit_price")}
    measured = rows.groupBy("chart", "x", "series").agg(*(m.alias(name) for name, m in chosen.items()))

    def value(measure: str, series: Column = F.col("series")) -> Column:
        return F.struct(series.alias("series"), F.col(measure).cast("double").alias("value"))

    board = F.array(*(value(m, F.lit(m)) for m in ("min_sale_price", "average_unit_price", "average_sale_price")))
    values = F.when(F.col("chart") == "leaderboard", board).when(
        F.col("chart").isin("price_trend", "price_history"), F.array(value("average_unit_price"))).when(
        F.col("chart") == "golden_hours", F.array(value("min_unit_price"))).otherwise(F.array(value("deals_count")))
    return measured.select("chart", "x", F.explode(values).alias("point")).select("chart", "x", "point.*")


def metrics_by_period(view: DataFrame) -> DataFrame:
    """The market measures by week, month, hour of day and ISO weekday, from one pass over the view."""
    day = F.to_date("scraped_at")
    buckets = {"week": F.trunc(day, "week"), "month": F.trunc(day, "month"), "hour": F.hour("scraped_at"), "weekday": C.iso_weekday(day)}
    period = F.explode(F.array(*(F.struct(F.lit(g).alias("grain"), b.cast("string").alias("bucket")) for g, b in buckets.items())))
    return market_metrics(view.select("*", period.alias("period")).select("*", "period.*"), ["grain", "bucket"])


def metrics_with_total(view: DataFrame, dimension: str, filters: Column) -> DataFrame:
    """The market measures of the filtered rows by one dimension, and one row over all of them, from one pass over the view."""
    chosen = measures()
    found = view.where(filters).rollup(dimension).agg(
        (F.grouping(dimension) == 1).alias("is_total"), *(chosen[name].alias(name) for name in MEASURE_NAMES))
    found = found.select("is_total", dimension, *MEASURE_NAMES)
    # Without rows a rollup has no total either. This one counts nothing, so it gives way to a real one.
    none = [F.lit(0 if name in ("count", "deals_count") else None).alias(name) for name in MEASURE_NAMES]
    empty = view.sparkSession.range(1).select(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias(dimension), *none)
    return found.union(empty).groupBy("is_total", dimension).agg(*(F.max(name).alias(name) for name in MEASURE_NAMES))
