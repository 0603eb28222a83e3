"""The analytical reports behind the dashboards, each a grouped aggregate over the market view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import calendar as C
from pricelens.operators.semantic import market_metrics, mean_of

LEADERBOARD_MEASURES = ["min_sale_price", "average_unit_price", "average_sale_price"]


def price_leaderboard(view: DataFrame) -> DataFrame:
    """Per brand: lowest sale price, average unit price, average sale price; cheapest per unit first."""
    board = market_metrics(view, ["brand"], LEADERBOARD_MEASURES)
    return board.orderBy(F.col("average_unit_price").asc_nulls_last(), F.col("brand").asc_nulls_last())


def product_leaderboard(view: DataFrame) -> DataFrame:
    """Per product name: lowest sale price, average unit price, average sale price."""
    board = market_metrics(view, ["product_name"], LEADERBOARD_MEASURES)
    return board.orderBy(F.col("average_unit_price").asc_nulls_last(), F.col("product_name").asc_nulls_last())


def brand_price_trend(view: DataFrame) -> DataFrame:
    """Daily average unit price per brand."""
    return market_metrics(view, ["date_day", "brand"], ["average_unit_price"])


def deals_per_day(view: DataFrame) -> DataFrame:
    """Monthly-low observations and all observations per day."""
    return market_metrics(view, ["date_day"], ["deals_count", "count"]).withColumnRenamed("count", "observations")


def deals_heatmap(view: DataFrame) -> DataFrame:
    """Monthly-low observations by hour of day and weekday name."""
    return market_metrics(view, ["hour_24", "day_name"], ["deals_count"])


def deals_heatmap_grid(view: DataFrame) -> DataFrame:
    """The heat map as a grid: one row per hour, one column per weekday (Monday..Sunday)."""
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    return (
        view.groupBy("hour_24").pivot("day_name", days)
        .agg(F.count_if(F.col("is_lowest_in_month")))
        .orderBy("hour_24")
    )


def product_price_history(view: DataFrame) -> DataFrame:
    """Daily average unit price and observation count per product name."""
    return (
        view.withColumn("day", F.to_date("scraped_at"))
        .groupBy("product_name", "day")
        .agg(mean_of("unit_price", "decimal(23,2)").alias("average_unit_price"), F.count(F.lit(1)).alias("observations"))
    )


def golden_hour_heatmap(view: DataFrame) -> DataFrame:
    """Lowest unit price and observation count by hour of day and ISO weekday."""
    return (
        view.select(
            F.hour("scraped_at").alias("hour"),
            C.iso_weekday(F.to_date("scraped_at")).alias("weekday"),
            "unit_price",
        )
        .groupBy("hour", "weekday")
        .agg(F.min("unit_price").alias("min_unit_price"), F.count(F.lit(1)).alias("observations"))
    )


def brand_comparison(view: DataFrame) -> DataFrame:
    """Average unit price and observation count per brand."""
    return market_metrics(view, ["brand"], ["average_unit_price", "count"]).withColumnRenamed("count", "observations")


def flash_sale_profile(view: DataFrame) -> DataFrame:
    """Rows, average unit price and deals by part of day and flash-sale minute."""
    return market_metrics(view, ["time_slot", "is_flash_sale_frame"], ["count", "average_unit_price", "deals_count"])


def measures_by_product(fact: DataFrame) -> DataFrame:
    """The five measures per product key, straight from the fact (no join needed)."""
    return market_metrics(fact, ["product_key"])


def coverage(dim: DataFrame, fact: DataFrame, key: str, dim_columns: list[str]) -> DataFrame:
    """Every dimension member with its observation and deal counts; members with none get 0.

    The fact is aggregated by key first (map-side combined), so the join is dimension-sized.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("observations"), F.count_if(F.col("is_lowest_in_month")).alias("deals_count")
    )
    return dim.join(counts, key, "left").select(
        *dim_columns,
        F.coalesce("observations", F.lit(0)).cast("long").alias("observations"),
        F.coalesce("deals_count", F.lit(0)).cast("long").alias("deals_count"),
    )
