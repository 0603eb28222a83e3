"""Price floors, distance above the floor, and the wide deals report at observation grain."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.money import pct_above_floor, pct_above_floor_integer_division
from pricelens.operators.fact import monthly_minimum, with_month
from pricelens.operators.semantic import attach_calendar, attach_product, attach_time

DAILY_DEALS_COLUMNS = [
    "fact_id", "product_name", "brand", "unit", "product_link", "date_day", "day_of_week", "month",
    "hour_of_day", "time_slot", "sale_price", "unit_price", "is_lowest_in_month", "price_above_floor_pct",
    "scraped_at",
]
FLOOR_COLUMNS = ["fact_id", "product_key", "sale_price", "floor_price", "price_above_floor_pct"]


def with_monthly_floor(fact: DataFrame) -> DataFrame:
    """Adds floor_price: the least non-NULL price of the product in the same calendar month.

    A NULL product_key has no floor. If the fact already carries month_min_price (the minimum the
    flag was computed from), that column is reused instead of aggregating again.
    """
    if "month_min_price" in fact.columns:
        withmin = fact
    else:
        rows = with_month(fact) if "month" not in fact.columns else fact
        minima = monthly_minimum(rows.where(F.col("product_key").isNotNull())).select(
            F.col("product_key").alias("_f_key"), F.col("month").alias("_f_month"), "month_min_price"
        )
        cond = (F.col("product_key") == F.col("_f_key")) & F.col("month").eqNullSafe(F.col("_f_month"))
        withmin = rows.join(minima, cond, "left").drop("_f_key", "_f_month")
    return withmin.withColumn(
        "floor_price", F.when(F.col("product_key").isNotNull(), F.col("month_min_price"))
    ).drop("month_min_price")


def with_all_time_floor(fact: DataFrame) -> DataFrame:
    """Adds floor_price: the product's least non-NULL price over all months; NULL for a NULL key."""
    floors = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.min("sale_price").alias("floor_price"))
    )
    return fact.join(floors, "product_key", "left")


def price_above_floor(fact: DataFrame) -> DataFrame:
    """Distance of each price above its product's monthly floor, in percent of the price."""
    return with_monthly_floor(fact).select(
        *FLOOR_COLUMNS[:4], pct_above_floor(F.col("sale_price"), F.col("floor_price")).alias("price_above_floor_pct")
    )


def product_floor(fact: DataFrame) -> DataFrame:
    """Each observation with its product's all-time minimum and the percentage above it."""
    return with_all_time_floor(fact).select(
        *FLOOR_COLUMNS[:4], pct_above_floor(F.col("sale_price"), F.col("floor_price")).alias("price_above_floor_pct")
    )


def price_above_floor_all_time(fact: DataFrame) -> DataFrame:
    """The percentage against the all-time floor with exact decimal division."""
    return product_floor(fact)


def price_above_floor_literal(fact: DataFrame) -> DataFrame:
    """The percentage as integer division against the all-time floor: 0 whenever 0 < floor <= price."""
    return with_all_time_floor(fact).select(
        *FLOOR_COLUMNS[:4],
        pct_above_floor_integer_division(F.col("sale_price"), F.col("floor_price")).alias("price_above_floor_pct"),
    )


def daily_deals(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame | None = None,
                dim_time: DataFrame | None = None, floor_scope: str = "month",
                integer_division: bool = False) -> DataFrame:
    """One row per fact row with product, calendar and time-of-day attributes and its floor distance.

    With ``dim_date``/``dim_time`` the attributes are joined from those tables (the stored star);
    without them they are derived from the scrape time, which matches a calendar covering every
    fact date. ``floor_scope="all_time"`` and ``integer_division=True`` reproduce the legacy report.
    """
    floored = with_monthly_floor(fact) if floor_scope == "month" else with_all_time_floor(fact.drop("month_min_price"))
    pct_fn = pct_above_floor_integer_division if integer_division else pct_above_floor
    withpct = floored.withColumn("price_above_floor_pct", pct_fn(F.col("sale_price"), F.col("floor_price")))
    wide = attach_time(attach_calendar(attach_product(withpct, dim_product), dim_date), dim_time)
    return wide.select(
        "fact_id", "product_name", "brand", "unit", "product_link", "date_day",
        F.col("day_name").alias("day_of_week"), F.col("cal_month").alias("month"),
        F.col("hour_24").alias("hour_of_day"), "time_slot", "sale_price", "unit_price",
        "is_lowest_in_month", "price_above_floor_pct", "scraped_at",
    )


def deal_list(deals: DataFrame) -> DataFrame:
    """Observations at their product's monthly low; all tied rows appear."""
    return deals.where(F.col("is_lowest_in_month"))


def dashboard_filters(deals: DataFrame, names: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Deals rows of the chosen product names within [start, end), filtered after flags and floors.

    ``names`` is a one-column DataFrame of product_name values; the match is exact text.
    """
    chosen = names.select("product_name").where(F.col("product_name").isNotNull()).distinct()
    in_range = (F.col("scraped_at") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("scraped_at") < F.lit(end).cast("timestamp_ntz")
    )
    return deals.where(in_range).join(chosen, "product_name", "left_semi").select(*DAILY_DEALS_COLUMNS)
