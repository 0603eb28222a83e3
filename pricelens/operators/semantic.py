"""The semantic layer: the market view over the star and the five named market measures.

A request names measures, dimensions and filters; the view joins only the dimension tables the
request touches, and the measures are built-in aggregates combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import calendar as C

MARKET_VIEW_COLUMNS = [
    "sale_price", "unit_price", "pack_quantity", "is_lowest_in_month", "scraped_at",
    "product_name", "brand", "unit", "product_link",
    "date_day", "year", "month", "day_name", "is_weekend",
    "hour_24", "time_slot", "is_flash_sale_frame",
]
PRODUCT_DIMENSIONS = {"product_name", "brand", "unit", "product_link"}


def mean_of(col: str, sum_type: str) -> Column:
    """Unweighted mean of the non-NULL values as a double, from an exact sum; NULL over no values."""
    return F.try_divide(F.sum(F.col(col).cast(sum_type)).cast("double"), F.count(col))


def measures() -> dict[str, Column]:
    """The five market measures, by name."""
    return {
        "count": F.count(F.lit(1)),
        "average_sale_price": mean_of("sale_price", "long"),
        "min_sale_price": F.min("sale_price"),
        "average_unit_price": mean_of("unit_price", "decimal(23,2)"),
        "deals_count": F.count_if(F.col("is_lowest_in_month")),
    }


MEASURE_NAMES = ["count", "average_sale_price", "min_sale_price", "average_unit_price", "deals_count"]


def attach_product(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Left-joins product attributes on product_key; a NULL key matches nothing."""
    dims = dim_product.select("product_key", "product_name", "brand", "unit", "product_link")
    return fact.join(dims, "product_key", "left")


def attach_calendar(fact: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """Adds date_day, year, cal_month, day, day_name, is_weekend of the scrape date.

    Joined from ``dim_date`` on date_key when given, else derived from scraped_at.
    """
    if dim_date is None:
        day = F.to_date("scraped_at")
        return fact.select(
            "*",
            day.alias("date_day"),
            F.year(day).alias("year"),
            F.month(day).alias("cal_month"),
            F.dayofmonth(day).alias("day"),
            C.day_name(day).alias("day_name"),
            C.is_weekend(day).alias("is_weekend"),
        )
    cal = dim_date.select(
        F.col("date_key").alias("_d_key"), "date_day", "year", F.col("month").alias("cal_month"),
        "day", "day_name", "is_weekend",
    )
    return fact.join(cal, F.col("date_key") == F.col("_d_key"), "left").drop("_d_key")


def attach_time(fact: DataFrame, dim_time: DataFrame | None = None) -> DataFrame:
    """Adds hour_24, minute_val, time_slot, is_flash_sale_frame of the time_key."""
    if dim_time is None:
        hour = F.hour("scraped_at")
        minute = F.minute("scraped_at")
        return fact.select(
            "*",
            hour.alias("hour_24"),
            minute.alias("minute_val"),
            C.time_slot(hour).alias("time_slot"),
            C.is_flash_sale_frame(hour, minute).alias("is_flash_sale_frame"),
        )
    tim = dim_time.select(F.col("time_key").alias("_t_key"), "hour_24", "minute_val", "time_slot", "is_flash_sale_frame")
    return fact.join(tim, F.col("time_key") == F.col("_t_key"), "left").drop("_t_key")


def market_view(fact: DataFrame, dim_product: DataFrame | None, dim_date: DataFrame | None = None,
                dim_time: DataFrame | None = None, needed: Iterable[str] | None = None) -> DataFrame:
    """Every observation with its 17 exposed dimensions, keys hidden.

    ``needed`` limits the view to the columns a request uses, so the product join is skipped
    when no product attribute is asked for.
    """
    cols = list(MARKET_VIEW_COLUMNS if needed is None else needed)
    base = fact.drop("month", "month_min_price")
    if dim_product is not None and PRODUCT_DIMENSIONS.intersection(cols):
        base = attach_product(base, dim_product)
    base = attach_time(attach_calendar(base, dim_date), dim_time).withColumnRenamed("cal_month", "month")
    return base.select(*cols)


def market_metrics(view: DataFrame, dimensions: Iterable[str] = (), measure_names: Iterable[str] | None = None,
                   filters: Column | None = None) -> DataFrame:
    """Named measures by any view dimensions; no dimensions gives one grand-total row."""
    chosen: Mapping[str, Column] = measures()
    names = list(MEASURE_NAMES if measure_names is None else measure_names)
    aggs = [chosen[n].alias(n) for n in names]
    source = view if filters is None else view.where(filters)
    dims = list(dimensions)
    if not dims:
        return source.agg(*aggs)
    return source.groupBy(*dims).agg(*aggs).select(*dims, *names)


TIME_GRAINS = {
    "day": lambda: F.to_date("scraped_at"),
    "week": lambda: F.to_date(F.date_trunc("week", "scraped_at")),
    "month": lambda: F.trunc(F.to_date("scraped_at"), "month"),
    "hour_of_day": lambda: F.hour("scraped_at"),
    "day_of_week": lambda: C.iso_weekday(F.to_date("scraped_at")),
}


def metrics_by_time_grain(view: DataFrame, grain: str = "day", alias: str = "day",
                          measure_names: Iterable[str] | None = None) -> DataFrame:
    """Measures bucketed by a grain of the scrape time (day, week, month, hour_of_day, day_of_week)."""
    bucketed = view.withColumn(alias, TIME_GRAINS[grain]())
    return market_metrics(bucketed, [alias], measure_names)
