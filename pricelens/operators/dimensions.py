"""Product, date and time dimensions of the price star."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.config import CALENDAR_END, CALENDAR_START, FLASH_SALE_HOURS, TIME_SLOTS
from pricelens.functions import calendar as C
from pricelens.functions.keys import date_key, fact_id

PRODUCT_ATTRIBUTES = ["product_name", "brand", "unit", "product_link"]
DIM_PRODUCT_COLUMNS = ["product_key", *PRODUCT_ATTRIBUTES]
DIM_DATE_COLUMNS = ["date_key", "date_day", "year", "month", "day", "day_name", "is_weekend"]
DIM_TIME_COLUMNS = ["time_key", "hour_24", "minute_val", "time_slot", "is_flash_sale_frame"]


def dim_product(staging: DataFrame) -> DataFrame:
    """One row per product_id (NULL as one key) with the attributes of its latest observation.

    Latest means the greatest scraped_at, ties broken by the greatest event_id; a NULL scrape time
    ranks lowest. ``max_by`` is a partial aggregate, so a product holding a large share of the rows
    is combined map-side and never lands in one task whole.
    """
    latest = F.max_by(F.struct(*PRODUCT_ATTRIBUTES), F.struct("scraped_at", "event_id"))
    return (
        staging.groupBy("product_id")
        .agg(latest.alias("_latest"))
        .select(F.col("product_id").alias("product_key"), *[F.col("_latest")[a].alias(a) for a in PRODUCT_ATTRIBUTES])
    )


def dim_product_with_version(staging: DataFrame) -> DataFrame:
    """dim_product plus the (scraped_at, event_id) of the row it was taken from, for later merges."""
    version = F.struct("scraped_at", "event_id")
    latest = F.max_by(F.struct(*PRODUCT_ATTRIBUTES, version.alias("_version")), version)
    return staging.groupBy("product_id").agg(latest.alias("_latest")).select(
        F.col("product_id").alias("product_key"),
        *[F.col("_latest")[a].alias(a) for a in PRODUCT_ATTRIBUTES],
        F.col("_latest")["_version"].alias("_version"),
    )


def latest_products(products: DataFrame) -> DataFrame:
    """Of several rows for a product from ``dim_product_with_version``, the one with the latest version."""
    latest = F.max_by(F.struct(*PRODUCT_ATTRIBUTES, "_version"), F.col("_version"))
    return products.groupBy("product_key").agg(latest.alias("_latest")).select("product_key", "_latest.*")


def dim_product_versions(staging: DataFrame) -> DataFrame:
    """Every distinct (product_id, name, brand, unit, link) tuple, product_id as product_key."""
    return staging.select(F.col("product_id").alias("product_key"), *PRODUCT_ATTRIBUTES).distinct()


def latest_among(staging: DataFrame, facts: DataFrame) -> DataFrame:
    """Each product's latest observation among those with a ``fact_id`` in ``facts``, as a staging row for the dimension.

    Observations meet the facts with a digest of their attributes instead of the long texts, which join the latest ones only.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct(*PRODUCT_ATTRIBUTES)))).alias("digest")
    seen = staging.select("product_id", "scraped_at", "event_id", digest, fact_id(F.col("event_id"), F.col("scraped_at")).alias("fact_id"))
    latest = seen.join(facts, "fact_id", "left_semi").groupBy("product_id").agg(F.max(F.struct("scraped_at", "event_id", "digest")).alias("latest"))
    texts = dim_product_versions(staging).select("*", digest)
    same = F.col("product_id").eqNullSafe(F.col("product_key")) & (F.col("latest.digest") == F.col("digest"))
    return latest.join(texts, same).select("product_id", *PRODUCT_ATTRIBUTES, "latest.scraped_at", "latest.event_id")


def _calendar_rows(days: DataFrame, pad_day_name: bool) -> DataFrame:
    day = F.col("date_day")
    return days.select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        C.day_name(day, pad=pad_day_name).alias("day_name"),
        C.is_weekend(day).alias("is_weekend"),
    )


def dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END,
             pad_day_name: bool = False) -> DataFrame:
    """One row per day from start to end inclusive (1,096 rows for the default 2024-2026)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_day")
    )
    return _calendar_rows(days, pad_day_name)


def dim_date_covering(fact: DataFrame, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END,
                      pad_day_name: bool = False) -> DataFrame:
    """The default calendar widened to cover every fact date.

    The bounds come from one global min/max aggregate over the fact; the calendar itself is one row
    per day of that span, so its size is set by the span of dates, not by the number of facts.
    """
    bounds = fact.agg(F.min(F.to_date("scraped_at")).alias("lo"), F.max(F.to_date("scraped_at")).alias("hi"))
    span = bounds.select(
        F.explode(
            F.sequence(
                F.least(F.lit(start), F.coalesce("lo", F.lit(start))),
                F.greatest(F.lit(end), F.coalesce("hi", F.lit(end))),
                F.expr("interval 1 day"),
            )
        ).alias("date_day")
    )
    return _calendar_rows(span, pad_day_name)


def dim_time(spark: SparkSession, flash_hours=FLASH_SALE_HOURS, slots=TIME_SLOTS) -> DataFrame:
    """One row per minute of the day (1,440 rows): time_key = hour * 100 + minute."""
    minute_of_day = F.col("id")
    hour = F.floor(minute_of_day / 60).cast("int")
    minute = (minute_of_day % 60).cast("int")
    return spark.range(0, 24 * 60, 1, 1).select(
        (hour * 100 + minute).alias("time_key"),
        hour.alias("hour_24"),
        minute.alias("minute_val"),
        C.time_slot(hour, slots).alias("time_slot"),
        C.is_flash_sale_frame(hour, minute, flash_hours).alias("is_flash_sale_frame"),
    )
