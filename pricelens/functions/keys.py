"""Surrogate and foreign keys of the price fact, computed from the observation itself."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.config import POSITION_PARTITION_FACTOR, TIMESTAMP_TEXT_FORMAT


def timestamp_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a timestamp."""
    return F.date_format(ts, TIMESTAMP_TEXT_FORMAT)


def fact_id(event_id: Column, scraped_at: Column) -> Column:
    """Lower-case hex MD5 of the event id in decimal followed by the scrape time text.

    A NULL scrape time contributes nothing, so the id alone is hashed.
    """
    return F.md5(F.concat_ws("", event_id.cast("string"), timestamp_text(scraped_at)))


def date_key(ts: Column) -> Column:
    """yyyyMMdd of a timestamp or date, as an int."""
    return F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)


def time_key(ts: Column) -> Column:
    """hour * 100 + minute of a timestamp, as an int."""
    return F.hour(ts) * 100 + F.minute(ts)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def position_id(partition: Column, offset: Column) -> Column:
    """Landing id derived from a message's source position: partition * 2^48 + offset + 1."""
    return partition.cast("long") * F.lit(POSITION_PARTITION_FACTOR) + offset.cast("long") + F.lit(1)
