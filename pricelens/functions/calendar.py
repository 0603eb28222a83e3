"""Calendar and time-of-day attributes as Column expressions.

The date and time dimensions are generated from these, and the lazy reports use them directly on
the scrape time, which gives the same values as joining a calendar that covers every fact date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.config import FLASH_SALE_HOURS, TIME_SLOTS


def day_name(day: Column, pad: bool = False) -> Column:
    """English weekday name ('Monday'); blank-padded to nine characters with ``pad``."""
    name = F.date_format(day, "EEEE")
    return F.rpad(name, 9, " ") if pad else name


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday (ISO weekday 6 or 7)."""
    return iso_weekday(day) >= 6


def iso_weekday(day: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(day) + 1


def time_slot(hour: Column, slots=TIME_SLOTS) -> Column:
    """Part-of-day label of an hour (0-23)."""
    expr = None
    ordered = sorted(slots, reverse=True)
    for first_hour, label in ordered:
        expr = F.when(hour >= first_hour, F.lit(label)) if expr is None else expr.when(hour >= first_hour, F.lit(label))
    return expr


def is_flash_sale_frame(hour: Column, minute: Column, flash_hours=FLASH_SALE_HOURS) -> Column:
    """True exactly at minute 0 of a flash-sale hour."""
    return hour.isin(list(flash_hours)) & (minute == 0)
