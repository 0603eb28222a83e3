"""The price fact: one row per admitted observation, with keys, unit price and the monthly-low flag.

The flag compares each sale price with the least price of the same product and calendar month.
It is computed as a grouped minimum joined back to the rows, not as a window: the aggregate is
combined map-side, so a product holding a large share of all rows never sits in one task, and
the minima table (products x months) is small enough for Spark to broadcast once AQE has measured
it; when it is not, the join shuffles and AQE splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import keys as K
from pricelens.functions.money import unit_price
from pricelens.operators.staging import gated_staging
from pricelens.sources.tables import FACT_COLUMNS

GROUP_KEYS = ("product_key", "month")


def fact_rows(staging: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keys and unit price of each staging row; no flag yet. Adds the ``month`` grouping column."""
    ts = F.col("scraped_at")
    return staging.select(
        K.fact_id(F.col("event_id"), ts).alias("fact_id"),
        K.date_key(ts).alias("date_key"),
        K.time_key(ts).alias("time_key"),
        F.col("product_id").alias("product_key"),
        "sale_price",
        "pack_quantity",
        unit_price(F.col("sale_price"), F.col("pack_quantity")).alias("unit_price"),
        ts,
        K.month_start(ts).alias("month"),
        *keep,
    )


def monthly_minimum(rows: DataFrame) -> DataFrame:
    """Least non-NULL sale_price and row count per (product_key, month); NULL keys form groups."""
    return rows.groupBy(*GROUP_KEYS).agg(
        F.min("sale_price").alias("month_min_price"),
        F.count(F.lit(1)).alias("month_rows"),
    )


def with_monthly_minimum(rows: DataFrame, minima: DataFrame | None = None) -> DataFrame:
    """Attach month_min_price to every row, matching NULL keys to NULL keys."""
    minima = monthly_minimum(rows) if minima is None else minima
    m = minima.select(
        F.col("product_key").alias("_m_product_key"),
        F.col("month").alias("_m_month"),
        "month_min_price",
    )
    cond = F.col("product_key").eqNullSafe(F.col("_m_product_key")) & F.col("month").eqNullSafe(F.col("_m_month"))
    return rows.join(m, cond, "left").drop("_m_product_key", "_m_month")


def lowest_in_month_flag(sale_price: str = "sale_price", minimum: str = "month_min_price"):
    """True when the price equals its group's minimum; a NULL price is False."""
    return F.coalesce(F.col(sale_price) == F.col(minimum), F.lit(False))


def flag_lowest_in_month(rows: DataFrame, minima: DataFrame | None = None, keep_minimum: bool = False) -> DataFrame:
    """Rows with is_lowest_in_month recomputed over all rows of their product and month."""
    flagged = with_monthly_minimum(rows.drop("is_lowest_in_month"), minima).withColumn(
        "is_lowest_in_month", lowest_in_month_flag()
    )
    return flagged if keep_minimum else flagged.drop("month_min_price")


def with_undercut(rows: DataFrame) -> DataFrame:
    """Adds ``undercut_in``: the first merge (``merged_in``) with a lower price of the same product and month, or NULL.

    After any merge, the rows at their monthly low are those that no merge so far has undercut. So one pass tells the
    flags of every merge. Only distinct prices of a product and month are put in order, each with its first merge.
    """
    prices = rows.where("sale_price is not null").groupBy(*GROUP_KEYS, "sale_price").agg(F.min("merged_in").alias("first"))
    lower = Window.partitionBy(*GROUP_KEYS).orderBy("sale_price").rowsBetween(Window.unboundedPreceding, -1)
    keys = (*GROUP_KEYS, "sale_price")
    undercut = prices.select(*(F.col(k).alias(f"_u_{k}") for k in keys), F.min("first").over(lower).alias("undercut_in")).where("undercut_in is not null")
    same = [F.col(k).eqNullSafe(F.col(f"_u_{k}")) for k in GROUP_KEYS] + [F.col("sale_price") == F.col("_u_sale_price")]
    return rows.join(undercut, same, "left").drop(*(f"_u_{k}" for k in keys))


def with_month(fact: DataFrame) -> DataFrame:
    """A stored fact with its ``month`` grouping column derived from scraped_at."""
    return fact.withColumn("month", K.month_start(F.col("scraped_at")))


def fact_from_staging(staging: DataFrame, keep: tuple[str, ...] = (), keep_month: bool = False,
                      keep_minimum: bool = False, flagged: bool = True) -> DataFrame:
    """The fact of a set of staging rows, flags computed over exactly those rows.

    Without ``flagged`` the fact has no is_lowest_in_month column, which saves the monthly minimum and its join.
    """
    if not flagged:
        month = ["month"] if keep_month else []
        return fact_rows(staging, keep=keep).select(*(c for c in FACT_COLUMNS if c != "is_lowest_in_month"), *month, *keep)
    flagged = flag_lowest_in_month(fact_rows(staging, keep=keep), keep_minimum=keep_minimum)
    extra = (["month"] if keep_month else []) + (["month_min_price"] if keep_minimum else []) + list(keep)
    return flagged.select(*FACT_COLUMNS, *extra)


def build_fact(raw: DataFrame, control: DataFrame, keep: tuple[str, ...] = (), keep_month: bool = False,
               keep_minimum: bool = False, flagged: bool = True) -> DataFrame:
    """The fact a full refresh builds: one row per raw row of a DONE batch, replays included."""
    return fact_from_staging(gated_staging(raw, control, keep=keep), keep=keep, keep_month=keep_month,
                             keep_minimum=keep_minimum, flagged=flagged)


def monthly_min_price(fact: DataFrame) -> DataFrame:
    """Least sale price and observation count per non-NULL product and calendar month."""
    return (
        monthly_minimum(with_month(fact).where(F.col("product_key").isNotNull()))
        .select("product_key", "month", F.col("month_min_price").alias("min_sale_price"),
                F.col("month_rows").alias("observations"))
    )


def lowest_in_month(fact: DataFrame) -> DataFrame:
    """A stored fact with its monthly-low flags recomputed; stored flags are ignored."""
    return flag_lowest_in_month(with_month(fact)).select(
        "fact_id", "product_key", "sale_price", "scraped_at", "is_lowest_in_month"
    )


def fact_keys(staging: DataFrame) -> DataFrame:
    """Surrogate and foreign keys of every staging row, computed without lookups."""
    return fact_rows(staging, keep=("event_id",)).select("event_id", "fact_id", "date_key", "time_key", "product_key")


def unit_prices(staging: DataFrame) -> DataFrame:
    """Exact unit price of every staging row."""
    return staging.select(
        "event_id", "sale_price", "pack_quantity",
        unit_price(F.col("sale_price"), F.col("pack_quantity")).alias("unit_price"),
    )
