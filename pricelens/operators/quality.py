"""Data tests of the raw store and the star. Each returns the violating rows; empty is a pass."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.config import DEFAULT_AS_OF
from pricelens.operators.fact import monthly_minimum, with_month


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _nulls(df: DataFrame, table: str, column: str, ref=None) -> DataFrame:
    row_ref = F.lit(None).cast("string") if ref is None else F.col(ref).cast("string")
    return df.where(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), row_ref.alias("row_ref")
    )


def dq_not_null(raw: DataFrame, dim_product: DataFrame, fact: DataFrame, dim_date: DataFrame,
                dim_time: DataFrame, raw_name: str = "price_events") -> DataFrame:
    """NULL raw product_id or sale_price (row_ref = raw id), and NULL keys of the star tables."""
    return _union_all([
        _nulls(raw, raw_name, "product_id", "id"),
        _nulls(raw, raw_name, "sale_price", "id"),
        _nulls(dim_product, "dim_product", "product_key"),
        _nulls(fact, "fact", "fact_id"),
        _nulls(dim_date, "dim_date", "date_key"),
        _nulls(dim_time, "dim_time", "time_key"),
    ])


def _repeats(df: DataFrame, table: str, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(table).alias("table_name"), F.col(column).cast("string").alias("key_value"), "n")
    )


def dq_unique(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-NULL key values occurring more than once, per (table name, table, key column)."""
    return _union_all([_repeats(df, name, col) for name, df, col in tables])


def _orphans(fact: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    keys = parent.select(key).where(F.col(key).isNotNull())
    return (
        fact.where(F.col(key).isNotNull())
        .join(keys, key, "left_anti")
        .select("fact_id", F.lit(key).alias("column_name"), F.col(key).cast("string").alias("key_value"))
    )


def dq_relationships(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Non-NULL fact keys absent from their dimension, one row per fact row and key."""
    return _union_all([
        _orphans(fact, dim_product, "product_key"),
        _orphans(fact, dim_date, "date_key"),
        _orphans(fact, dim_time, "time_key"),
    ])


def dq_positive_price(fact: DataFrame) -> DataFrame:
    """Observations priced zero or below; a NULL price passes."""
    return fact.where(F.col("sale_price") <= 0).select("fact_id", "sale_price")


def dq_not_future(fact: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Observations stamped strictly after the check time; a NULL time passes."""
    return fact.where(F.col("scraped_at") > F.lit(as_of).cast("timestamp_ntz")).select("fact_id", "scraped_at")


def dq_lowest_flag(fact: DataFrame) -> DataFrame:
    """Flagged rows priced above the true minimum of their product and month (missing flags pass)."""
    rows = with_month(fact).where(F.col("product_key").isNotNull())
    minima = monthly_minimum(rows).select(
        F.col("product_key").alias("_k"), F.col("month").alias("_m"), F.col("month_min_price").alias("real_min_price")
    )
    cond = (F.col("product_key") == F.col("_k")) & F.col("month").eqNullSafe(F.col("_m"))
    return (
        rows.where(F.col("is_lowest_in_month"))
        .join(minima, cond, "inner")
        .where(F.col("sale_price") > F.col("real_min_price"))
        .select("fact_id", "sale_price", "real_min_price")
    )


def test_counts(tests: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named test: failures = rows the test returned; passed = no failures.

    Each test is counted by a global aggregate; the per-test rows are unioned into one small table.
    """
    counted = [df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")
               for name, df in tests]
    return _union_all(counted).withColumn("passed", F.col("failures") == 0)
