"""Sums and minima of the price fact by day, hour and brand, from which all market measures follow.

Rows can be combined further: a mean needs its sum and its count, so both are kept instead of the mean.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.semantic import MEASURE_NAMES

ROLLUP_KEYS = ["date_day", "hour_24", "brand"]
ROLLUP = T.StructType([
    T.StructField("date_day", T.DateType()), T.StructField("hour_24", T.IntegerType()), T.StructField("brand", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("priced_count", T.LongType()), T.StructField("sale_price_sum", T.LongType()),
    T.StructField("min_sale_price", T.IntegerType()), T.StructField("unit_priced_count", T.LongType()),
    T.StructField("unit_price_sum", T.DecimalType(23, 2)), T.StructField("deals_count", T.LongType()),
])
SUMS = ROLLUP.fields[len(ROLLUP_KEYS):]


def _added_up() -> list[Column]:
    """Each sum over several rows of sums; null where none of them has a value."""
    return [(F.min if f.name == "min_sale_price" else F.sum)(f.name).cast(f.dataType).alias(f.name) for f in SUMS]


def partial_sums(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The rollup of each partition (``month``, ``bucket``) of the fact.

    Rows are first summed by product and hour, so that the join with the brands sees few rows of a frequent product.
    """
    held = ["month", "bucket"]
    by_product = fact.groupBy(*held, "product_key", F.to_date("scraped_at").alias("date_day"), F.hour("scraped_at").alias("hour_24")).agg(
        F.count(F.lit(1)).alias("count"), F.count("sale_price").alias("priced_count"), F.sum("sale_price").alias("sale_price_sum"),
        F.min("sale_price").alias("min_sale_price"), F.count("unit_price").alias("unit_priced_count"),
        F.sum("unit_price").alias("unit_price_sum"), F.count_if("is_lowest_in_month").alias("deals_count"))
    branded = by_product.join(products.select("product_key", "brand"), "product_key", "left")
    return branded.groupBy(*held, *ROLLUP_KEYS).agg(*_added_up())


def combined(sums: DataFrame, dimensions: Iterable[str] = ROLLUP_KEYS) -> DataFrame:
    """Rollup rows put together by some of their keys, or by columns made from them."""
    return sums.groupBy(*dimensions).agg(*_added_up())


def metrics_from_rollup(rollup: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """The five market measures by any dimensions of the rollup, without reading the fact."""
    mean = lambda total, n: F.try_divide(F.col(total).cast("double"), F.col(n))
    means = {"average_sale_price": mean("sale_price_sum", "priced_count"), "average_unit_price": mean("unit_price_sum", "unit_priced_count")}
    dimensions = list(dimensions)
    return combined(rollup, dimensions).select(*dimensions, *(means.get(name, F.col(name)).alias(name) for name in MEASURE_NAMES))
