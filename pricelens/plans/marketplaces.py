"""Offers of several marketplaces in one stored star: a fact of prices and a dimension of platforms.

Marketplaces answer in layouts of their own. Each product is one marketplace's: the same id elsewhere is another
product, with monthly lows of its own.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.config import PLATFORM_BASE_URLS
from pricelens.functions.keys import month_start
from pricelens.functions.money import unit_price
from pricelens.operators import fact as X
from pricelens.operators import offers as O
from pricelens.plans.snapshots import SnapshotTable
from pricelens.session import prepare

OFFER_FACT = T.StructType([
    T.StructField("batch_id", T.StringType()), T.StructField("platform", T.StringType()), T.StructField("keyword", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("item_pos", T.IntegerType()), T.StructField("product_id", T.StringType()),
    T.StructField("sale_price", T.IntegerType()), T.StructField("pack_quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(13, 2)), T.StructField("is_lowest_in_month", T.BooleanType()),
])


def offer_fact(offers: DataFrame) -> DataFrame:
    """Normalised offers with unit price, month, and whether they are the month's lowest of their platform's product."""
    rows = offers.select(
        "*", unit_price(F.col("sale_price"), F.col("pack_quantity")).alias("unit_price"), month_start(F.col("fetched_at")).alias("month"),
        F.struct("platform", "product_id").alias("product_key"))
    return X.flag_lowest_in_month(rows).select(*OFFER_FACT.fieldNames(), "month")


def dim_platform(responses: DataFrame, base_urls: Mapping[str, str] = PLATFORM_BASE_URLS) -> DataFrame:
    """One row per platform: where its links start, its responses, those that failed, and when the first and last came."""
    urls = responses.sparkSession.createDataFrame([*base_urls.items()], "platform string, base_url string")
    seen = O.unique_responses(responses).groupBy("platform").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(~F.col("status_code").eqNullSafe(200)).alias("failed_responses"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    return seen.join(F.broadcast(urls), "platform", "left").select(
        "platform", "base_url", "responses", "failed_responses", "first_fetched_at", "last_fetched_at")


@dataclass(frozen=True)
class MarketplaceStar:
    """The stored star of offers under one folder."""

    root: str

    @property
    def fact_table(self) -> SnapshotTable:
        return SnapshotTable(f"{self.root}/fact_offers", key="product_id", by=("month",))

    @property
    def platform_path(self) -> str:
        return f"{self.root}/dim_platform"

    def load(self, spark: SparkSession, responses: DataFrame, layouts: Mapping[str, O.ResponseLayout]) -> None:
        """Builds both tables from landed responses; ``layouts`` names platforms that don't use the default layout.

        Responses and items that can't be read are left out of the fact.
        """
        prepare(spark)
        self.fact_table.write(spark, offer_fact(O.offers_normalize(responses, layouts=layouts)))
        dim_platform(responses).write.mode("overwrite").parquet(self.platform_path)

    def fact(self, spark: SparkSession) -> DataFrame:
        return self.fact_table.read(spark, OFFER_FACT)

    def platforms(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.platform_path)
