"""Readers for the stored tables of the price feed, with declared schemas.

Schemas are declared, never inferred, so a scan over many files reads no extra footers and a type
drift in a new file fails loudly instead of silently widening a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEARCH_RESPONSES = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

PRICE_FEED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

PRICE_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sale_price", T.IntegerType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
    T.StructField("consumed_at", T.TimestampNTZType()),
])

CLOSED_BATCHES = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("completed_at", T.TimestampNTZType()),
])

FACT = T.StructType([
    T.StructField("fact_id", T.StringType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("time_key", T.IntegerType()),
    T.StructField("product_key", T.StringType()),
    T.StructField("sale_price", T.IntegerType()),
    T.StructField("pack_quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(13, 2)),
    T.StructField("is_lowest_in_month", T.BooleanType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "search_responses": SEARCH_RESPONSES,
    "price_feed": PRICE_FEED,
    "price_events": PRICE_EVENTS,
    "closed_batches": CLOSED_BATCHES,
    "fact_history": FACT,
}

FACT_COLUMNS = [f.name for f in FACT.fields]


def spread(df: DataFrame) -> DataFrame:
    """Deals rows evenly before CPU-heavy work such as JSON parsing, where the session asks for it.

    A table stored as one large row group scans in one task. Setting ``spark.pricelens.scanPartitions`` deals it into
    so many partitions; unset, as it should be for tables of many splits, scans stay as they are.
    """
    partitions = df.sparkSession.conf.get("spark.pricelens.scanPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of the feed, by name, from a folder of `<name>.parquet` tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_responses")


def price_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_feed")


def price_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_events")


def closed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "closed_batches")


def fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fact_history")
