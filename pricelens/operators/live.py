"""Rules of the live tables, in forms that combine: the result of all messages follows from results of parts of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.keys import month_start, position_id

LOW_COLUMNS = ["id", "batch_id", "product_id", "product_name", "sale_price", "scraped_at", "month"]
MESSAGE_TIMES = ["batch_id", "kind", "timestamp", "id"]


def priced_messages(decoded: DataFrame) -> DataFrame:
    """Accepted DATA messages with a product, a scrape time and a price above 0."""
    priced = decoded.where("kind = 'DATA' and product_id is not null and scraped_at is not null and sale_price > 0")
    return priced.select(
        position_id(F.col("partition"), F.col("offset")).alias("id"), "batch_id", "product_id", "product_name", "sale_price",
        "scraped_at", month_start(F.col("scraped_at")).alias("month"))


def price_drops(rows: DataFrame) -> DataFrame:
    """Rows priced below all earlier ones of their product and month, with that ``previous_low``; null for the first.

    More rows can only lower an earlier minimum, so a row that isn't a drop among some rows isn't one among more. Drops of
    parts are therefore all that is needed to find the drops of the whole, and a row that comes twice counts once. Days are
    reduced first: what is left of a popular product then is small.
    """
    def below(part: DataFrame, *keys: str | Column) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy("scraped_at", "id").rowsBetween(Window.unboundedPreceding, -1)
        part = part.withColumn("previous_low", F.min("sale_price").over(earlier))
        return part.where("previous_low is null or sale_price < previous_low")

    by_day = below(rows.select(*LOW_COLUMNS), "product_id", F.to_date("scraped_at"))
    return below(by_day, "product_id", "month")


def message_times(messages: DataFrame, wait_seconds: int) -> DataFrame:
    """Messages of each batch up to its deadline, ``wait_seconds`` after the first of them; repeated ones once.

    Takes and returns ``MESSAGE_TIMES``. An earlier first message only moves the deadline forward, so messages after it
    are never needed again.
    """
    messages = messages.select(*MESSAGE_TIMES).distinct()
    firsts = messages.groupBy("batch_id").agg(F.min("timestamp").alias("first_message_at"))
    deadline = F.col("first_message_at") + F.make_dt_interval(secs=F.lit(wait_seconds))
    return messages.join(firsts, "batch_id").where(F.col("timestamp") <= deadline).select(*MESSAGE_TIMES)


def stalled_batches(times: DataFrame, latest: Column, wait_seconds: int) -> DataFrame:
    """Batches without an EOF up to their deadline, where the feed's ``latest`` time is past it."""
    batches = times.groupBy("batch_id").agg(
        F.min("timestamp").alias("first_message_at"), F.count_if(F.col("kind") == "EOF").alias("closed"),
        F.count_if(F.col("kind") == "DATA").alias("data_messages"))
    deadline = F.col("first_message_at") + F.make_dt_interval(secs=F.lit(wait_seconds))
    return batches.where((F.col("closed") == 0) & (latest > deadline)).select("batch_id", "first_message_at", "data_messages")
