"""Typed staging view over the raw store, and the batch gate in front of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.config import DEFAULT_PACK_QUANTITY, DONE_STATUS
from pricelens.functions import json as J
from pricelens.sources.tables import spread

STAGING_COLUMNS = [
    "event_id", "product_id", "product_name", "brand", "unit", "pack_quantity",
    "product_link", "sale_price", "scraped_at", "consumed_at",
]


def staging_prices(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw row, no filter: the id renamed to event_id, attributes read from the payload.

    brand, unit and product_link come from the stored JSON (a string as its text, a number
    as it is written there, another value as its JSON text, absent or null as NULL). pack_quantity is the payload's pack_quantity when it is a
    JSON integer or text of ASCII digits that fits an int, else 1. A payload that is not a JSON
    object gives NULL attributes and quantity 1. Columns named in ``keep`` are carried through.

    The payload is parsed once into a Variant column and each key is extracted once into its own
    column; later expressions read those columns, so no branch re-parses the text.
    """
    parsed = raw.select("*", J.parse(F.col("raw_data")).alias("_doc"))
    keys = ("pack_quantity", "brand", "unit", "product_link")
    fields = parsed.select("*", *[J.field(F.col("_doc"), k).alias(f"_f_{k}") for k in keys])
    texts = ("brand", "unit", "product_link")
    fields = fields.select("*", J.with_quoted_numbers(F.col("raw_data"), *(F.col(f"_f_{k}") for k in texts)).alias("_quoted"))
    brand, unit, link = (J.text_as_written(F.col(f"_f_{k}"), F.col("_quoted"), k).alias(k) for k in texts)
    quantity = J.strict_int(F.col("_f_pack_quantity"), allow_signed_text=False)
    return fields.select(
        F.col("id").alias("event_id"),
        "product_id",
        "product_name",
        brand,
        unit,
        F.coalesce(quantity, F.lit(DEFAULT_PACK_QUANTITY)).alias("pack_quantity"),
        link,
        "sale_price",
        "scraped_at",
        "consumed_at",
        *keep,
    )


def done_batches(control: DataFrame) -> DataFrame:
    """batch_id of every batch whose control status is exactly DONE."""
    return control.where(F.col("status") == DONE_STATUS).select("batch_id")


def batch_gate(raw: DataFrame, control: DataFrame) -> DataFrame:
    """Raw rows of DONE batches only, all columns unchanged.

    A semi join never duplicates a raw row, even if a batch had two control rows. The control side
    is one row per batch; Spark broadcasts it when its measured size is under the broadcast limit
    and shuffles both sides otherwise.
    """
    return raw.join(done_batches(control), "batch_id", "left_semi").select(*raw.columns)


def open_batches(raw: DataFrame, control: DataFrame) -> DataFrame:
    """Raw batches with no DONE control row (NULL batch_id as one group), with their time span."""
    done = done_batches(control).withColumn("_done", F.lit(True))
    status = control.groupBy("batch_id").agg(F.max("status").alias("status"))
    per_batch = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
    return (
        per_batch.join(done, "batch_id", "left_anti")
        .join(status, "batch_id", "left")
        .select("batch_id", "raw_rows", "status", "first_scraped_at", "last_scraped_at")
    )


def gated_staging(raw: DataFrame, control: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows of DONE batches: the input of the dimensions and the fact.

    ``keep`` may name staging columns or extra raw columns (such as batch_id) to carry along.
    """
    extra = tuple(c for c in keep if c not in STAGING_COLUMNS)
    return staging_prices(batch_gate(spread(raw), control), keep=extra)
