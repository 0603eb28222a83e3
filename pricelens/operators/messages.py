"""Messages on the price topic: building DATA and EOF messages, and decoding and routing them.

The topic carries UTF-8 JSON, a tagged union on `type`. Decoding goes through Spark's Variant
type once per message, so key presence, JSON nulls and integer-versus-text are all exact, and a
bad message becomes a quarantined row with a reason instead of an exception.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.config import ALERT_THRESHOLD, DONE_STATUS, TIMESTAMP_TEXT_FORMAT
from pricelens.functions import json as J
from pricelens.functions.keys import position_id, timestamp_text
from pricelens.functions.text import alert_text
from pricelens.operators.offers import OFFER_COLUMNS
from pricelens.sources.tables import spread

DATA_REQUIRED_KEYS = ("batch_id", "product_id", "product_name", "sale_price", "scraped_at")
MESSAGE_COLUMNS = [
    "type", "batch_id", "product_id", "product_name", "brand", "unit", "pack_quantity", "sale_price",
    "product_link", "scraped_at", "timestamp",
]
ROUTE_COLUMNS = ["partition", "offset", "kind", "reason", "batch_id"]
RAW_COLUMNS = ["id", "batch_id", "raw_data", "product_id", "product_name", "sale_price", "scraped_at", "consumed_at"]
ALERT_COLUMNS = ["partition", "offset", "batch_id", "product_id", "product_name", "sale_price", "alert_text"]
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


# Building messages

def data_messages(offers: DataFrame) -> DataFrame:
    """One DATA message per offer as JSON text; nulls are written as JSON null, never dropped.

    ``offers`` carries the offer columns plus batch_id and fetched_at (the scrape time).
    """
    body = F.struct(
        F.lit("DATA").alias("type"), "batch_id", *OFFER_COLUMNS,
        timestamp_text(F.col("fetched_at")).alias("scraped_at"),
    )
    return offers.select("batch_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def eof_markers(responses: DataFrame) -> DataFrame:
    """One (batch_id, latest fetched_at) per batch of the responses, whatever their status."""
    return responses.groupBy("batch_id").agg(F.max("fetched_at").alias("closed_at"))


def eof_messages(responses: DataFrame) -> DataFrame:
    """One EOF message per batch, also for a batch whose searches returned nothing."""
    body = F.struct(F.lit("EOF").alias("type"), "batch_id", timestamp_text(F.col("closed_at")).alias("timestamp"))
    return eof_markers(responses).select("batch_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish_rows(offers: DataFrame, responses: DataFrame) -> DataFrame:
    """The producer's whole batch as flat message rows: DATA per offer, then one EOF per batch.

    Adds ordering columns (_batch_close, _kind, _order) that place all DATA of a batch before its EOF.
    """
    data = offers.select(
        F.lit("DATA").alias("type"), "batch_id", *OFFER_COLUMNS,
        timestamp_text(F.col("fetched_at")).alias("scraped_at"), F.lit(None).cast("string").alias("timestamp"),
        F.lit(0).alias("_kind"),
        F.struct("fetched_at", "platform", "keyword", "item_pos").alias("_order"),
        F.col("fetched_at").alias("_produced_at"),
    )
    eof = eof_markers(responses).select(
        F.lit("EOF").alias("type"), "batch_id",
        *[F.lit(None).cast(t).alias(c) for c, t in zip(OFFER_COLUMNS, ["string"] * 4 + ["int", "int", "string"])],
        F.lit(None).cast("string").alias("scraped_at"), timestamp_text(F.col("closed_at")).alias("timestamp"),
        F.lit(1).alias("_kind"),
        F.struct(F.col("closed_at").alias("fetched_at"), F.lit(None).cast("string").alias("platform"),
                 F.lit(None).cast("string").alias("keyword"), F.lit(None).cast("int").alias("item_pos")).alias("_order"),
        F.col("closed_at").alias("_produced_at"),
    )
    closes = eof_markers(responses).select("batch_id", F.col("closed_at").alias("_batch_close"))
    return data.unionByName(eof).join(closes, "batch_id", "left")


def message_value(rows: DataFrame) -> Column:
    """JSON text of a flat message row: DATA keys for DATA, (type, batch_id, timestamp) for EOF."""
    data = F.to_json(F.struct("type", "batch_id", *OFFER_COLUMNS, "scraped_at"), {"ignoreNullFields": "false"})
    eof = F.to_json(F.struct("type", "batch_id", "timestamp"), {"ignoreNullFields": "false"})
    return F.when(F.col("type") == "EOF", eof).otherwise(data)


def assign_positions(rows: DataFrame, num_partitions: int = 1, base_offset: int = 0) -> DataFrame:
    """Topic positions for publish rows: messages of a batch share a partition, DATA before EOF.

    A batch's first offset is the running total of earlier batches' messages in its partition; that
    running total is a window over one row per batch, and the position inside a batch is a window
    over the batch's own messages, so no window ever holds more than a batch or the batch list.
    """
    part = F.pmod(F.xxhash64("batch_id"), F.lit(num_partitions)).cast("int") if num_partitions > 1 else F.lit(0)
    with_part = rows.withColumn("partition", part)
    sizes = with_part.groupBy("partition", "batch_id", "_batch_close").agg(F.count(F.lit(1)).alias("_n"))
    order_batches = Window.partitionBy("partition").orderBy("_batch_close", "batch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select(
        "partition", "batch_id",
        (F.lit(base_offset) + F.coalesce(F.sum("_n").over(order_batches), F.lit(0))).alias("_start"),
    )
    inside = Window.partitionBy("partition", "batch_id").orderBy("_kind", "_order")
    return (
        with_part.join(starts, ["partition", "batch_id"], "left")
        .withColumn("offset", (F.col("_start") + F.row_number().over(inside) - 1).cast("long"))
        .drop("_start")
    )


def to_transport(rows: DataFrame) -> DataFrame:
    """Positioned message rows as topic records: (partition, offset, value, timestamp)."""
    return rows.select(
        "partition", "offset", message_value(rows).alias("value"),
        F.col("_produced_at").cast("timestamp").alias("timestamp"),
    )


# Decoding and routing

def decode(feed: DataFrame) -> DataFrame:
    """Adds kind, reason and the typed DATA/EOF fields to every topic record.

    Reasons, first that applies: 'malformed' (not a JSON object), 'unknown_type' (type absent or not
    exactly DATA or EOF), 'missing_key' (DATA without one of its five keys, or EOF without a text
    batch_id), 'bad_value' (DATA sale_price not NULL, a JSON integer or ASCII-digit text with an
    optional minus that fits an int; or scraped_at not NULL or 'yyyy-MM-dd HH:mm:ss' text).

    The value is parsed once into a Variant and each key is extracted once into its own column.
    """
    keys = ("type", "batch_id", "product_id", "product_name", "sale_price", "scraped_at", "brand", "product_link")
    # The parsed value comes out of a one-element explode (one row per record). Filters on its
    # derived columns (kind, price) cannot move below a generator, so Catalyst does not copy the
    # JSON parse into every filter term.
    parsed = spread(feed).select("*", F.explode(F.array(J.parse(F.col("value")))).alias("_doc"))
    fields = parsed.select(
        "*", J.is_object_text(F.col("value"), F.col("_doc")).alias("_is_obj"),
        *[J.field(F.col("_doc"), k).alias(f"_f_{k}") for k in keys],
    )
    c = {k: F.col(f"_f_{k}") for k in keys}
    texts = ("batch_id", "product_id", "product_name", "brand", "product_link")
    fields = fields.select("*", J.with_quoted_numbers(F.col("value"), *(c[k] for k in texts)).alias("_quoted"))
    written = {k: J.text_as_written(c[k], F.col("_quoted"), k) for k in texts}
    typed = fields.select(
        "*",
        F.when(F.col("_is_obj") & J.is_string(c["type"]), J.text(c["type"])).alias("_type"),
        J.text(c["scraped_at"]).alias("scraped_at_text"),
        J.strict_int(c["sale_price"], allow_signed_text=True).alias("_price"),
    )
    is_data = F.coalesce(F.col("_type") == "DATA", F.lit(False))
    is_eof = F.coalesce(F.col("_type") == "EOF", F.lit(False))
    scraped_text = F.col("scraped_at_text")
    scraped_ts = F.try_to_timestamp(scraped_text, F.lit(TIMESTAMP_TEXT_FORMAT))
    scraped_ok = J.is_json_null(c["scraped_at"]) | (
        J.is_string(c["scraped_at"]) & F.coalesce(scraped_text.rlike(TIMESTAMP_TEXT_PATTERN), F.lit(False))
        & scraped_ts.isNotNull()
    )
    price_ok = J.is_json_null(c["sale_price"]) | F.col("_price").isNotNull()
    has_all = F.lit(True)
    for key in DATA_REQUIRED_KEYS:
        has_all = has_all & c[key].isNotNull()
    reason = (
        F.when(~F.col("_is_obj"), F.lit("malformed"))
        .when(~(is_data | is_eof), F.lit("unknown_type"))
        .when(is_data & ~has_all, F.lit("missing_key"))
        .when(is_eof & ~J.is_string(c["batch_id"]), F.lit("missing_key"))
        .when(is_data & ~(price_ok & scraped_ok), F.lit("bad_value"))
    )
    kind = F.when(reason.isNotNull(), F.lit("REJECTED")).otherwise(F.col("_type"))
    return typed.select(
        *feed.columns,
        kind.alias("kind"),
        reason.alias("reason"),
        F.when(reason.isNull(), written["batch_id"]).alias("batch_id"),
        written["product_id"].alias("product_id"),
        written["product_name"].alias("product_name"),
        F.col("_price").alias("sale_price"),
        "scraped_at_text",
        scraped_ts.cast("timestamp_ntz").alias("scraped_at"),
        written["brand"].alias("brand"),
        written["product_link"].alias("product_link"),
    )


def message_route(decoded: DataFrame) -> DataFrame:
    """Kind and reason per record: DATA, EOF, or REJECTED with why."""
    return decoded.select(*ROUTE_COLUMNS)


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Rejected records with their value and reason, for the quarantine table."""
    return decoded.where(F.col("kind") == "REJECTED").select("partition", "offset", "value", "reason", "timestamp")


def raw_rows(decoded: DataFrame, consumed_at: Column | None = None) -> DataFrame:
    """Accepted DATA records as raw-store rows, with the position-derived id."""
    landed = F.localtimestamp() if consumed_at is None else consumed_at
    return decoded.where(F.col("kind") == "DATA").select(
        position_id(F.col("partition"), F.col("offset")).alias("id"),
        "batch_id",
        F.col("value").alias("raw_data"),
        "product_id", "product_name", "sale_price", "scraped_at",
        landed.cast("timestamp_ntz").alias("consumed_at"),
    )


def eof_rows(decoded: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Accepted EOF records as control markers (batch_id, DONE, processing time)."""
    at = F.localtimestamp() if processed_at is None else processed_at
    return decoded.where(F.col("kind") == "EOF").select(
        "batch_id", F.lit(DONE_STATUS).alias("status"), at.cast("timestamp_ntz").alias("completed_at"),
        "partition", "offset",
    )


def batch_control(markers: DataFrame) -> DataFrame:
    """One control row per batch, with the status and processing time of its latest marker."""
    return markers.groupBy("batch_id").agg(
        F.max_by("status", F.struct("completed_at", "status")).alias("status"), F.max("completed_at").alias("completed_at")
    ).select("batch_id", "status", "completed_at")


def deal_alerts(decoded: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """An alert per accepted DATA record with a non-NULL price strictly below the threshold."""
    cheap = (F.col("kind") == "DATA") & F.col("sale_price").isNotNull() & (F.col("sale_price") < threshold)
    return decoded.where(cheap).select(
        "partition", "offset", "batch_id", "product_id", "product_name", "sale_price",
        alert_text(F.col("product_name"), F.col("brand"), F.col("sale_price"), F.col("product_link"),
                   F.col("scraped_at_text")).alias("alert_text"),
    )


def batch_barrier(decoded: DataFrame) -> DataFrame:
    """Per closed batch: offset of its last EOF and its DATA before and after that offset.

    Messages of one batch share a topic partition, so offsets order them.
    """
    eof = decoded.where(F.col("kind") == "EOF").groupBy("batch_id").agg(
        F.max_by("partition", "offset").alias("_eof_partition"), F.max("offset").alias("closed_at_offset")
    )
    data = decoded.where(F.col("kind") == "DATA").select("batch_id", "partition", "offset")
    joined = eof.join(data, "batch_id", "left")
    same_part = F.col("partition") == F.col("_eof_partition")
    return joined.groupBy("batch_id", "closed_at_offset").agg(
        F.count_if(same_part & (F.col("offset") < F.col("closed_at_offset"))).alias("data_before_close"),
        F.count_if(same_part & (F.col("offset") > F.col("closed_at_offset"))).alias("data_after_close"),
    ).select("batch_id", "closed_at_offset", "data_before_close", "data_after_close")


def now_ntz() -> _dt.datetime:
    """Wall-clock time of this process, used as a processing time literal."""
    return _dt.datetime.now()
