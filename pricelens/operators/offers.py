"""Landed search responses to normalised offers: the producer's data work as a Spark job.

A response is kept when its status is 200 and its body is a JSON object holding an array `data`;
every element becomes an offer unless it is not an object, its name is NULL or not text, or its
price is NULL or unparseable. Bad responses and items are dropped without failing the job. A
marketplace whose responses look different plugs in with a `ResponseLayout`, which says where they
hold the same facts; one with a source of its own plugs in by producing the same offer columns, and
`offers_union` concatenates them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.config import DEFAULT_BRAND, DEFAULT_UNIT, OFFERS_PER_KEYWORD, PLATFORM_BASE_URLS
from pricelens.functions import json as J
from pricelens.functions.money import unit_price
from pricelens.functions.pack import pack_quantity

RESPONSE_KEY = ["batch_id", "platform", "keyword", "fetched_at"]
OFFER_COLUMNS = ["product_id", "product_name", "brand", "unit", "pack_quantity", "sale_price", "product_link"]
NORMALIZED_COLUMNS = [*RESPONSE_KEY, "item_pos", *OFFER_COLUMNS]
UNION_COLUMNS = ["batch_id", "platform", *OFFER_COLUMNS]
NUMERIC_PREFIXES = ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT")


@dataclass(frozen=True)
class ResponseLayout:
    """Where a marketplace's responses hold their items, and the items their fields.

    Each is a key, or keys joined by dots for values inside other objects. A whole price is ``price_parts`` of the
    units in the response, for marketplaces that count in hundredths or smaller; fractions are cut off.
    """

    items: str = "data"
    name: str = "name"
    price: str = "price"
    ident: str = "id"
    brand: str = "brand_name"
    link: str = "url_path"
    price_parts: int = 1


DEFAULT_LAYOUT = ResponseLayout()


def unique_responses(responses: DataFrame) -> DataFrame:
    """Landed responses with identical copies counted once.

    Rows equal in (batch_id, platform, keyword, fetched_at) are whole-row copies, so the duplicate
    check hashes those four short columns rather than the response body.
    """
    return responses.dropDuplicates(RESPONSE_KEY)


def _is_numeric(value: Column) -> Column:
    t = J.json_type(value)
    return F.coalesce(F.greatest(*[t.startswith(p) for p in NUMERIC_PREFIXES]), F.lit(False))


def _price(value: Column, parts: int = 1) -> Column:
    """Sale price of an item: numbers truncated toward zero to int, ASCII-digit text parsed."""
    as_text = J.text(value)
    kind = "int" if parts == 1 else "bigint"
    units = (
        F.when(_is_numeric(value), F.try_variant_get(value, "$", kind))
        .when(J.is_string(value) & as_text.rlike(r"^[0-9]+\z"), as_text.try_cast(kind))
    )
    return units if parts == 1 else ((units - units % parts) / parts).try_cast("int")


def _base_url(platform: Column, base_urls: dict[str, str]) -> Column:
    pairs = []
    for name, url in base_urls.items():
        pairs += [F.lit(name), F.lit(url)]
    return F.try_element_at(F.create_map(*pairs), platform)


def offers_normalize(responses: DataFrame, limit: int | None = None,
                     base_urls: dict[str, str] = PLATFORM_BASE_URLS,
                     layouts: Mapping[str, ResponseLayout] | None = None) -> DataFrame:
    """One offer per result item, with defaults for missing fields, keyed by response and 1-based position.

    With ``limit`` only the first ``limit`` elements of each response are considered; positions count
    every element, rejected ones included. ``layouts`` names the platforms whose responses differ from the
    default layout; platforms of one layout are read together, and each response is parsed once.
    """
    layouts = {name: layout for name, layout in (layouts or {}).items() if layout != DEFAULT_LAYOUT}
    if not layouts:
        return _offers(responses, DEFAULT_LAYOUT, limit, base_urls)
    special = F.coalesce(F.col("platform").isin(*layouts), F.lit(False))
    frames = [_offers(responses.where(~special), DEFAULT_LAYOUT, limit, base_urls)]
    for layout in dict.fromkeys(layouts.values()):
        platforms = [name for name, held in layouts.items() if held == layout]
        frames.append(_offers(responses.where(F.col("platform").isin(*platforms)), layout, limit, base_urls))
    return reduce(DataFrame.unionByName, frames)


def _offers(responses: DataFrame, layout: ResponseLayout, limit: int | None, base_urls: dict[str, str]) -> DataFrame:
    """The offers in responses of one layout."""
    # One-element explode: the filter on usable bodies stays above it, so each body is parsed once.
    parsed = unique_responses(responses).where(F.col("status_code") == 200).select(
        *RESPONSE_KEY, "body", F.explode(F.array(J.parse(F.col("body")))).alias("_doc"))
    with_data = parsed.select(
        *RESPONSE_KEY, J.is_object_text(F.col("body"), F.col("_doc")).alias("_is_obj"),
        F.try_variant_get(F.col("_doc"), f"$.{layout.items}", "array<variant>").alias("_items"),
    )
    items = F.col("_items")
    if limit is not None:
        items = F.slice(items, 1, limit)
    exploded = with_data.where(F.col("_is_obj") & F.col("_items").isNotNull()).select(
        *RESPONSE_KEY, F.posexplode(items).alias("pos", "item"))
    item_fields = ("name", "price", "ident", "brand", "link")
    fields = exploded.select(
        *RESPONSE_KEY, "pos", J.is_object(F.col("item")).alias("_item_obj"),
        *[J.field(F.col("item"), getattr(layout, k)).alias(f"_f_{k}") for k in item_fields],
    )
    name, price, ident, brand, path = (F.col(f"_f_{k}") for k in item_fields)
    name_ok = name.isNull() | J.is_string(name)
    sale_price = F.when(price.isNull(), F.lit(0)).otherwise(_price(price, layout.price_parts))
    product_name = F.coalesce(J.text(name), F.lit(""))
    offers = fields.select(
        *RESPONSE_KEY,
        (F.col("pos") + 1).cast("int").alias("item_pos"),
        F.coalesce(J.whole_number_text(ident), F.lit("")).alias("product_id"),
        product_name.alias("product_name"),
        F.coalesce(J.text(brand), F.lit(DEFAULT_BRAND)).alias("brand"),
        F.lit(DEFAULT_UNIT).alias("unit"),
        pack_quantity(product_name).alias("pack_quantity"),
        sale_price.alias("sale_price"),
        F.concat(_base_url(F.col("platform"), base_urls), F.coalesce(J.text(path), F.lit(""))).alias("product_link"),
        (F.col("_item_obj") & name_ok & sale_price.isNotNull()).alias("_ok"),
    )
    return offers.where("_ok").select(*NORMALIZED_COLUMNS)


def offers_per_keyword(responses: DataFrame, limit: int = OFFERS_PER_KEYWORD,
                       base_urls: dict[str, str] = PLATFORM_BASE_URLS,
                       layouts: Mapping[str, ResponseLayout] | None = None) -> DataFrame:
    """The first ``limit`` results of each keyword search, in response order."""
    return offers_normalize(responses, limit=limit, base_urls=base_urls, layouts=layouts)


def offers_union(*offer_frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All marketplaces' offers as one bag, tagged by platform; repeats are kept.

    Frames may come from different marketplace adapters; a missing column reads NULL.
    """
    cols = UNION_COLUMNS + [c for c in keep if c not in UNION_COLUMNS]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), offer_frames)
    return unioned.select(*cols)


def platform_comparison(offers: DataFrame) -> DataFrame:
    """Per platform: number of offers and the lowest exact unit price (quantity 0 excluded)."""
    return offers.groupBy("platform").agg(
        F.count(F.lit(1)).alias("offers"),
        F.min(unit_price(F.col("sale_price"), F.col("pack_quantity"))).alias("min_unit_price"),
    )
