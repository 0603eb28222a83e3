"""Alert text of a cheap DATA message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.config import DEFAULT_BRAND, NO_LINK

# Line prefixes of an alert, in order: name, brand, price, link, scrape time; and the currency sign.
ALERT_PREFIXES = ("🚨 DEAL HOT: ", "🔖 Brand: ", "💰 Giá: ", "🔗 Link: ", "⏰ Lúc: ")
CURRENCY_SUFFIX = "đ"


def grouped_int(value: Column) -> Column:
    """Integer text with a comma every three digits ('1,234,567', '-1,000')."""
    return F.format_string("%,d", value.cast("long"))


def alert_text(product_name: Column, brand: Column, sale_price: Column, product_link: Column,
               scraped_at_text: Column) -> Column:
    """Five lines joined by a line feed. A NULL name or scrape time renders as empty text."""
    name_p, brand_p, price_p, link_p, time_p = ALERT_PREFIXES
    lines = [
        F.concat(F.lit(name_p), F.coalesce(product_name, F.lit(""))),
        F.concat(F.lit(brand_p), F.coalesce(brand, F.lit(DEFAULT_BRAND))),
        F.concat(F.lit(price_p), grouped_int(sale_price), F.lit(CURRENCY_SUFFIX)),
        F.concat(F.lit(link_p), F.coalesce(product_link, F.lit(NO_LINK))),
        F.concat(F.lit(time_p), F.coalesce(scraped_at_text, F.lit(""))),
    ]
    return F.concat_ws("\n", *lines)
