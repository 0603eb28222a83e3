"""Builders of small tables for tests; every row they hold is made up for the test."""

import datetime as dt
import json

from pricelens.sources.tables import SCHEMAS


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def write_tables(spark, folder, **tables):
    """Writes each named list of row tuples as <name>.parquet with the declared schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def payload(batch, product, name, brand, price, scraped, qty=None, unit="Cái", link=None, drop=()):
    doc = {"type": "DATA", "batch_id": batch, "product_id": product, "product_name": name, "brand": brand,
           "unit": unit, "pack_quantity": qty, "sale_price": price,
           "product_link": link if link is not None else f"https://shop.example/p{product}", "scraped_at": scraped}
    if qty is None:
        doc.pop("pack_quantity")
    for key in drop:
        doc.pop(key)
    return json.dumps(doc, ensure_ascii=False)


# Golden observations: four batches; row 6 has no pack_quantity; row 8 renames product 202;
# row 9 arrives in a later batch at the same second as row 8.
GOLDEN = [
    (1, "b1", "101", 3, 450000, "2026-03-19 09:00:05", "Combo 3 bỉm", "Alpha"),
    (2, "b1", "202", 1, 520000, "2026-03-19 09:00:07", "Sữa bột 800g", "Beta"),
    (3, "b1", "303", 8, 100001, "2026-03-19 09:00:09", "Khăn ướt 8 gói", "Gamma"),
    (4, "b2", "101", 3, 299999, "2026-03-21 12:15:02", "Combo 3 bỉm", "Alpha"),
    (5, "b2", "202", 1, 520000, "2026-03-21 12:15:04", "Sữa bột 800g", "Beta"),
    (6, "b2", "303", None, 300000, "2026-03-21 12:15:06", "Khăn ướt 8 gói", "Gamma"),
    (7, "b3", "101", 3, 400000, "2026-04-01 00:00:30", "Combo 3 bỉm", "Alpha"),
    (8, "b3", "202", 1, 540000, "2026-04-01 00:00:32", "Sữa bột 800g mới", "Beta"),
    (9, "b4", "303", 8, 90000, "2026-04-01 00:00:32", "Khăn ướt 8 gói", "Gamma"),
]


def golden_events(rows=GOLDEN):
    out = []
    for rid, batch, product, qty, price, scraped, name, brand in rows:
        consumed = ts(scraped) + dt.timedelta(seconds=1)
        out.append((rid, batch, payload(batch, product, name, brand, price, scraped, qty), product, name, price,
                    ts(scraped), consumed))
    return out


def golden_control(batches=("b1", "b2", "b3", "b4")):
    return [(b, "DONE", ts("2026-04-02 00:00:00")) for b in batches]
