"""Business parameters of the price feed, with the values the pipeline has always used.

Every job takes these as defaults so a deployment can change them without touching code.
"""

from __future__ import annotations

import datetime as _dt

# A DATA message priced strictly below this many đồng raises a deal alert.
ALERT_THRESHOLD = 300000

# The default calendar of the date dimension, inclusive on both ends.
CALENDAR_START = _dt.date(2024, 1, 1)
CALENDAR_END = _dt.date(2026, 12, 31)

# Hours whose first minute (hh:00) is a flash-sale frame.
FLASH_SALE_HOURS = (0, 9, 12, 21)

# Parts of the day: (first hour, label), in hour order. Hours 0-5, 6-11, 12-17, 18-23.
TIME_SLOTS = ((0, "Sáng sớm"), (6, "Sáng"), (12, "Chiều"), (18, "Tối"))

# Defaults the producer fills in when a search result lacks a field.
DEFAULT_BRAND = "No Brand"
DEFAULT_UNIT = "Cái"
DEFAULT_PACK_QUANTITY = 1

# Text shown in an alert when the message has no product link.
NO_LINK = "No Link"

# Product link prefix per marketplace; a result's url_path is appended.
PLATFORM_BASE_URLS = {
    "shop_a": "https://shop.example/",
    "market_b": "https://market-b.example/",
}

# How many results per keyword search the producer publishes.
OFFERS_PER_KEYWORD = 5

# Check time of the not-in-the-future data test (naive market time).
DEFAULT_AS_OF = _dt.datetime(2027, 1, 10, 0, 0, 0)

# Text form of scrape times in messages and of timestamps in keys.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Batch status that admits a batch to the warehouse.
DONE_STATUS = "DONE"

# Raw landing id = partition * 2^48 + offset + 1.
POSITION_PARTITION_FACTOR = 1 << 48

# A batch that isn't closed so many seconds after its first message counts as stalled.
BATCH_WAIT_SECONDS = 300
