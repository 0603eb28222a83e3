"""Live tables against plain Python, in any order of arrival and with stops. All messages are made up for the tests."""

import datetime as dt
import json
import random
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from pricelens.session import work_root
from pricelens.sources.tables import PRICE_FEED
from pricelens.streaming.consumer import read_topic_folder
from pricelens.streaming.live_tables import NewLows, StalledBatches

START = dt.datetime(2026, 5, 30, 12, 0)


def _messages(seed):
    """Sixty messages over four days and two months, some repeated in price, some without a product or an EOF."""
    rng = random.Random(seed)
    rows = []
    for offset in range(60):
        batch, at = f"b{rng.randrange(9)}", START + dt.timedelta(minutes=rng.randrange(4 * 24 * 60))
        value = {"type": "EOF", "batch_id": batch, "timestamp": f"{at}"} if rng.random() < 0.2 else {
            "type": "DATA", "batch_id": batch, "product_id": rng.choice(["1", "2", None]), "product_name": "n",
            "sale_price": rng.choice([0, 5, 6, 7, 8, 9]), "scraped_at": f"{at}"}
        produced = START + dt.timedelta(seconds=int(batch[1:]) * 1000 + rng.randrange(600))
        rows.append((0, offset, json.dumps(value), produced.replace(tzinfo=dt.timezone.utc)))
    return rows


def _expected_lows(rows):
    data = [(offset + 1, json.loads(value)) for _, offset, value, _ in rows]
    data = [(m["scraped_at"], i, m) for i, m in data if m["type"] == "DATA" and m["product_id"] and m["sale_price"] > 0]
    lows, found = {}, []
    for at, i, m in sorted(data, key=lambda row: row[:2]):
        key = (m["product_id"], at[:7])
        if key in lows and m["sale_price"] < lows[key]:
            found.append((i, m["sale_price"], lows[key]))
        lows[key] = min(lows.get(key, m["sale_price"]), m["sale_price"])
    return sorted(found)


def _expected_stalled(rows):
    batches, latest = {}, max(at for *_, at in rows)
    for _, _, value, at in rows:
        batches.setdefault(json.loads(value)["batch_id"], []).append((at, json.loads(value)["type"]))
    found = []
    for batch, messages in batches.items():
        deadline = min(at for at, _ in messages) + dt.timedelta(seconds=300)
        kinds = [kind for at, kind in messages if at <= deadline]
        if "EOF" not in kinds and latest > deadline:
            found.append((batch, len(kinds)))
    return sorted(found)


def _topic(spark, rows, parts):
    folder = f"{work_root(spark)}/test-topic-{uuid.uuid4().hex[:8]}"
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], PRICE_FEED).coalesce(1).write.parquet(f"{folder}/part-{i}")
    return folder


def _follow(spark, table, folder):
    stream = read_topic_folder(spark, f"{folder}/part-*", max_files_per_trigger=1)
    table.start(stream, f"{table.root}/checkpoint").awaitTermination()


def _stopping(kind, root):
    """The table, stopped once after a micro-batch is stored and before the stream knows."""
    class Stopping(kind):
        def update(self, batch, epoch_id):
            super().update(batch, epoch_id)
            if epoch_id == 1:
                raise RuntimeError("stopped after a write")
    return Stopping(root)


@pytest.mark.parametrize("seed", [1, 2])
def test_live_tables_do_not_depend_on_order_or_stops(spark, seed):
    rows = _messages(seed)
    random.Random(seed).shuffle(rows)
    assert _expected_lows(rows) and _expected_stalled(rows)
    folder = _topic(spark, rows, 3)
    for kind, columns, expected in [
        (NewLows, ("id", "sale_price", "previous_low"), _expected_lows(rows)),
        (StalledBatches, ("batch_id", "data_messages"), _expected_stalled(rows)),
    ]:
        root = f"{work_root(spark)}/test-live-{uuid.uuid4().hex[:8]}"
        with pytest.raises(StreamingQueryException):
            _follow(spark, _stopping(kind, root), folder)
        _follow(spark, kind(root), folder)
        assert sorted(tuple(r) for r in kind(root).rows(spark).select(*columns).collect()) == expected


def test_a_late_message_changes_earlier_drops(spark):
    value = lambda price, day: json.dumps({"type": "DATA", "batch_id": "b", "product_id": "1", "product_name": "n", "sale_price": price, "scraped_at": f"2026-05-{day} 00:00:00"})
    at = START.replace(tzinfo=dt.timezone.utc)
    table = NewLows(f"{work_root(spark)}/test-live-{uuid.uuid4().hex[:8]}")
    state = lambda: sorted((r.sale_price, r.previous_low) for r in table.rows(spark).collect())
    for offset, (price, day, expected) in enumerate([
        (90, 10, []), (70, 20, [(70, 90)]), (80, 15, [(70, 80), (80, 90)]), (70, 12, [(70, 90)]), (95, "01", [(70, 90), (90, 95)]),
    ]):
        table.update(spark.createDataFrame([(0, offset, value(price, day), at)], PRICE_FEED), offset)
        assert state() == expected
