"""Feed formats and the change-event payload."""

import json
import os

import pyarrow.csv as pacsv
import pyarrow.parquet as pq

from shoplens.plans import shop
from shoplens.plans.tables import ShopTables
from shoplens.sources.feeds import FEED_SCHEMAS, read_feed
from tests.compare import rows_of_spark


def test_csv_feeds_read_like_parquet(spark, feeds_small, scratch_dir):
    for feed in ["customer_feed", "order_feed", "order_line_feed", "product_feed"]:
        table = pq.read_table(os.path.join(feeds_small, f"{feed}.parquet"))
        pacsv.write_csv(table, os.path.join(scratch_dir, f"{feed}.csv"))
    for feed in ["customer_feed", "order_line_feed", "product_feed"]:
        from_csv = read_feed(spark, scratch_dir, feed, fmt="csv")
        assert from_csv.schema == FEED_SCHEMAS[feed]
    csv_tables = ShopTables(spark, scratch_dir, fmt="csv")
    parquet_tables = ShopTables(spark, feeds_small)
    assert rows_of_spark(csv_tables.customers) == rows_of_spark(parquet_tables.customers)
    assert rows_of_spark(csv_tables.allocation) == rows_of_spark(parquet_tables.allocation)


def test_absent_feed_is_empty(spark, scratch_dir):
    df = read_feed(spark, scratch_dir, "click_feed")
    assert df.count() == 0 and df.schema == FEED_SCHEMAS["click_feed"]


def test_order_event_payloads(spark, feeds_small):
    events = shop.order_events(spark, feeds_small).collect()
    placed = {r["order_id"]: r for r in shop.place_orders(spark, feeds_small).where("accepted").collect()}
    assert len(events) == len(placed) > 0
    for e in events:
        assert (e["event_type"], e["processed"]) == ("order_created", False)
        body = json.loads(e["payload"])
        assert set(body) == {"order_id", "customer_id", "total_amount", "order_date", "status"}
        order = placed[e["aggregate_id"]]
        assert body["order_id"] == e["aggregate_id"] and body["status"] == "confirmed"
        assert isinstance(body["customer_id"], str) and body["customer_id"] == order["customer_id"]
        assert round(body["total_amount"], 2) == float(order["total_amount"])
        assert body["order_date"] is None or (len(body["order_date"]) == 26 and body["order_date"][10] == "T")
