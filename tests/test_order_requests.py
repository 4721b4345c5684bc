"""Streamed order admission against a replay of the requests one by one."""

import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.plans import live, shop
from shoplens.sources.store import Store
from tests.test_streaming import add_parts, split_feed

ORDER = ["received_at", "request_id"]


def refusal(items, stock):
    """The first reason to refuse a request, or None."""
    if not items:
        return "empty"
    for product, quantity in items:
        if product not in stock:
            return "unknown_product"
        if quantity > stock[product]:
            return "insufficient_stock"
    totals = defaultdict(int)
    for product, quantity in items:
        totals[product] += quantity
    for product, quantity in items:
        if quantity < 1:
            return "bad_quantity"
        if totals[product] > stock[product]:
            return "insufficient_stock"
    return None


def replay(requests, products):
    stock = {p["product_id"]: p["stock"] for p in products}
    price = {p["product_id"]: p["unit_price"] for p in products}
    verdicts = {}
    for r in sorted({r["request_id"]: r for r in requests}.values(), key=lambda r: (r["received_at"], r["request_id"])):
        items = [(i["product_id"], i["quantity"] or 0) if i else (None, 0) for i in r["items"] or []]
        reason = refusal(items, stock)
        if reason is None:
            for product, quantity in items:
                stock[product] -= quantity
        total = sum(price[p] * q for p, q in items) if reason is None else None
        verdicts[r["request_id"]] = (str(r["customer_id"]), reason is None, reason, total)
    return verdicts, stock


@pytest.mark.parametrize("feeds", ["feeds_small", "feeds_odd"])
def test_any_batches_and_a_restart_equal_a_replay(spark, request, feeds):
    src = request.getfixturevalue(feeds)
    dst, store_dir = tempfile.mkdtemp(prefix="shoplens-requests-"), tempfile.mkdtemp(prefix="shoplens-live-store-")
    for feed in ["product_feed", "customer_feed"]:
        pq.write_table(pq.read_table(os.path.join(src, f"{feed}.parquet")), os.path.join(dst, f"{feed}.parquet"))
    split_feed(src, "order_requests", ORDER, 3, dst, first=2)
    live.stream_order_admission(spark, dst, store_dir, max_files_per_trigger=1).count()
    add_parts(src, "order_requests", ORDER, 3, dst, start=2)
    got = live.stream_order_admission(spark, dst, store_dir, max_files_per_trigger=1).collect()

    requests = spark.read.parquet(os.path.join(src, "order_requests.parquet")).collect()
    verdicts, stock = replay(requests, shop.normalize_products(spark, src).withColumnRenamed("stock_quantity", "stock").collect())
    assert {r["request_id"]: (r["customer_id"], r["accepted"], r["reject_reason"], r["total_amount"]) for r in got} == verdicts
    store = Store(spark, store_dir)
    assert {r["product_id"]: r["stock_quantity"] for r in store.read("products").collect()} == stock
    accepted = sum(v[1] for v in verdicts.values())
    assert store.count("orders") == store.count("outbox") == accepted == len(got) - sum(not v[1] for v in verdicts.values())
    buyers = store.read("orders").join(store.read("users"), "customer_id", "left_anti")
    assert buyers.isEmpty() and store.read("outbox").agg(F.countDistinct("event_id")).first()[0] == accepted
