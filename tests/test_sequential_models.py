"""Round-based operators against a plain one-by-one replay in Python.

Order admission and account screening are defined as sequential decisions; the
Spark jobs settle them in rounds. Here the cleaned inputs are collected (the feeds
are small) and replayed row by row.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import accounts, allocation, catalog, orders
from shoplens.plans import shop
from shoplens.plans.tables import ShopTables

FAR_FUTURE = dt.datetime.max


def _order_key(row):
    return (row["order_date"] is None, row["order_date"] or FAR_FUTURE, row["order_id"].encode())


def replay_orders(order_rows, item_rows, verdicts, stock):
    lines = {}
    for it in item_rows:
        lines.setdefault(it["order_id"], []).append(it)
    left = dict(stock)
    out = {}
    for o in sorted(order_rows, key=_order_key):
        oid = o["order_id"]
        if not verdicts[oid]["valid"]:
            out[oid] = (False, verdicts[oid]["reason"])
            continue
        need = {}
        for it in lines.get(oid, []):
            need[it["product_id"]] = need.get(it["product_id"], 0) + it["quantity"]
        if all(q <= left[p] for p, q in need.items()):
            for p, q in need.items():
                left[p] -= q
            out[oid] = (True, None)
        else:
            out[oid] = (False, "insufficient_stock")
    return out, left


@pytest.mark.parametrize("feeds", ["feeds_small", "feeds_odd", "feeds_mid"])
def test_place_orders_matches_replay(spark, request, feeds):
    t = ShopTables(spark, request.getfixturevalue(feeds))
    placed = {r["order_id"]: (r["accepted"], r["reject_reason"])
              for r in allocation.place_orders(t.orders, t.order_items, t.catalog).collect()}
    verdicts = {r["order_id"]: r for r in
                orders.validate_orders(t.orders, t.order_items, t.catalog).collect()}
    stock = {r["product_id"]: r["stock_quantity"] for r in t.catalog.collect()}
    expected, left = replay_orders(t.orders.collect(), t.order_items.collect(), verdicts, stock)
    assert placed == expected
    deducted = {r["product_id"]: r["stock_quantity"]
                for r in shop.deduct_inventory(spark, t.feeds_dir).collect()}
    assert deducted == left
    assert min(deducted.values()) >= 0


def test_place_orders_in_slices_matches_replay(spark, feeds_small):
    t = ShopTables(spark, feeds_small)
    few = t.catalog.withColumn("stock_quantity", F.lit(20))
    placed = {r["order_id"]: (r["accepted"], r["reject_reason"])
              for r in allocation.place_orders(t.orders, t.order_items, few, slice_lines=40).collect()}
    verdicts = {r["order_id"]: r for r in orders.validate_orders(t.orders, t.order_items, few).collect()}
    stock = {r["product_id"]: 20 for r in few.collect()}
    assert placed == replay_orders(t.orders.collect(), t.order_items.collect(), verdicts, stock)[0]


def replay_accounts(signups, users):
    names = {u["username"] for u in users}
    mails = {u["email"] for u in users}
    out = {}
    for r in sorted(signups, key=lambda r: (r["submitted_at"], r["signup_id"])):
        u, e = r["username"], r["email"]
        if len(u) < 3:
            reason = "username_too_short"
        elif "@" not in e or "." not in e.rsplit("@", 1)[1]:
            reason = "invalid_email"
        elif u in names:
            reason = "username_taken"
        elif e in mails:
            reason = "email_taken"
        else:
            reason = None
            names.add(u)
            mails.add(e)
        out[r["signup_id"]] = (reason is None, reason)
    return out


@pytest.mark.parametrize("feeds", ["feeds_small", "feeds_odd", "feeds_mid"])
def test_validate_accounts_matches_replay(spark, request, feeds):
    t = ShopTables(spark, request.getfixturevalue(feeds))
    got = {r["signup_id"]: (r["accepted"], r["reject_reason"])
           for r in accounts.validate_accounts(t.feeds.signup_feed, t.users).collect()}
    assert got == replay_accounts(t.feeds.signup_feed.collect(), t.users.collect())


def test_account_conflict_chain(spark):
    # Made-up requests forming a chain of username and email conflicts.
    users = spark.createDataFrame([("user_1", "a@x.io")], "username string, email string")
    ts = dt.datetime(2025, 1, 1)
    rows = [(1, "bob", "b@x.io", None, ts), (2, "bob", "c@x.io", None, ts),
            (3, "cat", "c@x.io", None, ts), (4, "cat", "d@x.io", None, ts),
            (5, "dan", "a@x.io", None, ts), (6, "ab", "e@x.io", None, ts),
            (7, "eve", "nodot@x", None, ts), (8, "user_1", "f@x.io", "F", ts)]
    signups = spark.createDataFrame(
        rows, "signup_id long, username string, email string, display_name string, submitted_at timestamp")
    got = {r["signup_id"]: r["reject_reason"] for r in
           accounts.validate_accounts(signups, users).collect()}
    assert got == {1: None, 2: "username_taken", 3: None, 4: "username_taken",
                   5: "email_taken", 6: "username_too_short", 7: "invalid_email",
                   8: "username_taken"}


def test_stock_band_thresholds(spark):
    df = spark.createDataFrame([("a", 100), ("b", 99), ("c", 20), ("d", 19)],
                               "product_id string, stock_quantity int")
    got = {r["product_id"]: r["band"] for r in catalog.stock_bands(df).collect()}
    assert got == {"a": "high", "b": "medium", "c": "medium", "d": "low"}
