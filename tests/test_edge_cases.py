"""Hand-built edge cases for the rules of the operators. All rows here are made up."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions import values
from shoplens.functions.ranking import running_sums
from shoplens.operators import (allocation, catalog, changes, clickstream, customers, fraud,
                                orders, sales)
from shoplens.plans import maintain
from shoplens.sources.feeds import FEED_SCHEMAS
from shoplens.sources.store import Store

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)
EVENTS = "event_seq long, customer_id string, session_id string, action_type string, " \
         "product_id string, event_time timestamp"


def ev(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_recency_counts_whole_days(spark):
    o = spark.createDataFrame([("1", dt.datetime(2025, 1, 1, 23, 0), 10.0)],
                              "customer_id string, order_date timestamp, total_amount double") \
        .withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))
    row = customers.rfm_segments(o, dt.datetime(2025, 1, 2, 1, 0)).first()
    assert row["recency_days"] == 0 and row["frequency"] == 1


def test_recommendations_are_the_same_in_many_small_blocks(spark, monkeypatch):
    lines = [(i, f"o{i * 7 % 40}", str(i * i % 23), 1) for i in range(160)]
    sold = spark.createDataFrame(lines, "item_id long, order_id string, product_id string, quantity int")
    orders_ = spark.createDataFrame([(f"o{i}", f"c{i % 9}") for i in range(40)], "order_id string, customer_id string")
    prods = spark.createDataFrame([(str(i), f"P{i}") for i in range(23)], "product_id string, name string")
    owned, pairs = {}, {}
    for _, a_order, a, _ in lines:
        owned.setdefault(f"c{int(a_order[1:]) % 9}", set()).add(a)
        for _, b_order, b, _ in lines:
            if a_order == b_order and a != b:
                pairs[a, b] = pairs.get((a, b), 0) + 1
    expected = set()
    for customer, held in owned.items():
        scores = {q: sum(pairs.get((p, q), 0) for p in held) for q in map(str, range(23)) if q not in held}
        best = sorted((-score, q) for q, score in scores.items() if score)[:3]
        expected |= {(customer, rank, q, f"P{q}", -score) for rank, (score, q) in enumerate(best, 1)}
    for limit in ["PAIRS_PER_BLOCK", "LINES_PER_BLOCK", "SCORES_AT_ONCE"]:
        monkeypatch.setattr(sales, limit, 50)
    assert expected and {tuple(r) for r in sales.recommend_products(sold, orders_, prods, 3).collect()} == expected


def test_admission_sums_up_only_the_days_that_stock_can_reach(spark, monkeypatch):
    # 30 days of ten orders for one unit each, of which 25 units exist.
    days = [(f"o{day:02}{n}", "c", T0 + dt.timedelta(days=day)) for day in range(30) for n in range(10)]
    orders_ = spark.createDataFrame(days, "order_id string, customer_id string, order_date timestamp")
    items = spark.createDataFrame([(i, row[0], "p", 1) for i, row in enumerate(days)],
                                  "item_id long, order_id string, product_id string, quantity int")
    products = spark.createDataFrame([("p", 25, 1.0)], "product_id string, stock_quantity int, unit_price double") \
        .withColumn("unit_price", F.col("unit_price").cast("decimal(18,2)"))
    summed = []

    def counting(rows, *args, **kwargs):
        summed.append(rows.count())
        return running_sums(rows, *args, **kwargs)

    monkeypatch.setattr(allocation, "running_sums", counting)
    placed = allocation.place_orders(orders_, items, products)
    assert {r["order_id"] for r in placed.where("accepted").collect()} == {row[0] for row in days[:25]}
    assert summed == [30]


def test_admission_leaves_later_orders_alone_until_earlier_ones_are_settled(spark, monkeypatch):
    # Each order wants one unit of "p" and one of another product; 40 units of each exist.
    rows = [(f"o{i:03}", "c", at(i * 3600)) for i in range(200)]
    orders_ = spark.createDataFrame(rows, "order_id string, customer_id string, order_date timestamp")
    lines = [(2 * i + k, row[0], product, 1) for i, row in enumerate(rows) for k, product in enumerate(["p", f"q{i % 3}"])]
    items = spark.createDataFrame(lines, "item_id long, order_id string, product_id string, quantity int")
    products = spark.createDataFrame([(p, 40, 1.0) for p in ["p", "q0", "q1", "q2"]],
                                     "product_id string, stock_quantity int, unit_price double") \
        .withColumn("unit_price", F.col("unit_price").cast("decimal(18,2)"))
    moved = []

    def counting(pending, *args, **kwargs):
        moved.append(pending.count())
        return running_sums(pending, *args, **kwargs)

    monkeypatch.setattr(allocation, "running_sums", counting)
    placed = allocation.place_orders(orders_, items, products, slice_lines=20)
    assert {r["order_id"] for r in placed.where("accepted").collect()} == {row[0] for row in rows[:40]}
    assert len(moved) > 1 and max(moved) <= 100 and sum(moved) <= len(lines)


def test_pairs_compare_ids_as_text_and_count_lines(spark):
    sold = spark.createDataFrame([(1, "o", "9", 1), (2, "o", "10", 1), (3, "o", "10", 1)],
                                 "item_id long, order_id string, product_id string, quantity int")
    prods = spark.createDataFrame([("9", "Nine"), ("10", "Ten")], "product_id string, name string")
    rows = [tuple(r) for r in sales.market_basket(sold, prods).collect()]
    assert rows == [("10", "Ten", "9", "Nine", 2)]


def test_category_orders_count_once(spark):
    sold = spark.createDataFrame([(1, "o", "a", 1), (2, "o", "b", 2)],
                                 "item_id long, order_id string, product_id string, quantity int")
    prods = spark.createDataFrame([("a", "Toys", 1.5), ("b", "Toys", 2.0)],
                                  "product_id string, category string, unit_price double") \
        .withColumn("unit_price", F.col("unit_price").cast("decimal(18,2)"))
    row = sales.sales_by_category(sold, prods).first()
    assert (row["order_count"], row["total_units"], float(row["total_revenue"])) == (1, 3, 5.5)


def test_funnel_rates_and_empty_input(spark):
    rows = [(1, "c", "s1", "add_to_cart", None, T0), (2, "c", "s2", "add_to_cart", None, T0)]
    got = {r["stage"]: (r["count"], r["conversion_rate"]) for r in clickstream.funnel(ev(spark, rows)).collect()}
    assert got["add_to_cart"] == (2, 200.0) and got["page_view"] == (0, 0.0)
    empty = {r["stage"]: (r["count"], r["conversion_rate"]) for r in clickstream.funnel(ev(spark, [])).collect()}
    assert empty == {a: (0, 0.0) for a in clickstream.ACTIONS}


def test_abandonment_purchase_without_checkout_counts(spark):
    rows = [(1, "c", "s1", "add_to_cart", None, at(0)), (2, "c", "s1", "purchase", None, at(1)),
            (3, "c", "s2", "checkout", None, at(0)), (4, "c", "s2", "add_to_cart", None, at(1))]
    got = [r["session_id"] for r in clickstream.cart_abandonment(ev(spark, rows)).collect()]
    assert got == ["s1"]


def test_session_stats_and_cart_products_with_null_product(spark):
    rows = [(1, "c", "s", "page_view", None, at(0)), (2, "c", "s", "page_view", None, at(1)),
            (3, "c", "s", "add_to_cart", "6", at(2)), (4, "d", "s", "add_to_cart", None, at(3))]
    stats = clickstream.session_stats(ev(spark, rows)).first()
    assert stats["total_events"] == 4 and stats["customer_id"] == "c"
    assert stats["event_counts"] == {"page_view": 2, "add_to_cart": 2}
    cart = clickstream.session_cart_products(ev(spark, rows)).first()
    assert cart["products"] == [None, "6"] and cart["event_count"] == 4


def test_velocity_window_boundary_and_ties(spark):
    nine_views = [(i, "c", "s", "page_view", None, at(0)) for i in range(9)]
    hit = fraud.velocity_hits(ev(spark, nine_views + [(9, "c", "s", "add_to_cart", None, at(60))]))
    assert [r["event_count"] for r in hit.collect()] == [10]
    miss = fraud.velocity_hits(ev(spark, nine_views + [(9, "c", "s", "add_to_cart", None, at(60.001))]))
    assert miss.count() == 0
    same_time = [(i, "c", "s", "add_to_cart", None, at(5)) for i in range(12)]
    counts = sorted(r["event_count"] for r in fraud.velocity_hits(ev(spark, same_time)).collect())
    assert counts == [10, 11, 12]
    bought = [(0, "c", "s", "purchase", None, at(0))] + \
        [(i, "c", "s", "add_to_cart", None, at(i)) for i in range(1, 11)]
    assert fraud.velocity_hits(ev(spark, bought)).count() == 0


def test_velocity_across_chunk_boundary(spark):
    # Ten adds straddling a chunk edge of the session split (an hour boundary).
    edge = dt.datetime(2025, 3, 1, 13, 0, 0)
    rows = [(i, "c", "s", "add_to_cart", None, edge + dt.timedelta(seconds=i * 5 - 25)) for i in range(10)]
    assert [r["event_count"] for r in fraud.velocity_hits(ev(spark, rows)).collect()] == [10]


def test_allocation_skips_a_line_that_does_not_fit(spark):
    items = spark.createDataFrame([(1, "a", "p", 4), (2, "b", "p", 3), (3, "c", "p", 1)],
                                  "item_id long, order_id string, product_id string, quantity int")
    ords = spark.createDataFrame([("a", at(0)), ("b", at(1)), ("c", at(2))],
                                 "order_id string, order_date timestamp")
    prods = spark.createDataFrame([("p", 5)], "product_id string, stock_quantity int")
    got = {r["item_id"]: (r["accepted"], r["stock_after"])
           for r in allocation.allocate_lines(items, ords, prods).collect()}
    assert got == {1: (True, 1), 2: (False, 1), 3: (True, 0)}


def test_admission_is_all_or_nothing(spark):
    items = spark.createDataFrame([(1, "o1", "A", 1), (2, "o2", "A", 1), (3, "o2", "B", 1), (4, "o3", "B", 1)],
                                  "item_id long, order_id string, product_id string, quantity int")
    ords = spark.createDataFrame([("o1", "c", at(0)), ("o2", "c", at(1)), ("o3", "c", at(2))],
                                 "order_id string, customer_id string, order_date timestamp")
    prods = spark.createDataFrame([("A", 1, 1.0), ("B", 1, 1.0)],
                                  "product_id string, stock_quantity int, unit_price double") \
        .withColumn("unit_price", F.col("unit_price").cast("decimal(18,2)"))
    got = {r["order_id"]: r["accepted"] for r in allocation.place_orders(ords, items, prods).collect()}
    assert got == {"o1": True, "o2": False, "o3": True}


def test_validation_sums_repeated_lines(spark):
    items = spark.createDataFrame([(1, "o", "p", 3), (2, "o", "p", 3)],
                                  "item_id long, order_id string, product_id string, quantity int")
    ords = spark.createDataFrame([("o",), ("empty",)], "order_id string")
    prods = spark.createDataFrame([("p", 5)], "product_id string, stock_quantity int")
    got = {r["order_id"]: r["reason"] for r in orders.validate_orders(ords, items, prods).collect()}
    assert got == {"o": "insufficient_stock", "empty": "empty"}


def test_audit_logs_amount_only_with_status(spark):
    ords = spark.createDataFrame([("o1", "confirmed", 100.0), ("o2", "confirmed", 5.0), ("o3", "confirmed", 5.0),
                                  ("o4", None, 5.0)],
                                 "order_id string, status string, total_amount double") \
        .withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))
    ups = spark.createDataFrame([(1, "o1", None, 120.0, at(0)), (2, "o2", "shipped", None, at(0)),
                                 (3, "o3", "shipped", 7.0, at(0)), (4, "o4", "confirmed", None, at(0))],
                                "update_id long, order_id string, status string, total_usd double, "
                                "updated_at timestamp")
    got = sorted((r["order_id"], r["field_name"], r["old_value"], r["new_value"])
                 for r in orders.audit_order_changes(ords, ups).collect())
    assert got == [("o2", "status", "confirmed", "shipped"), ("o3", "status", "confirmed", "shipped"),
                   ("o3", "total_amount", "5.00", "7.00"), ("o4", "status", None, "confirmed")]


def test_summary_ignores_repeats_other_types_and_missing_customers(spark):
    rows = [(1, "a", "order_created", '{"customer_id": "7", "total_amount": 10.005, '
             '"order_date": "2025-01-01T10:00:00.000001"}', at(0), False),
            (1, "a", "order_created", '{"customer_id": "7", "total_amount": 10.005, '
             '"order_date": "2025-01-01T10:00:00.000001"}', at(0), False),
            (2, "b", "order_status_changed", '{"customer_id": "7"}', at(1), False),
            (3, "c", "order_created", '{"customer_id": null, "total_amount": 1}', at(2), True),
            (4, "d", "order_created", '{"customer_id": "7", "order_da', at(3), True),
            (5, "e", "order_created", '{"customer_id": "7"}', at(4), True)]
    outbox = spark.createDataFrame(rows, "event_id long, aggregate_id string, event_type string, "
                                         "payload string, created_at timestamp, processed boolean")
    row = changes.customer_order_summary(outbox).first()
    assert (row["customer_id"], row["total_orders"], float(row["total_spent"])) == ("7", 2, 10.01)
    assert row["last_updated"] == at(4)
    assert row["last_order_date"] == dt.datetime(2025, 1, 1, 10, 0, 0, 1)


def test_customer_defaults(spark):
    feed = spark.createDataFrame(
        [(1, None, None, "Singapore", "TRUE", 1), (2, "X@Y.COM ", "Bo", "", "1", 2),
         (3, "a@b.c", "Al", None, "", 3), (3, "late@b.c", "Late", "SGP", "true", 4),
         (4, "d@e.f", "Di", "mys", None, 5)],
        "customer_id long, email string, name string, country string, marketing_opt_in string, line_no long")
    got = {r["customer_id"]: r for r in customers.normalize_customers(feed).collect()}
    assert (got["1"]["email"], got["1"]["display_name"], got["1"]["country_code"],
            got["1"]["opt_in_status"]) == ("user1@example.com", "User 1", "Sin", True)
    assert (got["2"]["email"], got["2"]["country_code"], got["2"]["opt_in_status"]) == ("X@Y.COM ", "XX", False)
    assert (got["3"]["email"], got["3"]["opt_in_status"]) == ("a@b.c", False)
    assert got["4"]["opt_in_status"] is False and got["4"]["role"] == "customer"


def test_product_names_lose_one_trailing_number(spark):
    feed = spark.createDataFrame(
        [("1", "Desk Lamp 42", "Home", 2.675, 1), ("2", "Model 3 200", None, None, 2),
         ("3", "USB3", "Toys", 1.0, 3), ("4", None, "Toys", 1.0, 4), ("5", "Lamp 7  ", "Toys", 1.0, 5)],
        "product_id string, name string, category string, price_usd double, line_no long")
    got = {r["product_id"]: (r["name"], r["category"], str(r["unit_price"]))
           for r in catalog.normalize_products(feed).collect()}
    assert got == {"1": ("Desk Lamp", "Home", "2.68"), "2": ("Model 3", "Uncategorized", "0.00"),
                   "3": ("USB3", "Toys", "1.00"), "4": ("Product", "Toys", "1.00"),
                   "5": ("Lamp 7  ", "Toys", "1.00")}


def test_lenient_and_strict_event_cleaning(spark):
    clicks = spark.createDataFrame(
        [(1, "s", "PURCHASE", 6.0, T0, T0), (2, "s", "remove_from_cart", None, None, T0),
         (3, "", None, 1.0, T0, T0), (3, "", None, 1.0, T0, T0)],
        "event_id long, session_id string, event_type string, product_id double, "
        "event_time timestamp, received_at timestamp")
    sessions = spark.createDataFrame([("s", "10", 1), ("s", "9", 2)],
                                     "session_id string, customer_id string, line_no long")
    lenient = {r["event_seq"]: (r["action_type"], r["product_id"], r["customer_id"])
               for r in clickstream.normalize_events(clicks, sessions, T0).collect()}
    assert lenient == {1: ("purchase", "6", "9"), 2: ("page_view", None, "9"),
                       3: ("page_view", "1", "unknown")}
    strict = {r["event_seq"]: (r["accepted"], r["reject_reason"], r["session_id"] != "")
              for r in clickstream.validate_events(clicks).collect()}
    assert strict == {1: (False, "invalid_action", True), 2: (False, "invalid_action", True),
                      3: (False, "missing_action", True)}


def test_expiry_keeps_exactly_thirty_days(spark):
    as_of = dt.datetime(2025, 4, 1)
    buckets = spark.createDataFrame(
        [("c", "keep", as_of - dt.timedelta(days=30)), ("c", "drop", as_of - dt.timedelta(days=30, seconds=1)),
         ("c", "empty", None)], "customer_id string, session_id string, end_time timestamp")
    kept = sorted(r["session_id"] for r in clickstream.expire_sessions(buckets, as_of).collect())
    assert kept == ["empty", "keep"]


def test_buckets_round_trip_through_flatten(spark):
    rows = [(3, "c", "s", "page_view", "1", at(2)), (1, "c", "s", "add_to_cart", None, at(1)),
            (2, "c", "s", "checkout", "2", at(1)), (4, "d", "t", "purchase", "3", at(0))]
    flat = clickstream.flatten_sessions(clickstream.bucket_sessions(ev(spark, rows)))
    got = [(r["session_id"], r["pos"], r["action_type"]) for r in flat.orderBy("session_id", "pos").collect()]
    assert got == [("s", 0, "add_to_cart"), ("s", 1, "checkout"), ("s", 2, "page_view"), ("t", 0, "purchase")]


def test_search_treats_percent_and_underscore_as_wildcards(spark):
    prods = spark.createDataFrame([("1", "Smart Kettle", "Home"), ("2", "Smartwatch", "electronics"),
                                   ("3", "Back\\slash", "Home")], "product_id string, name string, category string")
    assert {r["product_id"] for r in catalog.search_products(prods, None, "s_art").collect()} == {"1", "2"}
    assert {r["product_id"] for r in catalog.search_products(prods, "ELEC", "%watch").collect()} == {"2"}
    assert {r["product_id"] for r in catalog.search_products(prods, None, "k\\s").collect()} == {"3"}


def test_order_times_and_payloads_with_text_after_them_are_rejected(spark):
    """Made-up rows: each holds a valid value followed by something else."""
    times = spark.createDataFrame([("2025-01-01 00:00:00",), ("2025-01-01 00:00:00\n",)], "t string")
    assert [r[0] is None for r in times.select(values.parse_utc_time(F.col("t"))).collect()] == [False, True]
    event = '{"order_id":"1","customer_id":"7","total_amount":1.0,"status":"pending"}'
    texts = [event, f" {event}\n", event + " junk", event + " junk }", event + event, f"{event},{event}",
             event + ',"end":1}', f"[{event}]", '"text"', "", "{"]
    outbox = spark.createDataFrame([(i, "1", "order_created", p, at(0), False) for i, p in enumerate(texts)],
                                   FEED_SCHEMAS["outbox_feed"])
    assert [r["total_orders"] for r in changes.customer_order_summary(outbox).collect()] == [2]


def test_search_lowers_each_character_on_its_own(spark):
    products = spark.createDataFrame([("1", "ΟΔΟΣΑ", "c")], "product_id string, name string, category string")
    assert catalog.search_products(products, search="ΟΔΟΣ").count() == 1


def test_a_late_purchase_withdraws_the_alert_and_the_flag(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    adds = ev(spark, [(i, "1", s, "add_to_cart", "9", at(i)) for s, ids in [("a", (1, 2, 3)), ("b", (4, 5, 6))] for i in ids])
    maintain.track_events(store, adds, (3, 60))
    assert {r["event_seq"] for r in store.read("alerts").collect()} == {3, 6}
    for _ in range(2):
        maintain.track_events(store, ev(spark, [(7, "1", "a", "purchase", "9", at(2))]), (3, 60))
        assert {r["event_seq"] for r in store.read("alerts").collect()} == {6}
        assert {r["session_id"]: (r["event_count"], r["flagged"]) for r in store.read("user_sessions").collect()} \
            == {"a": (4, False), "b": (3, True)}
