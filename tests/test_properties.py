"""Generated inputs: operators against brute-force Python, and results that do not
depend on how Spark partitions the rows. All rows here are made up."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import allocation, fraud

T0 = dt.datetime(2025, 6, 1)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

event_rows = st.lists(st.tuples(
    st.sampled_from(["s1", "s2"]),
    st.sampled_from(["page_view", "add_to_cart", "add_to_cart", "purchase"]),
    st.integers(0, 40)), min_size=0, max_size=40)


def brute_velocity(rows, threshold, window):
    hits = {}
    for seq, (sess, act, sec) in enumerate(rows):
        if act != "add_to_cart":
            continue
        win = [(a, s) for q, (ss, a, s) in enumerate(rows)
               if ss == sess and sec - window <= s <= sec and (s < sec or q <= seq)]
        if len(win) >= threshold and all(a != "purchase" for a, _ in win):
            hits[seq] = len(win)
    return hits


@SLOW
@given(event_rows, st.integers(1, 4), st.integers(1, 10))
def test_velocity_equals_brute_force(spark, rows, threshold, window):
    df = spark.createDataFrame(
        [(q, "c", sess, act, None, T0 + dt.timedelta(seconds=sec)) for q, (sess, act, sec) in enumerate(rows)],
        "event_seq long, customer_id string, session_id string, action_type string, "
        "product_id string, event_time timestamp")
    got = {r["event_seq"]: r["event_count"] for r in fraud.velocity_hits(df, threshold, window).collect()}
    assert got == brute_velocity(rows, threshold, window)


line_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "zz"]), st.integers(-1, 6),
                               st.integers(0, 5)), min_size=0, max_size=30)


def brute_allocation(lines, stock):
    left = dict(stock)
    out = {}
    order = sorted(range(len(lines)), key=lambda i: (lines[i][2], f"o{i:03d}", i))
    for i in order:
        pid, qty, _ = lines[i]
        ok = pid in left and 1 <= qty <= left[pid]
        if ok:
            left[pid] -= qty
        out[i] = (ok, left.get(pid))
    return out


@SLOW
@given(line_rows, st.integers(1, 8))
def test_allocation_equals_brute_force(spark, lines, stock):
    items = spark.createDataFrame([(i, f"o{i:03d}", pid, qty) for i, (pid, qty, _) in enumerate(lines)],
                                  "item_id long, order_id string, product_id string, quantity int")
    orders = spark.createDataFrame([(f"o{i:03d}", T0 + dt.timedelta(days=day)) for i, (_, _, day) in enumerate(lines)],
                                   "order_id string, order_date timestamp")
    products = spark.createDataFrame([("a", stock), ("b", stock)], "product_id string, stock_quantity int")
    got = {r["item_id"]: (r["accepted"], r["stock_after"])
           for r in allocation.allocate_lines(items, orders, products).collect()}
    assert got == brute_allocation(lines, {"a": stock, "b": stock})


def test_results_ignore_partitioning(spark, feeds_small):
    from shoplens.plans import analytics, clicks, shop
    from tests.compare import rows_of_spark
    jobs = [analytics.rfm_segments, shop.allocate_lines, shop.place_orders, clicks.velocity_hits,
            clicks.session_stats, analytics.sales_by_category]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([rows_of_spark(job(spark, feeds_small)) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_approximate_funnel_is_within_five_percent(spark, feeds_mid):
    from shoplens.plans import clicks
    exact = {r["stage"]: r["count"] for r in clicks.funnel(spark, feeds_mid).collect()}
    approx = {r["stage"]: r for r in clicks.approx_funnel(spark, feeds_mid).collect()}
    for stage, n in exact.items():
        assert abs(approx[stage]["count"] - n) <= 0.05 * n
        assert (n == 0) == (approx[stage]["count"] == 0)
    assert approx["page_view"]["conversion_rate"] == 100.0


order_rows = st.lists(st.tuples(st.integers(0, 4), st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                                                                      st.integers(0, 3)),
                                                            min_size=0, max_size=3)),
                      min_size=1, max_size=14)


@SLOW
@given(order_rows, st.integers(1, 4))
def test_admission_equals_brute_force(spark, rows, stock):
    from pyspark.sql import functions as F
    items = [(i * 10 + j, f"o{i:02d}", pid, q) for i, (_, lines) in enumerate(rows)
             for j, (pid, q) in enumerate(lines)]
    orders_df = spark.createDataFrame([(f"o{i:02d}", "c", T0 + dt.timedelta(days=day))
                                       for i, (day, _) in enumerate(rows)],
                                      "order_id string, customer_id string, order_date timestamp")
    items_df = spark.createDataFrame(items, "item_id long, order_id string, product_id string, quantity int")
    products = spark.createDataFrame([("a", stock, 1.0), ("b", stock, 2.0)],
                                     "product_id string, stock_quantity int, unit_price double") \
        .withColumn("unit_price", F.col("unit_price").cast("decimal(18,2)"))
    got = {r["order_id"]: r["accepted"] for r in
           allocation.place_orders(orders_df, items_df, products).collect()}
    left = {"a": stock, "b": stock}
    want = {}
    for i in sorted(range(len(rows)), key=lambda i: (rows[i][0], i)):
        lines = rows[i][1]
        need = {}
        for pid, q in lines:
            need[pid] = need.get(pid, 0) + q
        ok = bool(lines) and all(p in left and q <= left[p] for p, q in need.items()) \
            and all(q >= 1 for _, q in lines) and all(q <= stock for _, q in lines)
        if ok:
            for p, q in need.items():
                left[p] -= q
        want[f"o{i:02d}"] = ok
    assert got == want


boundary_rows = st.lists(st.tuples(
    st.sampled_from(["s1", "s2"]),
    st.sampled_from(["page_view", "add_to_cart", "add_to_cart", "purchase"]),
    st.builds(lambda h, off: h * 3600 + off, st.integers(1, 3), st.integers(-70, 70))),
    min_size=0, max_size=40)


@SLOW
@given(boundary_rows, st.integers(1, 5))
def test_velocity_across_split_boundaries_equals_brute_force(spark, rows, threshold):
    df = spark.createDataFrame(
        [(q, "c", sess, act, None, T0 + dt.timedelta(seconds=sec)) for q, (sess, act, sec) in enumerate(rows)],
        "event_seq long, customer_id string, session_id string, action_type string, "
        "product_id string, event_time timestamp")
    got = {r["event_seq"]: r["event_count"] for r in fraud.velocity_hits(df, threshold, 60).collect()}
    assert got == brute_velocity(rows, threshold, 60)
