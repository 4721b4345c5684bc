"""The live shop on a loaded store, against SQL over the feeds and a replay of the requests."""

import os
import tempfile

import pyarrow.parquet as pq

from shoplens.plans import expected_sql as ref
from shoplens.plans import live
from shoplens.sources.store import Store
from tests.compare import duck
from tests.test_order_requests import ORDER, replay
from tests.test_streaming import add_parts, split_feed

STREAMS = {"order_requests": ORDER, "live_order_updates": ["received_at", "update_id"]}


def expected(src, requests):
    """Totals of the tables by name."""
    con = duck(src)
    cut = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
    loaded = ref.CLEAN_EVENTS.replace("PARTITION BY event_id) AS rn FROM click_feed)",
                                      f"PARTITION BY event_id) AS rn FROM click_feed WHERE received_at < {cut})")
    assert loaded != ref.CLEAN_EVENTS
    later = ref.LIVE_EVENTS[ref.LIVE_EVENTS.index("live_events AS"):]
    events = ref._with(loaded, later, f"""
stored AS (
  SELECT *, false AS live FROM clean_events
  UNION ALL SELECT * EXCLUDE (received_at), true FROM live_events WHERE received_at >= {cut}
)""", ref.velocity_sql("stored"), "alerted AS (SELECT h.* FROM velocity_hits h JOIN stored USING (event_seq) WHERE live)")
    one = lambda sql: con.execute(sql).fetchone()[0]
    want = {
        "events": one(events + "SELECT count(*) FROM stored"),
        "alerts": one(events + "SELECT count(*) FROM alerted"),
        "flagged_sessions": one(events + "SELECT count(*) FROM (SELECT DISTINCT customer_id, session_id FROM alerted)"),
        "page_view_sessions": one(events + "SELECT count(DISTINCT session_id) FROM stored WHERE action_type = 'page_view'"),
        "user_sessions": one(events + """SELECT count(*) FROM (
            SELECT customer_id, session_id FROM stored
            UNION SELECT coalesce(customer_id, 'unknown'), session_id FROM session_feed)"""),
        "order_audit_log": one(f"SELECT count(*) FROM ({ref.STREAM_AUDIT_LOG_SQL})"),
    }
    products = con.execute(ref.STOCK_BANDS_SQL).fetchall()
    prices = dict(con.execute(ref._with(ref.CLEAN_PRODUCTS) + "SELECT product_id, unit_price FROM clean_products").fetchall())
    verdicts, stock = replay(requests, [{"product_id": p, "unit_price": prices[p], "stock": n} for p, n, _ in products])
    accepted = {r: v for r, v in verdicts.items() if v[1]}
    known = {c for c, in con.execute(ref._with(ref.CLEAN_CUSTOMERS, ref.RESOLVED_CUSTOMERS)
                                     + "SELECT customer_id FROM resolved_customers").fetchall()}
    items = {r["request_id"]: len(r["items"] or []) for r in requests}
    sold = one(f"SELECT count(*) FROM ({ref.ALLOCATE_LINES_SQL}) WHERE accepted")
    return want | {
        "users": len(known | {v[0] for v in accepted.values()}),
        "orders": one("SELECT count(DISTINCT order_id) FROM order_feed") + len(accepted),
        "order_items": sold + sum(items[r] for r in accepted),
        "customer_order_summary": len({v[0] for v in accepted.values()}),
        "processed_events": len(accepted),
        "stock_units": sum(stock.values()),
    }


def test_any_batches_and_a_restart_give_the_expected_tables(spark, feeds_odd):
    src = feeds_odd
    dst, store_dir = tempfile.mkdtemp(prefix="shoplens-shop-"), tempfile.mkdtemp(prefix="shoplens-live-store-")
    for feed in ["customer_feed", "product_feed", "order_feed", "order_line_feed", "session_feed", "click_feed"]:
        pq.write_table(pq.read_table(os.path.join(src, f"{feed}.parquet")), os.path.join(dst, f"{feed}.parquet"))
    for feed, order in STREAMS.items():
        split_feed(src, feed, order, 2, dst, first=1)
    live.live_store(spark, dst, store_dir, max_files_per_trigger=1)
    for feed, order in STREAMS.items():
        add_parts(src, feed, order, 2, dst, start=1)
    got = {r["metric"]: r["value"] for r in live.live_store(spark, dst, store_dir, max_files_per_trigger=1).collect()}
    want = expected(src, spark.read.parquet(os.path.join(src, "order_requests.parquet")).collect())
    assert got == want
    assert Store(spark, store_dir).count("quarantine") > 0
