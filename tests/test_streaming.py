"""Streaming jobs equal their batch counterparts, across micro-batches and a restart.

The feeds are split into several files in arrival order so that each file is one
micro-batch; the second half of the files is added only after a first run has
stopped, and the job is started again on the same store.
"""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shoplens.operators import changes, clickstream, fraud, orders
from shoplens.plans import live
from shoplens.sources.feeds import Feeds
from tests.compare import rows_of_spark


def split_feed(src_dir: str, feed: str, order: list[str], parts: int, dst: str, first: int) -> None:
    table = pq.read_table(os.path.join(src_dir, f"{feed}.parquet"))
    table = table.take(pc.sort_indices(table, [(c, "ascending") for c in order]))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        if i < first:
            pq.write_table(table.slice(i * step, step), os.path.join(dst, f"{feed}-{i:03d}.parquet"))


def add_parts(src_dir: str, feed: str, order: list[str], parts: int, dst: str, start: int) -> None:
    table = pq.read_table(os.path.join(src_dir, f"{feed}.parquet"))
    table = table.take(pc.sort_indices(table, [(c, "ascending") for c in order]))
    step = -(-table.num_rows // parts)
    for i in range(start, parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"{feed}-{i:03d}.parquet"))


@pytest.fixture(params=["feeds_small", "feeds_odd"])
def live_feeds(request):
    src = request.getfixturevalue(request.param)
    dst = tempfile.mkdtemp(prefix="shoplens-live-feeds-")
    pq.write_table(pq.read_table(os.path.join(src, "session_feed.parquet")),
                   os.path.join(dst, "session_feed.parquet"))
    return src, dst


PARTS = 6
CLICK_ORDER = ["received_at", "event_id"]
OUTBOX_ORDER = ["created_at", "event_id"]


def _run_twice(job, spark, src, dst, feed, order):
    """First run on half the files, restart on the same store with all of them."""
    store = tempfile.mkdtemp(prefix="shoplens-live-store-")
    split_feed(src, feed, order, PARTS, dst, first=PARTS // 2)
    job(spark, dst, store_dir=store, max_files_per_trigger=1).count()
    add_parts(src, feed, order, PARTS, dst, start=PARTS // 2)
    return job(spark, dst, store_dir=store, max_files_per_trigger=1)


def test_stream_buckets_and_stats_equal_batch(spark, live_feeds):
    src, dst = live_feeds
    batch_events = clickstream.live_events(Feeds(spark, src).click_feed, Feeds(spark, src).session_feed)
    buckets = _run_twice(live.stream_session_buckets, spark, src, dst, "click_feed", CLICK_ORDER)
    assert rows_of_spark(buckets) == rows_of_spark(clickstream.bucket_sessions(batch_events.drop("received_at")))
    store = tempfile.mkdtemp(prefix="shoplens-live-store-")
    stats = live.stream_session_stats(spark, dst, store_dir=store, max_files_per_trigger=2)
    assert rows_of_spark(stats) == rows_of_spark(clickstream.session_stats(batch_events))


@pytest.mark.parametrize("threshold, window", [(10, 60), (3, 21600)])
def test_stream_velocity_equals_batch(spark, live_feeds, threshold, window):
    src, dst = live_feeds
    batch_events = clickstream.live_events(Feeds(spark, src).click_feed, Feeds(spark, src).session_feed)

    def job(spark, feeds_dir, store_dir, max_files_per_trigger):
        return live.stream_velocity_hits(spark, feeds_dir, store_dir, max_files_per_trigger,
                                         threshold, window)
    hits = _run_twice(job, spark, src, dst, "click_feed", CLICK_ORDER)
    expected = fraud.velocity_hits(batch_events, threshold, window)
    assert rows_of_spark(hits) == rows_of_spark(expected)
    if threshold == 3:
        assert len(rows_of_spark(expected)) > 0


def test_stream_customer_summary_equals_batch(spark, live_feeds):
    src, dst = live_feeds
    summary = _run_twice(live.stream_customer_summary, spark, src, dst, "outbox_feed", OUTBOX_ORDER)
    expected = changes.customer_order_summary(Feeds(spark, src).outbox_feed)
    assert rows_of_spark(summary) == rows_of_spark(expected)


def test_stream_audit_log_equals_batch(spark, live_feeds):
    src, dst = live_feeds
    pq.write_table(pq.read_table(os.path.join(src, "order_feed.parquet")), os.path.join(dst, "order_feed.parquet"))
    log = _run_twice(live.stream_audit_log, spark, src, dst, "live_order_updates", ["received_at", "update_id"])
    feeds = Feeds(spark, src)
    expected = orders.audit_order_changes(orders.normalize_orders(feeds.order_feed),
                                          feeds.live_order_updates.drop("received_at"))
    assert rows_of_spark(log) == rows_of_spark(expected)


def test_live_clickstream_counts(spark, live_feeds):
    src, dst = live_feeds
    split_feed(src, "click_feed", CLICK_ORDER, 3, dst, first=3)
    store = tempfile.mkdtemp(prefix="shoplens-live-store-")
    got = {r["sink"]: r["row_count"] for r in
           live.live_clickstream(spark, dst, store_dir=store, max_files_per_trigger=1).collect()}
    f = Feeds(spark, src)
    events = clickstream.live_events(f.click_feed, f.session_feed)
    assert got["quarantine"] == clickstream.validate_events(f.click_feed).where("not accepted").count()
    assert got["user_sessions"] == clickstream.bucket_sessions(events.drop("received_at")).count()
    assert got["session_stats"] == clickstream.session_stats(events).count()
    assert got["alerts"] == fraud.velocity_hits(events).count()
