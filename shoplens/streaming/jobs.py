"""Live jobs: feeds read as streams that keep the stored tables current.

Every job hands its micro-batches to a step of ``shoplens.plans.maintain``, which stores new
rows once and works out the periods they fall in again. A batch costs as much as its periods,
whatever the history, and no state has to expire. Late and repeated rows, batches of any size, and a
restart at any point lead to the same tables, which batch jobs read and extend too. Progress
through the files is kept in the store's ``_checkpoints`` folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.values import utc
from shoplens.operators import clickstream
from shoplens.plans import maintain
from shoplens.session import saved
from shoplens.sources.feeds import read_feed, stream_feed
from shoplens.sources.store import Store

Rule = tuple[int, int]


def _start(rows: DataFrame, name: str, store: Store, apply: Callable[[Store, DataFrame], None]) -> StreamingQuery:
    def sink(batch: DataFrame, _: int) -> None:
        apply(Store(batch.sparkSession, store.root), batch)

    return (rows.writeStream.queryName(name)
            .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
            .foreachBatch(sink).trigger(availableNow=True).start())


def _clicks(store: Store, feeds_dir: str, max_files: int | None, since: dt.datetime | None) -> DataFrame:
    clicks = stream_feed(store.spark, feeds_dir, "click_feed", max_files)
    return clicks if since is None else clicks.where(F.col("received_at") >= utc(since))


def start_tracking(store: Store, feeds_dir: str, max_files: int | None = None, rule: Rule | None = None,
                   since: dt.datetime | None = None) -> StreamingQuery:
    """Keep events, session buckets and statistics current; with ``rule`` alerts and flags too.

    With ``since`` the store holds the clicks received before then: later ones follow them in their
    session buckets, and only later ones raise alerts.
    """
    # The owner lookup aggregates the whole sessions feed: once per start, not per batch.
    owners = saved(clickstream.session_owners(read_feed(store.spark, feeds_dir, "session_feed")))
    name = "clicks" if rule is None else f"clicks-{rule[0]}-{rule[1]}"

    def track(target: Store, batch: DataFrame) -> None:
        # Within the batch, one shuffle serves the owner lookup and the removal of repeats.
        events = clickstream.live_events(batch, None, owners, keep_arrival=False)
        maintain.track_events(target, events, rule, 0 if since is None else 1)

    return _start(_clicks(store, feeds_dir, max_files, since), name, store, track)


def start_quarantine(store: Store, feeds_dir: str, max_files: int | None = None,
                     since: dt.datetime | None = None) -> StreamingQuery:
    """Store rejected clicks with their reason."""
    return _start(_clicks(store, feeds_dir, max_files, since), "quarantine", store,
                  maintain.quarantine_clicks)


def start_customer_summary(store: Store, feeds_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Keep the customers' order totals current and mark the consumed events processed."""
    return _start(stream_feed(store.spark, feeds_dir, "outbox_feed", max_files), "customer-summary", store,
                  maintain.summarize_changes)


def start_order_updates(store: Store, feeds_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Keep the stored orders and their audit log current."""
    return _start(stream_feed(store.spark, feeds_dir, "live_order_updates", max_files), "order-updates", store,
                  maintain.upsert_stored_orders)


def start_order_requests(store: Store, feeds_dir: str, customer_rows: DataFrame, max_files: int | None = None,
                         summarize: bool = False) -> StreamingQuery:
    """Admit order requests against the stored stock as they arrive.

    With ``summarize`` each batch also brings the customers' order totals up to date.
    """
    settle = maintain.settle_requests if summarize else maintain.admit_requests
    return _start(stream_feed(store.spark, feeds_dir, "order_requests", max_files), "order-requests", store,
                  lambda target, batch: settle(target, batch, customer_rows))


def finish(*queries: StreamingQuery) -> None:
    """Wait until the files present are consumed; a failed stream raises its error."""
    for query in queries:
        query.awaitTermination()
