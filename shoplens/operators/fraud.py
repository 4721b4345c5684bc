"""Fraud velocity rule, session flags and alert records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000


def _chunk_micros(window_seconds: int) -> int:
    """Length of the time chunks a session is split into (at least 8 windows, 1 h)."""
    return max(3600, 8 * window_seconds) * _US


def velocity_hits(events: DataFrame, threshold: int = 10, window_seconds: int = 60) -> DataFrame:
    """Cart adds preceded by at least ``threshold`` session events in the trailing window.

    The window of an add at time t holds the same (customer, session) events with
    time in [t - window_seconds, t] that come no later than the add in (time, seq)
    order, so later events with the same timestamp are excluded. A hit needs no
    purchase in the window. Every qualifying add is its own hit.

    A session is cut into time chunks of several window lengths, and the events in
    the last window of each chunk are copied into the next chunk as context, so a
    very busy session is spread over many tasks while each window stays whole.
    """
    w_us = window_seconds * _US
    chunk = _chunk_micros(window_seconds)
    # Only what the windows need is moved; the time is put together again for the hits.
    base = events.select("event_seq", "customer_id", "session_id", (F.col("action_type") == "add_to_cart").alias("_add"),
                         (F.col("action_type") == "purchase").cast("int").alias("_purchase"), "event_time",
                         F.unix_micros("event_time").alias("_us")) \
        .where(F.col("event_time").isNotNull()).drop("event_time")
    base = base.withColumn("_chunk", F.floor(F.col("_us") / chunk).cast("bigint"))
    home = base.withColumn("_home", F.lit(True))
    context = (base.where(F.col("_us") >= (F.col("_chunk") + 1) * chunk - w_us)
               .withColumn("_chunk", F.col("_chunk") + 1)
               .withColumn("_home", F.lit(False)))
    rows = home.unionByName(context)
    keys = ["customer_id", "session_id", "_chunk"]
    trailing = Window.partitionBy(*keys).orderBy("_us").rangeBetween(-w_us, 0)
    same_time_later = Window.partitionBy(*keys, "_us").orderBy("event_seq") \
        .rowsBetween(1, Window.unboundedFollowing)
    counted = (rows
               .withColumn("_n", F.count(F.lit(1)).over(trailing)
                           - F.coalesce(F.count(F.lit(1)).over(same_time_later), F.lit(0)))
               .withColumn("_p", F.sum("_purchase").over(trailing)
                           - F.coalesce(F.sum("_purchase").over(same_time_later), F.lit(0))))
    hits = counted.where(F.col("_home") & F.col("_add")
                         & (F.col("_n") >= threshold) & (F.col("_p") == 0))
    return hits.select(
        "event_seq", "customer_id", "session_id", F.timestamp_micros("_us").alias("event_time"),
        F.col("_n").cast("bigint").alias("event_count"),
        F.lit(window_seconds).cast("int").alias("window_seconds"),
        F.format_string("Rapid cart activity: %d events in %ds with no purchase.",
                        F.col("_n"), F.lit(window_seconds)).alias("reason"))


def flag_sessions(buckets: DataFrame, hits: DataFrame) -> DataFrame:
    """Buckets with ``flagged`` set where a hit exists; a flag is never cleared."""
    hit_keys = hits.select("customer_id", "session_id").distinct().withColumn("_hit", F.lit(True))
    return buckets.join(hit_keys, ["customer_id", "session_id"], "left") \
        .withColumn("flagged", F.coalesce(F.col("flagged"), F.lit(False))
                    | F.coalesce(F.col("_hit"), F.lit(False))) \
        .drop("_hit")


def alert_records(hits: DataFrame, alert_type: str = "fraud") -> DataFrame:
    """One unacknowledged alert per hit; the id derives from the hit, so rewrites dedupe."""
    return hits.select(
        F.sha2(F.concat_ws(":", F.lit(alert_type), F.col("event_seq").cast("string")), 256)
        .substr(1, 32).alias("alert_id"),
        "event_seq", "customer_id",
        F.concat(F.lit("Fraud Alert: "), F.col("reason")).alias("message"),
        F.lit(alert_type).alias("alert_type"),
        F.col("event_time").alias("created_at"),
        F.lit(False).alias("acknowledged"))


def recent_alerts(alerts: DataFrame, limit: int = 20) -> DataFrame:
    """The newest alerts, acknowledged or not; ties by event_seq."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    return (alerts.orderBy(F.col("created_at").desc(), F.col("event_seq").asc()).limit(limit)
            .select("event_seq", "customer_id", "message", "alert_type", "created_at",
                    "acknowledged"))
