"""The shop's stored tables: Parquet folders under one root, partitioned by date or key.

Facts (events, orders, order lines, change events) are appended once per key. Everything
that follows from them (session buckets and statistics, fraud hits, audit log, customer
totals) is kept per period: it is worked out again for the periods that change, and Spark's
dynamic partition overwrite replaces those and no others. A step that was stopped can therefore
be run again, and its cost follows the periods it touches, not the history. Readers see whole
sessions and customers, put together from their periods.

A period is a month. Set ``spark.shoplens.period`` to ``day`` before the first load where a
month of clicks is too much to write at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.operators import changes, clickstream
from shoplens.session import saved

PART = "part"
# The partition of rows without a date.
UNDATED = "none"
# Partitions of the tables that are split by key.
KEY_PARTS = 16

# Schemas of the stored tables.
STORE_SCHEMAS: dict[str, str] = {
    "users": "customer_id string, username string, email string, display_name string, "
             "country_code string, opt_in_status boolean, role string, is_placeholder boolean",
    "products": "product_id string, name string, category string, unit_price decimal(18,2), "
                "stock_quantity int",
    "orders": "order_id string, customer_id string, order_date timestamp, "
              "total_amount decimal(18,2), status string",
    "order_items": "item_id bigint, order_id string, product_id string, quantity int",
    "outbox": "event_id string, aggregate_id string, event_type string, payload string, "
              "created_at timestamp, processed boolean",
    "order_audit_log": "update_id bigint, order_id string, field_name string, old_value string, "
                       "new_value string, changed_by string, changed_at timestamp",
    "alerts": "alert_id string, event_seq bigint, customer_id string, message string, "
              "alert_type string, created_at timestamp, acknowledged boolean",
    # One row per session, period and load; ``load`` numbers the loads that brought the events.
    # A flagged session has a row without events for its flag in each period concerned.
    "user_sessions": "customer_id string, session_id string, load int, "
                     "events array<struct<action_type:string,product_id:string,timestamp:timestamp>>, "
                     "event_count bigint, start_time timestamp, end_time timestamp, flagged boolean, "
                     "first_event_seq bigint",
    # One row per row of ``user_sessions`` with events.
    "session_stats": "session_id string, customer_id string, total_events bigint, "
                     "first_event_time timestamp, last_event_time timestamp, "
                     "event_counts map<string,bigint>, first_event_seq bigint",
    "events": "event_seq bigint, customer_id string, session_id string, action_type string, "
              "product_id string, event_time timestamp, load int",
    # One row per customer and period.
    "customer_order_summary": "customer_id string, total_orders bigint, total_spent decimal(18,2), "
                              "last_order_date timestamp, last_updated timestamp",
    "funnel_metrics": "stage string, count bigint, conversion_rate double, computed_at timestamp",
    # Mergeable sketches of who reached each funnel stage on a day.
    "funnel_days": "day date, action_type string, sessions binary, customers binary",
    "velocity_hits": "event_seq bigint, customer_id string, session_id string, event_time timestamp, "
                     "event_count bigint, window_seconds int, reason string",
    "quarantine": "event_seq bigint, session_id string, action_type string, accepted boolean, "
                  "reject_reason string",
    # Order lines that have competed for stock, refused ones included.
    "judged_items": "item_id bigint",
    # Units taken from stock per product and period of the order.
    "sold_units": "product_id string, units bigint",
    # Order requests as they were judged when they arrived.
    "request_verdicts": "request_id bigint, customer_id string, accepted boolean, reject_reason string, "
                        "total_amount decimal(18,2), received_at timestamp",
    # Applied order updates, and the updated orders as they were before the first one.
    "order_updates": "update_id bigint, order_id string, status string, total_usd double, "
                     "updated_at timestamp",
    "order_origins": "order_id string, customer_id string, order_date timestamp, "
                     "total_amount decimal(18,2), status string",
}

# Keys of the tables; the first column of each is never null.
STORE_KEYS: dict[str, list[str]] = {
    "users": ["username"],
    "products": ["product_id"],
    "orders": ["order_id"],
    "order_items": ["item_id"],
    "outbox": ["event_id"],
    "order_audit_log": ["update_id", "field_name"],
    "alerts": ["event_seq"],
    "user_sessions": ["session_id", "customer_id", "load"],
    "session_stats": ["session_id"],
    "events": ["event_seq"],
    "customer_order_summary": ["customer_id"],
    "funnel_metrics": ["stage"],
    "funnel_days": ["day", "action_type"],
    "velocity_hits": ["event_seq"],
    "quarantine": ["event_seq"],
    "judged_items": ["item_id"],
    "sold_units": ["product_id"],
    "request_verdicts": ["request_id"],
    "order_updates": ["update_id"],
    "order_origins": ["order_id"],
}


def period(spark: SparkSession) -> str:
    """What the tables are partitioned by: ``month`` or ``day``."""
    return spark.conf.get("spark.shoplens.period", "month")


def period_before(spark: SparkSession, part: str, days: int) -> str:
    """The partition of the date this many days before a partition begins."""
    date = dt.date.fromisoformat(part) - dt.timedelta(days=days)
    return (date.replace(day=1) if period(spark) == "month" else date).isoformat()


def period_of(time: Column) -> Column:
    """The partition of a row with this time."""
    days = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    start = F.trunc(days, "month") if period(SparkSession.active()) == "month" else days
    return F.coalesce(start.cast("string"), F.lit(UNDATED))


# The time that says in which period's partition a row lies. Tables about an order's lines and
# updates follow the order's period, which the caller gives in the column ``part``.
TIME_OF: dict[str, str] = {
    "orders": "order_date",
    "order_origins": "order_date",
    "outbox": "created_at",
    "alerts": "created_at",
    "events": "event_time",
    "velocity_hits": "event_time",
    "user_sessions": "start_time",
    "session_stats": "first_event_time",
    "request_verdicts": "received_at",
}


def part_of(table: str) -> Column:
    """The partition of a row of this table."""
    if table in TIME_OF:
        return period_of(F.col(TIME_OF[table]))
    if table == "users":
        return F.pmod(F.xxhash64("username"), F.lit(KEY_PARTS)).cast("string")
    if table == "quarantine":  # ids grow with time
        return F.floor(F.col("event_seq") / 10_000_000).cast("string")
    return F.lit(UNDATED)


# How the rows of several periods become one row per session or customer.
_WHOLE = {
    "user_sessions": clickstream.join_session_parts,
    "session_stats": clickstream.join_stats_parts,
    "customer_order_summary": changes.join_summaries,
}


def gather(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with each partition's in at most ``KEY_PARTS`` tasks, split by ``key`` (column ``share``).

    What is grouped by ``part``, ``share`` and other columns can be written without another shuffle.
    """
    return rows.withColumn("share", F.pmod(F.xxhash64(key), F.lit(KEY_PARTS))).repartition(PART, "share")


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path(table))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def rows(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The stored rows with their partition, of some partitions only if ``parts`` are given."""
        schema = STORE_SCHEMAS.get(table)
        if not self.exists(table):
            if schema is None:
                raise FileNotFoundError(f"no stored table {table!r} under {self.root}")
            return self.spark.createDataFrame([], f"{schema}, {PART} string")
        reader = self.spark.read
        if schema is None:  # a snapshot keeps the schema it was written with
            return reader.parquet(self._path(table)).drop(PART).dropna("all")
        stored = reader.schema(f"{schema}, {PART} string").parquet(self._path(table))
        if parts is not None:
            stored = stored.where(F.col(PART).isin(list(parts)))
        return stored.where(F.col(STORE_KEYS[table][0]).isNotNull())  # see ``replace_parts``

    def read(self, table: str) -> DataFrame:
        """The table as its users know it; an absent table is empty with its schema."""
        rows = self.rows(table)
        return _WHOLE[table](rows) if table in _WHOLE else rows.drop(PART)

    def count(self, table: str) -> int:
        return self.read(table).count()

    def is_empty(self, table: str) -> bool:
        return not self.exists(table) or self.rows(table).isEmpty()

    def placed(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` with the partition of each row."""
        return df if PART in df.columns else df.withColumn(PART, part_of(table))

    def parts_of(self, placed: DataFrame) -> list[str]:
        """The partitions that some rows fall into: as many as periods or key ranges."""
        return [row[PART] for row in placed.select(PART).distinct().collect()]

    def _write(self, table: str, placed: DataFrame, mode: str, gathered: bool = False) -> None:
        if table in STORE_SCHEMAS:
            placed = placed.select(*_columns(table), PART)
        # Small partitions are written by one task each, large ones by several.
        rows = placed if gathered else placed.hint("rebalance", PART)
        (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(PART).parquet(self._path(table)))

    def replace_parts(self, table: str, df: DataFrame, parts: Iterable[str], gathered: bool = False) -> None:
        """Make ``df`` the whole content of these partitions; others stay as they are.

        Spark replaces the partitions that get rows, so one row of nulls goes to each. Readers
        leave it out. ``gathered`` rows are written where they are (see ``gather``).
        """
        placed = self.placed(table, df)
        if table in STORE_SCHEMAS:
            placed = placed.select(*_columns(table), PART)
        blank = self.spark.createDataFrame([(part,) for part in sorted(set(parts))], f"{PART} string")
        self._write(table, placed.unionByName(blank, allowMissingColumns=True), "overwrite", gathered)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table whole."""
        known = table in STORE_SCHEMAS and self.exists(table)
        self.replace_parts(table, df, self.parts_of(self.rows(table)) if known else [UNDATED])

    def missing(self, table: str, incoming: DataFrame, keys: list[str] | None = None) -> DataFrame:
        """The incoming rows whose key their partition doesn't hold yet."""
        placed, keys = self.placed(table, incoming), keys or STORE_KEYS[table]
        if self.is_empty(table):
            return placed
        placed = saved(placed)  # read for its partitions and for its keys
        stored = self.rows(table, self.parts_of(placed))
        return placed.join(stored.select(*keys), keys, "left_anti")

    def append_new(self, table: str, incoming: DataFrame, keys: list[str] | None = None, gathered: bool = False) -> None:
        """Append only rows whose key is not stored yet; a stored row always wins.

        ``gathered`` rows that begin a table are written where they are, in as many files a
        partition as there are tasks. Later, smaller ones are brought together.
        """
        begins = gathered and self.is_empty(table)
        self._write(table, self.missing(table, incoming, keys), "append", begins)

    def append(self, table: str, unseen: DataFrame) -> None:
        """Append rows whose keys are known not to be stored yet, each written where it is."""
        self._write(table, self.placed(table, unseen), "append", True)

    def upsert(self, table: str, df: DataFrame) -> None:
        """Add rows, each in place of the stored row with the same key and partition."""
        placed, keys = self.placed(table, df), STORE_KEYS[table]
        parts = self.parts_of(placed)
        kept = self.rows(table, parts).join(placed.select(*keys), keys, "left_anti")
        self.replace_parts(table, kept.unionByName(placed.select(*kept.columns)), parts)


def _columns(table: str) -> list[str]:
    return StructType.fromDDL(STORE_SCHEMAS[table]).names
