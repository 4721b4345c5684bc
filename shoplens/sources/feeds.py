"""Raw shop feeds with declared schemas.

A feed folder holds one file (or folder of part files) per feed, named after the
feed: ``customer_feed.parquet``, ``click_feed.csv`` and so on. Schemas are declared,
never inferred, so a scan reads only the columns a query asks for and a missing
column is a clear error rather than a silent type change. A feed that is absent is
read as an empty DataFrame of its schema, which lets a partial drop load without
error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMAS: dict[str, T.StructType] = {
    "customer_feed": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("marketing_opt_in", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]),
    "product_feed": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("line_no", T.LongType()),
    ]),
    "order_feed": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_time", T.StringType()),
        T.StructField("total_usd", T.DoubleType()),
    ]),
    "order_line_feed": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "session_feed": T.StructType([
        T.StructField("session_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]),
    "click_feed": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "outbox_feed": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("aggregate_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("processed", T.BooleanType()),
    ]),
    "order_updates": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_usd", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "live_order_updates": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_usd", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "order_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("product_id", T.StringType()),
                                                         T.StructField("quantity", T.IntegerType())]))),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "signup_feed": T.StructType([
        T.StructField("signup_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
}

# The six feeds the full load reads.
LOAD_FEEDS = ("customer_feed", "product_feed", "order_feed", "order_line_feed",
              "session_feed", "click_feed")


def feed_path(feeds_dir: str, feed: str, fmt: str = "parquet") -> str:
    return f"{feeds_dir.rstrip('/')}/{feed}.{fmt}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def empty_feed(spark: SparkSession, feed: str) -> DataFrame:
    return spark.createDataFrame([], FEED_SCHEMAS[feed])


def read_feed(spark: SparkSession, feeds_dir: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed by name with its declared schema; an absent feed is empty.

    ``fmt`` is ``parquet`` or ``csv``. CSV cells are read as text and converted with
    ``try_cast``, so a malformed number becomes null instead of failing the load.
    """
    schema = FEED_SCHEMAS[feed]
    path = feed_path(feeds_dir, feed, fmt)
    if not _exists(spark, path):
        return empty_feed(spark, feed)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
        present = set(raw.columns)
        cols = []
        for field in schema.fields:
            if field.name in present:
                cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        return raw.select(*cols)
    raise ValueError(f"unsupported feed format: {fmt}")


class Feeds:
    """Lazy access to the feeds of one folder: ``Feeds(spark, dir).click_feed``."""

    def __init__(self, spark: SparkSession, feeds_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.feeds_dir = feeds_dir
        self.fmt = fmt

    def __getattr__(self, feed: str) -> DataFrame:
        if feed not in FEED_SCHEMAS:
            raise AttributeError(feed)
        return read_feed(self.spark, self.feeds_dir, feed, self.fmt)


def stream_feed(spark: SparkSession, feeds_dir: str, feed: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed read as a stream: every Parquet file named ``<feed>*.parquet`` in the folder.

    Files are taken in name order; new files dropped into the folder later are
    picked up by the running query. ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{feeds_dir.rstrip('/')}/{feed}*.parquet")
