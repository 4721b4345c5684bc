"""Random shards of a table by a two-pass external shuffle.

Pass one scatters the records by seeded hashes of their key into buckets small enough for
a task's memory. Pass two shuffles each bucket (Spark's ``shuffle`` is a Fisher-Yates
shuffle) and numbers its records within the shard.

The shard depends on the key and the number of shards alone: the shard with the highest
hash for the key wins, so one more shard takes records only into itself.

Null texts have size 1, like empty ones. Records with a null key share one shard, and
records that repeat a key share a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Text that one bucket holds on average.
BUCKET_BYTES = 8 << 20


def shard_of(key: Column, shards: int) -> Column:
    """The shard from 0 to ``shards - 1`` that has the highest hash for ``key``."""
    if shards == 1:
        return F.lit(0)
    return F.greatest(*[F.struct(F.xxhash64(key, F.lit(s)).alias("hash"), F.lit(s).alias("shard"))
                        for s in range(shards)])["shard"]


def shuffled_shards(records: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                    shards: int = 16, seed: int = 7, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every record with its place: shard, slot (gapless from 0 in each shard), size, record.

    ``record`` is a struct of all columns of ``records``; ``size`` is the bytes of the text
    plus one.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    key = F.col(key_col)
    place = [shard_of(key, shards).alias("shard"), F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)).alias("bucket")]

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (records.select(*place).groupBy("shard", "bucket").count()
              .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))

    item = F.struct(size.alias("size"), F.struct("*").alias("record")).alias("item")
    scattered = (records.select(*place, F.xxhash64(F.lit(seed + 1), key).alias("order"), item)
                 .repartition("shard", "bucket").sortWithinPartitions("shard", "bucket", "order"))
    return (scattered.groupBy("shard", "bucket").agg(F.collect_list("item").alias("items"))
            .join(starts, ["shard", "bucket"])
            .select("shard", "first", F.posexplode(F.shuffle("items", seed)).alias("at", "item"))
            .select("shard", (F.col("first") + F.col("at")).alias("slot"), "item.size", "item.record"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the records of ``shuffled_shards`` as Parquet, one folder ``shard=N`` a shard."""
    placed.select("shard", "slot", "record").write.partitionBy("shard").parquet(path)
