"""Exact deduplication by a tree merge of sorted digest runs.

Each input partition first becomes one run: its distinct texts by SHA-256 digest, each
with a count and the identifier to retain. Runs then meet in rounds: in each, every
``FAN_IN`` neighbouring runs are merged into one, sorted by digest, until a single run
covers the table. A merge streams over its sorted entries and keeps no table of them in
memory. Only digests move, and a text that fills a third of the table is one
entry per run from the first level on.

Entries merge only if an independent second hash and the length of the text agree with
the digest, so the retained identifier is verified at every level.

Null texts count as empty. Null ids lose against any other id. A table that repeats a
row (same id, same text) counts every copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import lower_ascii, saved

FAN_IN = 8
_TEXT = ["digest", "check", "length"]


def _keyed(docs: DataFrame, text_col: str) -> dict:
    text = lower_ascii(F.col(text_col))
    return {"digest": F.sha2(text, 256), "check": F.xxhash64(text), "length": F.octet_length(text)}


def merge_runs(runs: DataFrame, keep: str = "min") -> DataFrame:
    """One row per text of ``runs`` (run, id and text key): ``keep_id`` and ``group_size``."""
    # The identifier to retain comes first among the entries of a text.
    by_id = {"min": F.asc_nulls_last, "max": F.desc_nulls_last}[keep]("keep_id")
    retained = {"min": F.min, "max": F.max}[keep]
    level = runs.groupBy("run", *_TEXT).agg(retained("id").alias("keep_id"),
                                            F.count(F.lit(1)).alias("group_size"))
    last = runs.agg(F.max("run")).first()[0] or 0
    while last > 0:
        last //= FAN_IN
        level = (level.withColumn("run", F.floor(F.col("run") / FAN_IN))
                 .repartition("run", "digest").sortWithinPartitions("run", *_TEXT, by_id)
                 .groupBy("run", *_TEXT)
                 # Spark groups by order, not by hashing, when it takes the first of a struct.
                 .agg(F.first(F.struct("keep_id")).alias("_first"), F.sum("group_size").alias("group_size"))
                 .select("run", *_TEXT, F.col("_first.keep_id").alias("keep_id"), "group_size"))
    return level.drop("run")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "min") -> DataFrame:
    """For every row of ``docs``: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z. Of equal texts the row with
    the smallest id (``keep="min"``) or the largest (``"max"``) is kept.
    """
    runs = saved(docs.select(F.col(id_col).alias("id"), F.spark_partition_id().alias("run"),
                             *[c.alias(name) for name, c in _keyed(docs, text_col).items()]))
    return (runs.drop("run").join(merge_runs(runs, keep), _TEXT)
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "min") -> DataFrame:
    """The rows of ``docs`` that ``exact_groups`` keeps, with all their columns.

    Rows that repeat both id and text leave one row.
    """
    key = "_exact_dedup_key"
    kept = (exact_groups(docs, id_col, text_col, keep).where("kept")
            .select(F.struct(F.col(id_col).alias("id"), F.col("text_sha256").alias("digest")).alias(key)))
    rows = docs.withColumn(key, F.struct(F.col(id_col).alias("id"), _keyed(docs, text_col)["digest"].alias("digest")))
    return rows.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
