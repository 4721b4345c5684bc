"""What quality filters remove from a corpus, for every order of applying them.

A document survives a set of filters if it fails none of them. With five filters there are
32 such sets, so each document becomes a 32-bit word whose bit S says whether it survives
set S. How many words have each bit set is all that a report over the orders needs: what a
filter removes after others is a difference of two of these counts. The words are counted
per part of the corpus and label, within tasks by carry-save adders and then by Spark.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved, text_slices
from shoplens.llm.tokens import arrow_schema

# The filters by letter. A text fails
#   A with fewer than 100 words,
#   B if under 80 % of its words are distinct,
#   C if over 10 % of its characters are capitals A-Z,
#   D with any of the characters # $ % & * |,
#   E if a document with a smaller id has the same text.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 100, 80, 10
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Bytes of a UTF-8 character after its first one.
CONTINUATION = bytes(range(0x80, 0xC0))
ALL = (1 << len(FILTERS)) - 1
_REPEAT = 1 << FILTERS.index("E")
# The word of each set of failed filters: bit S is set if S holds none of them.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(ALL + 1) if not s & failed) for failed in range(ALL + 1)], np.uint32)


def failed_filters(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, filter A in the lowest bit."""
    words = text.split()
    characters = len(text.translate(None, CONTINUATION))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = [len(words) < MIN_WORDS,
             100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
             100 * capitals > MAX_CAPITALS_PERCENT * characters,
             len(text.translate(None, SYMBOLS)) < len(text)]
    return sum(1 << i for i, fail in enumerate(fails) if fail)


def _judge(batches, out: pa.Schema) -> Iterator[pa.RecordBatch]:
    for docs, texts in text_slices(batches):
        yield pa.record_batch([pa.array(docs, out.field(0).type),
                               pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
                               pa.array(list(map(failed_filters, texts)), pa.int32())], schema=out)


def judged_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     part_col: str = "lang") -> DataFrame:
    """id, part and failed (a bit per filter, A lowest) of every row; null texts are empty.

    A null part is ''. Rows that share an id and a text don't count as copies of each other,
    and a row without an id is nobody's copy.
    """
    picked = docs.select(F.struct(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit(""))
                                  .alias("part")).alias("doc"), F.col(text_col).alias("text"))
    schema = picked.select("doc", F.lit(b"").alias("digest"), F.lit(0).alias("failed")).schema
    judged = saved(picked.mapInArrow(partial(_judge, out=arrow_schema(schema)), schema)
                   .select("doc.id", "doc.part", "digest", "failed"))
    # The first document of each text is looked up by its id, so a text with many copies
    # burdens no single task.
    firsts = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    repeat = F.col("id").isNotNull() & F.col("first").isNull()
    return (judged.join(firsts, ["id", "digest"], "left")
            .select("id", "part", (F.col("failed") + F.when(repeat, _REPEAT).otherwise(0)).alias("failed")))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many 32-bit words have each bit set, lowest bit first.

    A carry-save adder turns three words into one of their sums and one of their carries,
    for all 32 positions at once. Carries weigh twice as much and are added up in turn.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), weight * 2
    return counts


def _count_words(batches, labels: int) -> Iterator[pa.RecordBatch]:
    """Rows of part, filter set and survivors: of all documents, then of those with each label."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column(0).dictionary_encode()
        codes = parts.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        words = SURVIVAL_WORDS[batch.column(1).to_numpy()][order]
        flags = [np.ones(len(order), bool)]
        flags += [batch.column(2 + i).to_numpy(zero_copy_only=False)[order] for i in range(labels)]
        stops = np.cumsum(np.bincount(codes, minlength=len(parts.dictionary)))
        counts = [np.concatenate([bit_counts(words[start:stop][flag[start:stop]])
                                  for start, stop in zip([0, *stops[:-1]], stops)]) for flag in flags]
        sets = np.tile(np.arange(ALL + 1, dtype=np.int32), len(stops))
        yield pa.record_batch([parts.dictionary.take(pa.array(np.repeat(np.arange(len(stops)), ALL + 1))),
                               pa.array(sets), *map(pa.array, counts)],
                              names=["part", "filters", "survivors", *[f"label{i}" for i in range(labels)]])


def subset_survivors(judged: DataFrame, labels: DataFrame, label_cols: list[str], id_col: str = "doc_id") -> DataFrame:
    """part, filters (a bit per filter), survivors, and survivors with each label set to 1.

    One row per part and set of filters. A document is labelled if any of its rows in
    ``labels`` says so.
    """
    marks = (labels.groupBy(F.col(id_col).alias("id"))
             .agg(*[F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False)).alias(f"label{i}") for i, c in enumerate(label_cols)]))
    names = [f"label{i}" for i in range(len(label_cols))]
    marked = judged.join(marks, "id", "left").select("part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in names])
    schema = ", ".join(["part string, filters int, survivors long", *[f"{c} long" for c in names]])
    counts = marked.mapInArrow(partial(_count_words, labels=len(label_cols)), schema)
    return counts.groupBy("part", "filters").agg(
        F.sum("survivors").alias("survivors"), *[F.sum(name).alias(c) for name, c in zip(names, label_cols)])


def order_report(survivors: DataFrame, label_cols: list[str]) -> DataFrame:
    """What each filter does at each step of every order, per part.

    Columns: part, filter_order, step (from 1), kept, removed, redundant (failing documents
    that earlier filters removed), unique_fails (documents that fail this filter only),
    <label>_lost per label, and shapley (what the filter removes, summed over all orders).
    """
    counts = ["survivors", *label_cols]
    by_part = survivors.groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct("filters", F.struct(*counts)))).alias("at"))

    def removed(before: Column | int, bit: Column | int, count: str = "survivors") -> Column:
        before, bit = (F.lit(v) if isinstance(v, int) else v for v in (before, bit))
        return F.col("at")[before][count] - F.col("at")[before.bitwiseOR(bit)][count]

    def shapley(bit: int) -> Column:
        others = [s for s in range(ALL + 1) if not s & bit]
        orders = [factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count()) for s in others]
        return reduce(Column.__add__, [removed(s, bit) * n for s, n in zip(others, orders)])

    steps = [{"filter_order": "".join(order), "step": i + 1, "filter": FILTERS.index(order[i]),
              "before": sum(1 << FILTERS.index(f) for f in order[:i])}
             for order in permutations(FILTERS) for i in range(len(FILTERS))]
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,filter:int,before:int>>")
    rows = (by_part.withColumn("shapleys", F.array(*[shapley(1 << i) for i in range(len(FILTERS))]))
            .select("part", "at", "shapleys", F.inline(steps))
            .withColumn("bit", F.call_function("shiftleft", F.lit(1), F.col("filter"))))
    before, bit = F.col("before"), F.col("bit")
    return rows.select("part", "filter_order", "step", F.col("at")[before.bitwiseOR(bit)]["survivors"].alias("kept"),
                       removed(before, bit).alias("removed"),
                       (removed(0, bit) - removed(before, bit)).alias("redundant"),
                       removed(F.lit(ALL) - bit, bit).alias("unique_fails"),
                       *[removed(before, bit, c).alias(f"{c}_lost") for c in label_cols],
                       F.col("shapleys")[F.col("filter")].alias("shapley"))
