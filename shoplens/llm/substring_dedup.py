"""Removal of passages that occur more than once in a corpus.

A passage is repeated if each of its windows of ``window`` words occurs at least twice. Windows
are found by joining their 64-bit hashes over the whole corpus. There is no Lempel-Ziv parse
from left to right, since parsing every text against every block of the corpus would grow
with the square of its size. The words themselves are never compared, so two windows with
equal hashes count as equal.

To keep the index small, each window is known by an anchor, the lowest hash among its shorter
word runs. Equal windows have equal anchors, so a window whose anchor occurs only once is
never looked up. Which anchors recur is told by a bit filter of fixed size: if it is too
small for a corpus, more windows are looked up, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import mixed, saved, text_slices, word_hashes
from shoplens.llm.tokens import arrow_schema

ANCHOR_WORDS = 8
# The filter takes 2**FILTER_BITS bits (16 MB), in 2**PART_BITS parts built side by side.
FILTER_BITS = 27
PART_BITS = 8


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes."""
    power = 0x9E3779B97F4A7C15
    block, size = words, 1  # hashes of the runs of ``size`` words, a power of two
    out, done = None, 0  # hashes of the runs of ``done`` words
    while True:
        if length & size:
            if out is None:
                out = block
            else:
                out = out[:-size] * np.uint64(power) + block[done:]
            done += size
        if done == length:
            return mixed(out)
        block = block[:-size] * np.uint64(power) + block[size:]
        power, size = power * power % 2**64, 2 * size


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and whether it lies elsewhere than the window's before."""
    runs = run_hashes(words, ANCHOR_WORDS)
    span, low, size = window - ANCHOR_WORDS + 1, runs, 1
    while 2 * size <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    count = len(runs) - span + 1
    low = np.minimum(low[:count], low[span - size:][:count])
    moved = np.ones(count, bool)
    moved[1:] = (low[1:] != low[:-1]) | (runs[:count - 1] == low[:-1])
    return low, moved


def _anchor_counts(batches, window: int) -> Iterator[pa.RecordBatch]:
    for _, texts in text_slices(batches):
        found = [np.empty(0, np.uint64)]
        for words in map(bytes.split, texts):
            if len(words) >= window:
                low, moved = anchors(word_hashes(words), window)
                found.append(low[moved])
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.record_batch([pa.array(mixed(values).view(np.int64)), pa.array(counts)], names=["anchor", "n"])


def _filter_part(rows: pa.Table) -> pa.Table:
    size = 1 << (FILTER_BITS - PART_BITS)
    bits = np.zeros(size, bool)
    bits[rows["bit"].to_numpy() % size] = True
    return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()])})


def recurring_anchors(docs: DataFrame, window: int) -> np.ndarray:
    """The filter over ``docs`` (id and text): a bit for every anchor that occurs twice."""
    counts = docs.mapInArrow(partial(_anchor_counts, window=window), "anchor long, n long")
    bit = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    parts = (counts.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
             .select(bit.alias("bit"), F.shiftright(bit, FILTER_BITS - PART_BITS).alias("part")).distinct()
             .groupBy("part").applyInArrow(_filter_part, "part long, bits binary").collect())
    out = np.zeros((1 << PART_BITS, 1 << (FILTER_BITS - PART_BITS - 3)), np.uint8)
    for part, bits in parts:
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _runs(batches, window: int, recurring, out: pa.Schema) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_slices(batches):
        owners, starts, anchor, sizes, hashes = [], [], [], [], []
        for doc, words in zip(ids, map(bytes.split, texts)):
            if len(words) >= window:
                words = word_hashes(words)
                low, moved = anchors(words, window)
                low = mixed(low)
                bit = low >> np.uint64(64 - FILTER_BITS)
                known = (recurring.value[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                first = np.flatnonzero(moved)
                kept = known[first]
                owners += [doc] * int(kept.sum())
                starts.append(first[kept])
                anchor.append(low[first[kept]])
                sizes.append(np.diff(first, append=len(low))[kept])
                hashes.append(run_hashes(words, window)[known])
        if owners:
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(hashes).view(np.int64)))
            yield pa.record_batch([pa.array(owners, out.field(0).type), pa.array(np.concatenate(starts), pa.int32()),
                                   pa.array(np.concatenate(anchor).view(np.int64)), runs.cast(out.field(3).type)], schema=out)


def repeated_windows(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``factors``: runs of windows in a text that start elsewhere too.

    A factor has the word position ``start`` of its first window and the number ``n`` of
    windows. Neighbouring windows with the same anchor travel as one run. Where all runs of
    an anchor are equal, as in plain copies, they are factors as they stand; only where they
    differ are single windows looked up.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"window must be at least {ANCHOR_WORDS} words")
    picked = docs.select(id_col, text_col)
    recurring = docs.sparkSession.sparkContext.broadcast(recurring_anchors(picked, window))
    long = F.lit(0).cast("long")
    schema = picked.select(id_col, F.lit(0).alias("start"), long.alias("anchor"), F.array(long).alias("hashes")).schema
    runs = picked.mapInArrow(partial(_runs, window=window, recurring=recurring, out=arrow_schema(schema)), schema)
    kinds = (runs.groupBy("anchor", F.xxhash64("hashes").alias("run")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("n")).where("n > 1"))
    runs = saved(runs.join(kinds.select("anchor", "kinds"), "anchor")
                 .select(id_col, "start", F.size("hashes").alias("n"), F.when(F.col("kinds") > 1, F.col("hashes")).alias("hashes")))
    single = runs.where("hashes is not null").select(id_col, "start", F.posexplode("hashes").alias("at", "hash"))
    repeated = single.groupBy("hash").count().where("count > 1").select("hash")
    found = (single.join(repeated, "hash", "left_semi").select(id_col, (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("n"))
             .union(runs.where("hashes is null").select(id_col, "start", "n")))
    return found.groupBy(id_col).agg(F.collect_list(F.struct("start", "n")).alias("factors"))


def parsed(text: Column, factors: Column, window: int) -> Column:
    """``n_words``, ``n_removed`` and ``kept``, the words outside factors joined by one space."""
    @F.arrow_udf("n_words long, n_removed long, kept string")
    def parse(texts: pa.Array, factors: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.cast("binary"), factors):
            words = (text.as_py() or b"").split()
            size = len(words)
            if found.is_valid:
                first, n = (found.values.field(i).to_numpy() for i in (0, 1))
                edges = np.zeros(size + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + n - 1 + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            out.append((size, size - len(words), b" ".join(words).decode()))
        sizes, removed, kept = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    return parse(text, factors)


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one more column, ``parsed``: the counts and the words that are kept.

    Words are runs of characters other than ASCII white space. Every occurrence of a
    repeated window goes, the first included. Null texts have no words; ids must identify
    texts, and texts without an id are kept whole.
    """
    factors = repeated_windows(docs, window, id_col, text_col)
    found = factors.select(F.col(id_col).alias("_repeats_id"), F.col("factors").alias("_repeats"))
    return (docs.join(found, docs[id_col] == found["_repeats_id"], "left")
            .withColumn("parsed", parsed(F.col(text_col), F.col("_repeats"), window))
            .drop("_repeats_id", "_repeats"))
