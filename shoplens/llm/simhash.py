"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint bit is set where more than half of a text's word shingles have it set in
their hash, so similar texts differ in few bits. Fingerprints are linked if at most
``max_bits`` bits differ.

The search is exact. Each bit position gets a non-zero vector over ``max_bits + 1`` binary
dimensions, and each non-zero vector ``v`` gives a mask of the positions whose vectors have
odd overlap with ``v``. Any ``max_bits`` positions leave some ``v`` orthogonal to all of
them, so two fingerprints within the distance agree under at least one mask. Only those
that share a masked value with another one are compared: each is spread over all values
within ``max_bits / 2`` bits, and two fingerprints are within ``max_bits`` exactly if they
meet at such a value. A value has a fixed number of neighbours, so no group of near copies
is ever paired with itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.common import saved, text_slices
from shoplens.llm.graph import components
from shoplens.llm.tokens import arrow_schema

BITS = 64
SHINGLE_SEED = 42


def fingerprint_values(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """The 64-bit fingerprint of each text; a text without words has fingerprint 0."""
    majority = np.zeros((len(texts), BITS), bool)
    for i, text in enumerate(texts):
        words = text.lower().split()
        if len(words) > shingle_words:
            line = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words])
            starts = np.concatenate([[0], ends[:-shingle_words]]).tolist()
            found = [xxh64_intdigest(line[a:b - 1], SHINGLE_SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist())]
        else:
            found = [xxh64_intdigest(b" ".join(words), SHINGLE_SEED)] if words else []
        bits = np.unpackbits(np.array(found, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        majority[i] = 2 * bits.sum(axis=0, dtype=np.int64) > len(found)
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def _fingerprints(batches, shingle_words: int, out: pa.Schema) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_slices(batches):
        values = fingerprint_values(texts, shingle_words)
        yield pa.record_batch([pa.array(ids, out.field(0).type), pa.array(values.view("<i8"))], schema=out)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``fingerprint`` (64 bits as a signed long) of every text."""
    picked = docs.select(id_col, text_col)
    schema = picked.select(id_col, F.lit(0).cast("long").alias("fingerprint")).schema
    return picked.mapInArrow(partial(_fingerprints, shingle_words=shingle_words, out=arrow_schema(schema)), schema)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(max_bits: int) -> list[int]:
    """Masks of which at least one leaves out any given ``max_bits`` positions."""
    vectors = (1 << (max_bits + 1)) - 1
    return [_signed(sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2))
            for v in range(1, vectors + 1)]


def fingerprint_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the distinct ``fingerprint`` values within ``max_bits`` bits.

    Columns ``fingerprint`` and ``other``. Fingerprints are connected, over one link or
    several, exactly if a chain of steps of at most ``max_bits`` bits joins them.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masked = values.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(max_bits)])).alias("mask", "value"))
    shared = masked.groupBy("mask", "value").count().where("count > 1").drop("count")
    near = masked.join(shared, ["mask", "value"], "left_semi").select("fingerprint").distinct()
    flips = [_signed(sum(1 << i for i in chosen)) for n in range(max_bits // 2 + 1)
             for chosen in combinations(range(BITS), n)]
    spread = near.select("fingerprint", F.explode(F.transform(
        F.lit(flips), lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("meeting"))
    # At most len(flips) fingerprints lie within reach of one meeting value.
    met = spread.groupBy("meeting").agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
    return (met.select(F.array_min("met").alias("fingerprint"), F.explode("met").alias("other"))
            .where("fingerprint < other").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links. Texts are read as words
    between ASCII white space, A-Z lower-cased; null counts as empty. Texts without words
    have fingerprint 0 and are linked like any other.
    """
    marked = saved(fingerprints(docs, shingle_words, id_col, text_col))
    values = saved(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    roots = components(fingerprint_links(values, max_bits), "fingerprint", "other")
    rooted = values.join(roots, values["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold the smallest id of their group, with all columns.

    Rows without an id stay: nothing tells them apart.
    """
    dropped = (near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
               .where(F.col(id_col) != F.col("component_id")).select(id_col))
    return docs.join(dropped, id_col, "left_anti")
