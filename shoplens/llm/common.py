"""Helpers shared by the corpus operators: text columns, word hashes, saved steps."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.session import ensure_checkpoint_dir

# Texts that a worker holds as word lists at one time, in bytes.
SLICE_BYTES = 4 << 20


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null gives ''."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation and repeated
    uses see the same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_slices(batches) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts (null: b'') of two-column Arrow batches, a few megabytes at a time."""
    for batch in batches:
        ids = batch.column(0).to_pylist()
        texts = batch.column(1).cast("binary")
        first = size = 0
        for i in range(len(ids)):
            size += len(texts[i].as_py() or b"")
            if size >= SLICE_BYTES or i + 1 == len(ids):
                yield ids[first:i + 1], [t or b"" for t in texts[first:i + 1].to_pylist()]
                first, size = i + 1, 0


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    factor, half = np.uint64(0xD6E8FEB86659FD93), np.uint64(32)
    out = (values ^ (values >> half)) * factor
    out = (out ^ (out >> half)) * factor
    return out ^ (out >> half)
