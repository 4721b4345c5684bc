"""Packing of token pieces into sequences of a fixed length by best-two-fit.

A sequence is filled greedily with the longest pieces that fit. If a gap is left, its
smallest piece gives way to two unpacked ones where these fill the widened gap more
tightly.

Pieces are dealt evenly into groups of about ``GROUP_PIECES``, packed side by side: each
group can leave one sequence part empty, one in thousands. Lengths run from 1 to the
sequence length; an empty table gives no sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved

GROUP_PIECES = 20_000


class _Unpacked:
    """How many pieces of each length are left, with a bit set for each length in stock."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.left = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.stock = sum(1 << length for length, n in enumerate(self.left) if n)

    def longest(self, limit: int) -> int:
        """The longest length in stock up to ``limit``; 0 if there is none."""
        return max(0, (self.stock & ((2 << limit) - 1)).bit_length() - 1)

    def take(self, length: int) -> None:
        self.left[length] -= 1
        if not self.left[length]:
            self.stock ^= 1 << length

    def put_back(self, length: int) -> None:
        self.left[length] += 1
        self.stock |= 1 << length

    def tightest_pair(self, room: int) -> tuple[int, int]:
        """Two lengths in stock with the largest sum up to ``room``; (0, 0) if there are none."""
        best = (0, 0)
        large = self.longest(room - 1) if room > 1 else 0
        while large and 2 * large > sum(best):
            small = self.longest(min(large, room - large))
            if small == large and self.left[large] < 2:
                small = self.longest(large - 1) if large > 1 else 0
            if small and large + small > sum(best):
                best = (large, small)
                if large + small == room:
                    break
            large = self.longest(large - 1) if large > 1 else 0
        return best


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each length."""
    unpacked, sequences = _Unpacked(lengths, capacity), []
    while unpacked.stock:
        packed, gap = [], capacity
        while gap and (length := unpacked.longest(gap)):
            unpacked.take(length)
            packed.append(length)
            gap -= length
        if gap and len(packed) > 1:
            pair = unpacked.tightest_pair(gap + packed[-1])
            if sum(pair) > packed[-1]:
                unpacked.put_back(packed.pop())
                for length in pair:
                    unpacked.take(length)
                    packed.append(length)
        sequences.append(packed)
    # Deal the pieces of each length out to the places planned for that length.
    flat = np.concatenate([np.array(s) for s in sequences])
    sizes = np.array([len(s) for s in sequences])
    ends = np.cumsum(flat)
    sequence = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    offset = ends - flat - (ends - flat)[first][sequence]
    places, pieces = np.argsort(flat, kind="stable"), np.argsort(lengths, kind="stable")
    out = np.empty((2, len(lengths)), np.int64)
    out[0, pieces], out[1, pieces] = sequence[places], offset[places]
    return out[0], out[1]


def pack(pieces: DataFrame, capacity: int, length_col: str = "length",
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with two more columns: sequence_id, and offset in that sequence.

    Every length must lie between 1 and ``capacity``. The other columns travel along.
    """
    pieces = saved(pieces)
    groups = max(1, -(-pieces.count() // group_pieces))
    # The saved rows keep their order, so a row's number is the same whenever it is read.
    dealt = pieces.withColumn("_packing_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))

    def packed(rows: pa.Table) -> pa.Table:
        sequence, offset = best_two_fit(rows[length_col].to_numpy().astype(np.int64), capacity)
        group = rows["_packing_group"][0].as_py()
        return (rows.drop_columns("_packing_group").append_column("sequence_id", pa.array((group << 32) + sequence))
                .append_column("offset", pa.array(offset)))

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return dealt.groupBy("_packing_group").applyInArrow(packed, schema)
