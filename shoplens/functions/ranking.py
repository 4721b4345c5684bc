"""Exact global ranks and equal-count tiles without a single-partition window.

``ntile`` over a window with no ``partitionBy`` moves every row into one task. Here
the ordered key space is cut into ranges by boundaries taken once from a sample of
the keys. Each range is ranked on its own (one task per range), and the sizes of the
earlier ranges are added to turn local ranks into global ones. The boundaries are
literals in the plan, so a recomputed partition after an executor loss lands in the
same range and gets the same rank. Because the sort key must be unique (callers end
it with the row's id), a hot value of the leading column is still split across
ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "_rank_range"
_KEY = "_rank_key"

# Sample rows taken per range when choosing boundaries.
_SAMPLE_PER_RANGE = 64
# Most ranges per ranking: the boundaries become a binary-search expression of this
# many literals, which must stay small enough for generated code.
MAX_RANGES = 1024


def _range_expr(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Binary search: the index of the range holding ``key`` among ranges lo..hi."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < bounds[mid], _range_expr(key, bounds, lo, mid)) \
        .otherwise(_range_expr(key, bounds, mid + 1, hi))


def _bounds(sample_keys: list, key_type, ranges: int) -> list[Column]:
    """Up to ``ranges - 1`` distinct boundaries, evenly spaced over sorted sample keys."""
    keys = sorted(sample_keys, key=lambda row: tuple(row))
    step = max(1, len(keys) // ranges)
    picked = []
    for i in range(step, len(keys), step):
        if not picked or picked[-1] != keys[i]:
            picked.append(keys[i])
    return [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, key_type.fields)])
            for row in picked]


def global_ranks(df: DataFrame, orders: dict[str, list[Column]], ranges: int | None = None,
                 total_out: str | None = None) -> DataFrame:
    """Add one 0-based rank column per entry of ``orders`` (output name -> sort keys).

    Each list of sort keys holds ascending, non-null expressions whose combination is
    unique per row. One count and one sample serve every ranking; each ranking then
    costs one shuffle by its own range id. ``total_out`` receives the row count.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranges = min(ranges, MAX_RANGES)
    keyed = df
    for out, order_by in orders.items():
        keyed = keyed.withColumn(f"_key_{out}",
                                 F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order_by)]))
    n = keyed.count()
    bounds: dict[str, list[Column]] = {out: [] for out in orders}
    if n > 0 and ranges > 1:
        fraction = min(1.0, ranges * _SAMPLE_PER_RANGE / n)
        sample = keyed.select(*[f"_key_{out}" for out in orders]).sample(fraction=fraction, seed=17).collect()
        for out in orders:
            key_type = keyed.schema[f"_key_{out}"].dataType
            bounds[out] = _bounds([row[f"_key_{out}"] for row in sample], key_type, ranges)
    ranged = keyed
    for out in orders:
        ranged = ranged.withColumn(f"_range_{out}", _range_expr(F.col(f"_key_{out}"), bounds[out],
                                                                0, len(bounds[out])))
    # Sizes of every range of every ranking in one pass: at most len(orders) * ranges rows.
    sizes = (ranged.select(F.explode(F.array(*[
        F.struct(F.lit(out).alias("_which"), F.col(f"_range_{out}").alias("_range")) for out in orders]))
        .alias("_r")).select("_r.*").groupBy("_which", "_range").agg(F.count(F.lit(1)).alias("_size")))
    earlier = Window.partitionBy("_which").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_which", "_range",
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    ranked = ranged
    for out in orders:
        off = offsets.where(F.col("_which") == out).select(
            F.col("_range").alias(f"_range_{out}"), F.col("_offset").alias(f"_offset_{out}"))
        within = Window.partitionBy(f"_range_{out}").orderBy(f"_key_{out}")
        # ``off`` has at most ``ranges`` rows, so it is broadcast.
        ranked = (ranked.join(F.broadcast(off), f"_range_{out}")
                  .withColumn(out, F.col(f"_offset_{out}") + F.row_number().over(within) - 1)
                  .drop(f"_range_{out}", f"_key_{out}", f"_offset_{out}"))
    if total_out:
        ranked = ranked.withColumn(total_out, F.lit(n))
    return ranked


def global_rank(df: DataFrame, order_by: list[Column], out: str = "rank",
                ranges: int | None = None, total_out: str | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the order of ``order_by``."""
    return global_ranks(df, {out: order_by}, ranges, total_out)


def tile_of(rank0: Column, total: Column, tiles: int) -> Column:
    """Tile number 1..tiles of a 0-based rank, as ``NTILE`` deals rows out.

    With ``q = total div tiles`` and ``r = total mod tiles``, the first ``r`` tiles
    hold ``q + 1`` rows and the rest ``q``.
    """
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return F.when(rank0 < big, F.floor(rank0 / (q + 1)) + 1) \
        .otherwise(r + F.floor((rank0 - big) / F.greatest(q, F.lit(1))) + 1).cast("int")


def exact_tiles(df: DataFrame, orders: dict[str, list[Column]], tiles: int,
                ranges: int | None = None) -> DataFrame:
    """Add one equal-count tile column (1..tiles) per entry of ``orders``."""
    ranked = global_ranks(df, {f"_rank0_{out}": keys for out, keys in orders.items()},
                          ranges, total_out="_total")
    for out in orders:
        ranked = ranked.withColumn(out, tile_of(F.col(f"_rank0_{out}"), F.col("_total"), tiles)) \
            .drop(f"_rank0_{out}")
    return ranked.drop("_total")


def running_sums(df: DataFrame, partition: str | list[str], day: str, order_by: list[Column],
                 values: list[str], suffix: str = "_through", how: str = "sum",
                 inclusive: bool = True) -> DataFrame:
    """Running aggregates of ``values`` per ``partition`` in ``(day, order_by)`` order.

    ``how`` is ``sum`` or ``max`` (any associative aggregate works the same way);
    ``inclusive`` includes the row itself, otherwise only earlier rows count (null
    when there are none). A two-level prefix: totals per (partition, day) are carried
    across days with a window over at most one row per partition and day, and rows
    are aggregated within their (partition, day) in order. A partition key holding a
    large share of all rows is thereby spread over its days instead of one task.
    ``day`` must be a non-null column consistent with the order.
    """
    keys = [partition] if isinstance(partition, str) else list(partition)
    agg = {"sum": F.sum, "max": F.max}[how]
    combine = (lambda a, b: a + b) if how == "sum" else (lambda a, b: F.greatest(a, b))
    per_day = df.groupBy(*keys, day).agg(*[agg(v).alias(f"_day_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(*keys, day, *[agg(f"_day_{v}").over(earlier).alias(f"_carry_{v}")
                                          for v in values])
    last = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, day).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, last)
    out = df.join(carry, [*keys, day])
    for v in values:
        here = agg(v).over(within)
        if how == "sum":
            total = F.coalesce(F.col(f"_carry_{v}"), F.lit(0)) + F.coalesce(here, F.lit(0))
            if not inclusive:
                total = F.when(F.col(f"_carry_{v}").isNull() & here.isNull(), F.lit(None)).otherwise(total)
        else:
            total = F.coalesce(combine(F.col(f"_carry_{v}"), here), F.col(f"_carry_{v}"), here)
        out = out.withColumn(f"{v}{suffix}", total)
    return out.drop(*[f"_carry_{v}" for v in values])
