"""Distributed ranks and tiles equal a single-partition ntile, ties and tiny inputs included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions.ranking import exact_tiles, global_rank, running_sums


@pytest.mark.parametrize("n, distinct, ranges", [(0, 1, 4), (1, 1, 4), (3, 2, 4), (10, 3, 4),
                                                 (997, 5, 7), (2000, 1, 16), (1500, 1500, 3)])
def test_tiles_equal_ntile(spark, n, distinct, ranges):
    rnd = random.Random(n)
    rows = [(f"c{i}", rnd.randrange(distinct), rnd.random() < 0.1) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, v int, flag boolean")
    keys = [F.when(F.col("flag"), 0).otherwise(1), -F.col("v"), F.col("id")]
    got = {r["id"]: (r["a"], r["b"]) for r in
           exact_tiles(df, {"a": keys, "b": [F.col("v"), F.col("id")]}, 4, ranges).collect()}
    whole_a = Window.orderBy(F.col("flag").desc(), F.col("v").desc(), "id")
    whole_b = Window.orderBy("v", "id")
    want = {r["id"]: (r["a"], r["b"]) for r in
            df.select("id", F.ntile(4).over(whole_a).alias("a"),
                      F.ntile(4).over(whole_b).alias("b")).collect()}
    assert got == want


def test_tile_sizes_for_ten_and_three(spark):
    for n, sizes in [(10, [3, 3, 2, 2]), (3, [1, 1, 1])]:
        df = spark.createDataFrame([(i,) for i in range(n)], "v int")
        tiles = [r["t"] for r in exact_tiles(df, {"t": [F.col("v")]}, 4).collect()]
        assert [tiles.count(t) for t in sorted(set(tiles))] == sizes


def test_global_rank_is_a_permutation(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("g"), F.col("id"))
    ranks = sorted(r["rank"] for r in global_rank(df, [F.col("g"), F.col("id")]).collect())
    assert ranks == list(range(5000))


def test_running_sums_match_python(spark):
    rnd = random.Random(5)
    rows = [("p" + str(rnd.randrange(3)), rnd.randrange(5), i, rnd.randrange(4)) for i in range(400)]
    df = spark.createDataFrame(rows, "part string, day long, seq long, v long")
    got = {r["seq"]: r["v_through"] for r in
           running_sums(df, "part", "day", [F.col("seq")], ["v"]).collect()}
    want, acc = {}, {}
    for part, day, seq, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        acc[part] = acc.get(part, 0) + v
        want[seq] = acc[part]
    assert got == want


def test_running_max_before_each_row(spark):
    rnd = random.Random(9)
    rows = [("k" + str(rnd.randrange(2)), rnd.randrange(4), i, rnd.choice([None, rnd.randrange(100)]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "part string, day long, seq long, v long")
    got = {r["seq"]: r["v_before"] for r in
           running_sums(df, "part", "day", [F.col("seq")], ["v"], suffix="_before",
                        how="max", inclusive=False).collect()}
    want, best = {}, {}
    for part, day, seq, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        want[seq] = best.get(part)
        if v is not None:
            best[part] = v if best.get(part) is None else max(best[part], v)
    assert got == want
