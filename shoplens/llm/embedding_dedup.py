"""Near-duplicate embeddings by an exact metric range join.

Vectors are scaled to length 1, where a cosine of at least ``threshold`` is a Euclidean
distance of at most ``radius = sqrt(2 - 2 * threshold)``. Pivots, drawn from large labels,
cut a label into cells: a vector belongs to the cell of its nearest pivot. By the triangle
inequality its partners can only lie in cells whose pivot is at most ``2 * radius``
farther away than its own, so it is also copied to those, and every cell is joined on its
own. Cells larger than ``BLOCK_ROWS`` are joined block by block.

A task counts links with matrix products and reports, for each vector, its number of links
and one vector it is connected with; pairs are never listed.

Vectors that are null, all zero, or hold null or non-finite components link with nothing,
and neither do those without a label. Vectors of different lengths never link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved
from shoplens.llm.graph import components

BLOCK_ROWS = 4096
# Pivots over all labels, at most; larger cells are only cut into more blocks.
MAX_PIVOTS = 1024


def _unit(vectors: pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column as doubles of length 1."""
    flat = vectors.combine_chunks().flatten().to_numpy().astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no overflow when squared
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame) -> dict[tuple, np.ndarray]:
    """Pivots by (label, dimension): one for every BLOCK_ROWS vectors of the largest groups."""
    sizes = (vectors.groupBy("label", "dim").count().where(F.col("count") > BLOCK_ROWS)
             .orderBy(F.desc("count"), "label", "dim").limit(MAX_PIVOTS // 2).collect())
    wanted, left = {}, MAX_PIVOTS
    for label, dim, count in sizes:
        wanted[label, dim] = n = min(-(-count // BLOCK_ROWS), left)
        left -= n
    pivots = {}
    for (label, dim), n in wanted.items():
        if n > 1:
            rows = (vectors.where((F.col("label") == F.lit(label)) & (F.col("dim") == dim))
                    .orderBy(F.xxhash64("id"), "id").limit(n).select("vector").toArrow())
            pivots[label, dim] = _unit(rows["vector"])
    return pivots


def _connected(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For the rows, then the columns of a link matrix: the smallest id each is connected with."""
    of, linked = ids.copy(), np.flatnonzero(near.any(1))
    while True:
        before = of.copy()
        for i in linked:
            at = np.append(len(near) + np.flatnonzero(near[i]), i)
            of[at] = of[at].min()
        if (of == before).all():
            return of


def _join_block(threshold: float):
    def join(rows: pa.Table) -> pa.Table:
        home = rows["home"].to_numpy()
        ids, unit = rows["id"].to_numpy(), _unit(rows["vector"])
        own, others = np.flatnonzero(home), np.flatnonzero(~home)
        same = ids[own][:, None] == ids[others]
        near = (unit[own] @ unit[others].T >= threshold) & ~same
        links = np.concatenate([near.sum(1), np.zeros(len(others), np.int64)])
        used = np.concatenate([near.any(1), near.any(0)])
        both = np.concatenate([ids[own], ids[others]])
        return pa.table({"id": both[used], "n_links": links[used], "with": _connected(near | same, both)[used]})

    return join


def embedding_groups(vectors: DataFrame, threshold: float, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> DataFrame:
    """Id, n_links (other vectors linked directly) and component_id for every row.

    Only vectors with equal labels are compared. ``component_id`` is the smallest id
    reachable over links, the row's own included. Rows that repeat an id count as one.
    """
    radius = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
    vector = F.col(vector_col).cast("array<double>")
    valid = (F.exists(vector, lambda x: x != 0)
             & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    usable = (vectors.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & F.coalesce(valid, F.lit(False)))
              .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.size(vector_col).alias("dim"),
                      F.col(vector_col).alias("vector")).dropDuplicates(["id"]))
    usable = saved(usable)
    pivots = choose_pivots(usable)

    @F.arrow_udf("array<int>")
    def cells(labels: pa.Array, dims: pa.Array, found: pa.Array) -> pa.Array:
        """The cell a vector belongs to, then the others it is copied to."""
        out = []
        for label, dim, values in zip(labels.to_pylist(), dims.to_pylist(), found):
            if (label, dim) in pivots:
                far = np.linalg.norm(pivots[label, dim] - _unit(pa.chunked_array([pa.array([values.as_py()])])), axis=1)
                order = np.argsort(far, kind="stable")
                out.append(order[far[order] <= far[order[0]] + 2 * radius + 1e-9].tolist())
            else:
                out.append([0])
        return pa.array(out, pa.list_(pa.int32()))

    placed = saved(usable.withColumn("cells", cells("label", "dim", "vector")))
    members = placed.select("id", "label", "dim", "vector", F.posexplode("cells").alias("rank", "cell"))
    key = ["label", "dim", "cell"]
    blocks = members.groupBy(*key).count().select(*key, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    # A block of a cell's own vectors meets every block of all vectors in the cell.
    dealt = members.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = dealt.where("rank = 0").select(*key, F.col("block").alias("a"), F.explode(every).alias("b"),
                                         F.lit(True).alias("home"), "id", "vector")
    others = dealt.select(*key, F.explode(every).alias("a"), F.col("block").alias("b"),
                          F.lit(False).alias("home"), "id", "vector")
    schema = usable.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("with")).schema
    found = saved(own.union(others).groupBy(*key, "a", "b").applyInArrow(_join_block(threshold), schema))

    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    roots = components(found.select("id", "with"), "id", "with")
    return (vectors.select(F.col(id_col).alias("id")).join(links, "id", "left")
            .join(roots.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))
