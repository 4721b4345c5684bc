"""Exact deduplication merges sorted runs: what the plan does, and the result on odd rows."""

import pytest

from shoplens.llm import exact_dedup


def runs_of(spark, rows):
    """Rows of (run, id, text) with the texts' keys."""
    docs = spark.createDataFrame(rows, "run int, id long, text string")
    return docs.select("run", "id", *[c.alias(name) for name, c in exact_dedup._keyed(docs, "text").items()])


@pytest.mark.parametrize("keep", ["min", "max"])
def test_every_round_merges_in_order(spark, keep):
    # 70 runs take three rounds. Text "a" is in all of them; some ids are null, one text is null.
    rows = [(run, run * 10 + 5, "a") for run in range(70)] + [(run, None, "A") for run in range(0, 70, 7)]
    rows += [(run, run, f"text {run % 9}") for run in range(70)] + [(3, None, "only a null id"), (4, 1, None), (69, 2, "")]
    merged = exact_dedup.merge_runs(runs_of(spark, rows), keep)
    expected = {}
    for _, id_, text in rows:
        expected.setdefault((text or "").lower(), []).append(id_)
    pick = {"min": min, "max": max}[keep]
    want = sorted((pick([i for i in ids if i is not None], default=-1), len(ids)) for ids in expected.values())
    assert sorted((-1 if r["keep_id"] is None else r["keep_id"], r["group_size"]) for r in merged.collect()) == want

    plan = merged._jdf.queryExecution().sparkPlan().toString()
    rounds = plan.count("REPARTITION_BY_COL")
    assert rounds == 3
    # Each round sorts its entries once and then merges them in that order; only the first runs are hashed.
    assert plan.count("SortAggregate") == 2 * rounds and plan.count("Sort [") == rounds
    assert plan.count("HashAggregate") == 2
