"""The filter report against documents judged and filtered one by one."""

import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from shoplens.llm import filter_audit, queries

PLAIN = " ".join(f"word{i}" for i in range(120))
# Made-up documents: each text fails another set of filters, and some texts repeat.
TEXTS = [None, "", PLAIN, PLAIN, PLAIN + " #", "short text", "SHORT TEXT", "a b\x0bc d " * 60, "x " * 200, "x " * 200,
         PLAIN.upper(), PLAIN.upper() + "|", "é" * 40 + "ABCD", "ÀÉ" * 30 + " A&B", PLAIN, " ", "　 & " * 110]


def fails(text, doc_id, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((other or "") == text and i < doc_id for i, other, _ in rows)}


def expected(rows, labels):
    """Every order applied filter by filter to every document."""
    judged = [(i, lang or "", fails(text, i, rows)) for i, text, lang in rows]
    good, toxic = ({i for i, *flags in labels if flags[n] == 1} for n in (0, 1))
    out, shapley = {}, defaultdict(int)
    for part in {lang for _, lang, _ in judged}:
        for order in permutations("ABCDE"):
            left = {i: f for i, lang, f in judged if lang == part}
            everyone = dict(left)
            for step, name in enumerate(order, 1):
                gone = {i for i, f in left.items() if f[name]}
                left = {i: f for i, f in left.items() if i not in gone}
                failing = {i for i, f in everyone.items() if f[name]}
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(failing - gone), sum(sum(everyone[i].values()) == 1 for i in failing),
                    len(gone & good), len(gone & toxic))
                shapley[part, name] += len(gone)
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def test_report_equals_filtering_one_by_one(spark, tmp_path):
    rows = [(i, text, ["en", "de", None, ""][i % 4]) for i, text in enumerate(TEXTS)]
    labels = [(i, i % 2, None if i % 5 == 0 else i % 3 == 0) for i in range(0, 15)]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], "doc_id long, text string, lang string, failed string, part string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, q, None if t is None else int(t)) for i, q, t in labels],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = queries.filter_orders(spark, str(tmp_path)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got} == expected(rows, labels)
    assert len(got) == 3 * 120 * 5


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 1000, 4097])
def test_bit_counts(n):
    words = np.random.default_rng(n).integers(0, 2 ** 32, n, dtype=np.uint32)
    assert filter_audit.bit_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(1, "same", "en"), (1, "same", "en"), (1, "other", "en"), (None, "same", "en"),
                                  (2, "same", "en"), (2, "other", "de")], schema)
    repeats = [r["failed"] >> 4 for r in filter_audit.judged_documents(docs).orderBy("id", "part").collect()]
    assert repeats == [0, 0, 0, 0, 1, 1]
    none = filter_audit.judged_documents(docs.limit(0))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert filter_audit.order_report(filter_audit.subset_survivors(none, labels, ["toxic"]), ["toxic"]).count() == 0
