"""Licence phrases against a search at every word, and notices with small changes."""

import random
import re

from shoplens.llm import license_scan, queries

MIT = next(t for t in license_scan.NOTICES if t.name == "MIT notice").text


def phrase_places(text):
    """Start and label of each outright phrase, by comparing at every word."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = []
    for phrase, label in queries.LICENSE_PHRASES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    return len(words), found


def test_phrases_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(5)
    pieces = ["under", "the", "MIT", "license", "Apache", "license,", "version", "2", "2.0", "cc", "by-nc", "by", "nc", "é", " ", "İ",
              "Under the MIT License.", "CC BY-NC", "apache license version 2"]
    texts = [" ".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300)] + [None, "", "the mit license", "..."]
    rows = list(enumerate(texts))
    spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, places int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.document_licenses(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        n_words, found = phrase_places(text)
        starts = [i for i, _ in found]
        row = got[doc_id]
        assert (row["n_words"], row["n_base"]) == (n_words, len(found))
        assert (row["first_word"], row["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        assert row["score"] == 1.0 if found else 0 <= row["score"] <= 1


def test_whole_notices_with_small_changes(spark):
    words = MIT.split()
    texts = {
        1: "some code " * 50 + MIT + " more code" * 20,
        2: " ".join(w for i, w in enumerate(words) if i % 17 != 16 or i < 40),  # a few words lost
        3: " ".join(words[:20]),                                                # only its beginning
        4: " ".join(reversed(words)),                                           # its words in another order
        5: "This work is licensed under the GNU General Public License, version 3.",
        6: "software of any kind, without restriction, free of charge",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: [(p["label"], p["start"]) for p in r["places"]]
           for r in license_scan.license_places(docs, license_scan.NOTICES).collect()}
    assert got == {1: [("mit", 100)], 2: [("mit", 0)], 3: [], 4: [], 5: [("gpl-3", 6)], 6: []}
    assert license_scan.license_places(docs.limit(0), license_scan.NOTICES).count() == 0
