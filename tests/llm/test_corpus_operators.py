"""The corpus operators against plain single-machine versions of their rules.

All texts, labels and vectors below are made up for the tests.
"""

import hashlib
import math
import os
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from shoplens.llm import (embedding_dedup, exact_dedup, graph, language_model, packing, queries, sentencepiece_fst,
                          sharding, simhash, substring_dedup, tokens, toxicity)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "Re", "su", "né", "tö") for b in ("", "n", "rp", "st", "va", "zu")]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", "", ",", ".", "\n"]) for _ in range(words))


def odd_documents():
    passage = prose(100, 60)
    texts = [prose(i, 20 + 17 * i) for i in range(12)]
    texts += [None, "", " \t\n", "One", "one", "ONE two", "É", "é", "x y z", "a\x1cb c", "日本語 текст ✓ é",
              "<|endoftext|> end", "it's  the   DOG'S\r\n\r\n9999 — naïve", "\0 null", "İstanbul ΟΔΟΣ"]
    texts += [texts[3], texts[3].upper(), texts[5] + " tail", "start " + texts[5], texts[2] + passage, passage + texts[4],
              "ha " * 90, prose(7, 9000)]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def documents(spark):
    """Odd documents next to columns whose names the operators use themselves."""
    rows = [(i, t, "a", i, None) for i, t in odd_documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, keep_id long, fingerprint string").cache()


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def by_id(df, key="doc_id"):
    rows = {row[key]: row for row in df.collect()}
    assert len(rows) == df.count()
    return rows


def groups_of(nodes, linked):
    """The smallest member of each node's component."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def words_of(text):
    return [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]


@pytest.mark.parametrize("keep", ["min", "max"])
def test_exact_groups(documents, keep):
    groups = defaultdict(list)
    for i, text in odd_documents():
        groups[(text or "").translate(LOWER)].append(i)
    found = by_id(exact_dedup.exact_groups(documents.repartition(20), keep=keep))
    pick = {"min": min, "max": max}[keep]
    for text, ids in groups.items():
        for i in ids:
            assert found[i][1:] == (pick(ids), len(ids), i == pick(ids), hashlib.sha256(text.encode()).hexdigest())


def test_exact_copies_leave_one_row_each(spark, documents):
    doubled = documents.union(documents)
    kept = exact_dedup.drop_exact_copies(doubled)
    assert kept.columns == documents.columns
    assert kept.count() == len({(t or "").translate(LOWER) for _, t in odd_documents()})
    without_ids = spark.createDataFrame([(None, "a"), (None, "A"), (1, "b"), (None, None)], "doc_id long, text string")
    assert sorted(str(r["text"]).lower() for r in exact_dedup.drop_exact_copies(without_ids).collect()) == ["a", "b", "none"]


def test_shards_hold_every_record_once(documents):
    placed = sharding.shuffled_shards(documents, shards=5, bucket_bytes=2000)
    rows = placed.select("shard", "slot", "size", "record.*").toDF("at", "slot", "size", *documents.columns).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows) == odd_documents()
    slots = defaultdict(list)
    for row in rows:
        slots[row["at"]].append(row["slot"])
        assert row["size"] == len((row["text"] or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_takes_records_only_into_itself(spark):
    keys = spark.range(4000)
    rows = keys.select(sharding.shard_of(F.col("id"), 8).alias("a"), sharding.shard_of(F.col("id"), 9).alias("b")).collect()
    assert all(r.a == r.b or r.b == 8 for r in rows)
    assert max(abs(n - 500) for n in Counter(r.a for r in rows).values()) < 100


def test_shards_are_shuffled(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    order = [r[0] for r in sharding.shuffled_shards(docs, shards=1).orderBy("slot").select("record.doc_id").collect()]
    assert sorted(order) == list(range(3000))
    assert abs(np.corrcoef(order, range(3000))[0, 1]) < 0.1


def test_written_shards_read_back(documents, scratch_dir, spark):
    sharding.write_shards(sharding.shuffled_shards(documents, shards=3), f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").select("record.doc_id").distinct().count() == len(odd_documents())


def simhash_of(text, shingle=3):
    words = words_of((text or "").translate(LOWER))
    parts = [" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(documents):
    values = {i: simhash_of(t) for i, t in odd_documents()}
    linked = [(a, b) for a in values for b in values if a < b and (values[a] ^ values[b]).bit_count() <= 2]
    expected = groups_of(values, linked)
    found = by_id(simhash.near_duplicate_groups(documents))
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == values
    assert {i: r["component_id"] for i, r in found.items()} == expected
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_fingerprints_within_two_bits_are_connected(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(4):  # chains of near values, one to three bits a step
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))) for v in rng.sample(sorted(values), 60)}
    links = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    found = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 2).collect()
    found = [(a % 2**64, b % 2**64) for a, b in found]
    assert groups_of(values, found) == groups_of(values, links)


def test_covering_masks_leave_out_any_two_positions():
    masks = simhash.covering_masks(2)
    for a in range(64):
        for b in range(64):
            assert any(not (m >> a & 1 or m >> b & 1) for m in masks)


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, n) for n in range(101, 140)] + [(200, 201), (201, 200), (300, 300)]
    found = dict(graph.components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    expected = groups_of({n for link in links for n in link}, links)
    assert found == {n: c for n, c in expected.items() if n != c}


def removed_by_hand(texts, window):
    seen = Counter(tuple(w[i:i + window]) for w in texts.values() for i in range(len(w) - window + 1))
    out = {}
    for key, words in texts.items():
        gone = {i + j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(window)}
        out[key] = [w for i, w in enumerate(words) if i not in gone]
    return out


@pytest.mark.parametrize("window", [8, 12, 35])
def test_repeated_passages_are_removed(documents, window):
    texts = {i: words_of(t) for i, t in odd_documents()}
    expected = removed_by_hand(texts, window)
    found = by_id(substring_dedup.remove_repeats(documents, window).select("doc_id", "parsed.*"))
    for i, kept in expected.items():
        assert (found[i]["n_words"], found[i]["kept"]) == (len(texts[i]), " ".join(kept))
        assert found[i]["n_removed"] == len(texts[i]) - len(kept)


def test_token_counts_match_the_library(documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(tokens.token_counts(documents, tokens.tokenizer_file("byte_bpe_50k.json")))
    for i, text in odd_documents():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[i]["n_bytes"], found[i]["n_tokens"]) == (len((text or "").encode()), len(ids))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_common_characters_are_read_like_the_library_does(spark, name):
    """Each character that skips the library, in several surroundings."""
    characters = [chr(c) for c in range(0x250) if tokens.COMMON_TEXT.fullmatch(chr(c))]
    texts = [s.format(c) for c in characters for s in ("{0}", "a{0}b", " {0} {0}{0}  {0}", "9{0}'s{0}\n{0} x")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    content = tokens.tokenizer_file(name)
    library = Tokenizer.from_str(content)
    if name.startswith("byte"):
        found = {r[0]: r["n_tokens"] for r in tokens.token_counts(docs, content).collect()}
        expected = {i: len(library.encode(t).ids) for i, t in enumerate(texts)}
    else:
        found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in tokens.token_pieces(docs, content, 99).collect()}
        expected = {i: [*library.encode(t).ids, 0] for i, t in enumerate(texts)}
    assert found == expected


def test_token_pieces_match_the_library(documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = defaultdict(list)
    for row in tokens.token_pieces(documents, tokens.tokenizer_file("word_bpe_49k.json"), 50).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["piece"], row["start"], row["length"]) == (len(pieces[row["doc_id"]]) // 50, len(pieces[row["doc_id"]]), len(ids))
        pieces[row["doc_id"]] += ids
    assert dict(pieces) == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in odd_documents()}


def test_packing_fills_sequences(spark):
    rng = random.Random(2)
    lengths = [rng.choice([rng.randint(1, 100), rng.randint(1, 30), 100]) for _ in range(3000)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "id long, length int"), 100, group_pieces=1600).collect()
    assert sorted((r["id"], r["length"]) for r in rows) == list(enumerate(lengths))
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(places[-1]) <= 100
    assert len(sequences) <= math.ceil(sum(lengths) / 100) + 2


def test_smallest_piece_gives_way_to_a_tighter_pair():
    sequence, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)  # 6+3 leaves 1; 6+2+2 leaves none
    assert sequence.tolist() == [0, 1, 0, 0]


def embedding_rows():
    rng = np.random.default_rng(3)
    rows = []
    for i in range(160):
        vector = rng.normal(size=8)
        if i % 3:
            vector = np.array(rows[i - i % 3][1]) + rng.normal(size=8) * rng.choice([0.05, 0.3, 0.5])
        rows.append((i, [float(x) for x in vector], i // 3 % 2))
    rows += [(200, None, 0), (201, [0.0] * 8, 0), (202, [1.0, None] + [0.0] * 6, 0), (203, [float("nan")] * 8, 0),
             (204, [float("inf")] + [1.0] * 7, 0), (205, rows[0][1], None), (206, [x * 1e200 for x in rows[0][1]], 0),
             (207, rows[1][1], 1), (208, [], 0), (209, [1.0, 2.0], 0), (210, [2.0, 4.0], 0)]
    return rows


@pytest.mark.parametrize("block_rows", [4096, 20])
def test_embedding_groups(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rows = embedding_rows()

    def near(a, b):
        if a[2] != b[2] or a[2] is None or any(
                not r[1] or None in r[1] or not np.isfinite(r[1]).all() or not np.any(r[1]) for r in (a, b)):
            return False
        x, y = (np.array(r[1]) / np.linalg.norm(np.array(r[1]) / np.abs(r[1]).max()) / np.abs(r[1]).max() for r in (a, b))
        return len(x) == len(y) and x @ y >= 0.93

    links = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and near(a, b)]
    counts = Counter(n for link in links for n in link)
    component = groups_of([r[0] for r in rows], links)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = by_id(embedding_dedup.embedding_groups(vectors, 0.93), "vec_id")
    assert {i: (r["n_links"], r["component_id"]) for i, r in found.items()} == {
        r[0]: (counts[r[0]], component[r[0]]) for r in rows}


def test_sentencepiece_matches_the_library_and_decodes(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = sentencepiece_fst.model_file("piece_bpe_32k.model")
    found = by_id(sentencepiece_fst.decode(sentencepiece_fst.encode(documents, model), model))
    for i, text in odd_documents():
        assert found[i]["pieces"] == library.encode(text or ""), text
        assert found[i]["decoded"] == (text or "")


@pytest.mark.parametrize("text", ["", " ", "  ", " a", "a ", "a  b ", "one two", "a\n\n b\tc", "=" * 40, "aaaaaaaaaaaaaaaaaaaaa",
                                  "日本語 テスト", "😀 é", "▁x ▁ y", "▁▁ ▁", "thanedrere onndster,"])
def test_transducer_reads_spaces_and_new_words_like_the_library(text):
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = sentencepiece_fst.model_file("piece_bpe_32k.model")
    compiled = sentencepiece_fst.transducer(model)
    ids = compiled.encode(text).tolist()
    assert ids == library.encode(text)
    pieces = pa.array([ids, None, []], pa.list_(pa.int32()))
    decoded = sentencepiece_fst.decoded_texts(pieces, sentencepiece_fst.piece_texts(model)).to_pylist()
    assert decoded == [text.replace(sentencepiece_fst.SPACE, " "), None, ""]


def kneser_ney(training, texts):
    """The model's probabilities, pair by pair."""
    def pairs(text):
        found = [w.translate(LOWER) for w in words_of(text)] + ["</s>"]
        return list(zip(["<s>", *found], found))

    counts = Counter(p for t in training for p in pairs(t))
    ended = Counter(b for _, b in counts)

    def off(values):
        n = Counter(values)
        y = n[1] / (n[1] + 2 * n[2])
        raw = [i - (i + 1) * y * n[i + 1] / n[i] if n[i] else i / 2 for i in (1, 2, 3)]
        return [0, *[min(max(d, 0.1), i - 0.1) for i, d in enumerate(raw, 1)]]

    high, low = off(counts.values()), off(ended.values())
    left = sum(low[min(c, 3)] for c in ended.values()) / len(counts)

    def single(word):
        return max(0, ended[word] - low[min(ended[word], 3)]) / len(counts) + left / (len(ended) + 1)

    def chance(a, b):
        after = [c for (x, _), c in counts.items() if x == a]
        if not after:
            return single(b)
        return (counts[a, b] - high[min(counts[a, b], 3)] + sum(high[min(c, 3)] for c in after) * single(b)) / sum(after)

    return [sum(math.log10(chance(*p)) for p in pairs(t)) for t in texts], ended, chance


def test_language_model_scores(spark, documents):
    rows = [(i, t) for i, t in odd_documents() if len(t or "") < 2000]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = [t for i, t in rows if i % 3]
    expected, vocabulary, chance = kneser_ney(training, [t for _, t in rows])
    model = language_model.train(docs.where("doc_id % 3 != 0"))
    found = by_id(language_model.text_scores(docs, model))
    seen = Counter(w.translate(LOWER) for t in training for w in [*words_of(t), "</s>"])
    assert (model.n_words, model.n_tokens) == (len(seen), seen.total())
    for (i, text), score in zip(rows, expected):
        own = [w.translate(LOWER) for w in [*words_of(text), "</s>"]]
        assert found[i]["score"] == pytest.approx(score, rel=1e-9)
        assert found[i]["base_score"] == pytest.approx(
            sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in own), rel=1e-9)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(w in seen for w in own))
    assert sum(chance("mi", w) for w in [*vocabulary, "never seen"]) == pytest.approx(1)


def test_toxicity_is_learnt_from_pairs_of_terms():
    """A made-up insult only counts next to a made-up group."""
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(4000):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        extra = ["blorp"] * insult + ["zandians"] * group
        texts.append((prose(i, 12) + " " + " ".join(extra)).encode())
        labels.append(float(insult and group))
    model = toxicity.fit([toxicity.terms(t) for t in texts[:3000]], np.array(labels[:3000]))
    right = [(model.score(t) >= 0.5) == bool(label) for t, label in zip(texts[3000:], labels[3000:])]
    assert np.mean(right) > 0.97


def test_toxicity_learns_a_rare_pair_of_mostly_harmless_terms():
    """Of 100 texts with a made-up insult and 100 with a made-up group, only the 8 with both are toxic for it."""
    texts, labels = [], []
    for i in range(20_000):
        insult, group, other = i < 100, 92 <= i < 192, i >= 192 and i % 20 == 0
        texts.append(prose(i, 12) + " blorp" * insult + " zandians" * group + " grumf" * other)
        labels.append(float(insult and group or other))
    model = toxicity.fit([toxicity.terms(t.encode()) for t in texts], np.array(labels))
    for i in range(20_000, 20_100):
        both, *alone = [model.score((prose(i, 12) + end).encode()) for end in (" blorp zandians", " blorp", " zandians", "")]
        assert both >= 0.7 and max(alone) < 0.5


def test_toxicity_scores_every_row_and_drops_only_toxic_ones(spark, documents):
    rows = [(i, prose(i, 30) + (" blorp" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 50 != 1, (F.col("doc_id") % 4 == 0).cast("int")).alias("toxic"))
    model = toxicity.train(docs, labels, "toxic")
    assert all(0 <= r["score"] <= 1 for r in toxicity.toxicity_scores(documents, model).collect())
    kept = toxicity.drop_toxic(docs, model, 0.7)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in rows if i % 4}
    assert toxicity.drop_toxic(documents, model, 0.7).count() == documents.count()


def test_operators_take_empty_tables(spark, no_documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    word_ids = tokens.tokenizer_file("word_bpe_49k.json")
    pieces = sentencepiece_fst.model_file("piece_bpe_32k.model")
    model = language_model.train(no_documents)
    results = [exact_dedup.exact_groups(no_documents), exact_dedup.drop_exact_copies(no_documents),
               sharding.shuffled_shards(no_documents), simhash.near_duplicate_groups(no_documents),
               simhash.drop_near_duplicates(no_documents), substring_dedup.remove_repeats(no_documents),
               tokens.token_counts(no_documents, tokens.tokenizer_file("byte_bpe_50k.json")),
               packing.pack(tokens.token_pieces(no_documents, word_ids, 64), 64),
               toxicity.toxicity_scores(no_documents, toxicity.train(no_documents, labels, "toxic")),
               language_model.text_scores(no_documents, model),
               sentencepiece_fst.decode(sentencepiece_fst.encode(no_documents, pieces), pieces),
               embedding_dedup.embedding_groups(
                   spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.93)]
    assert [df.count() for df in results] == [0] * len(results)


def test_held_out_documents_are_told_by_the_checksum_of_their_id(spark):
    rows = spark.range(50).select("id", queries._remainder(F.col("id"), 7).alias("r")).collect()
    assert all(r["r"] == zlib.crc32(str(r["id"]).encode()) % 7 for r in rows)
