"""Text scores from an interpolated modified Kneser-Ney bigram model.

Spark counts every pair of neighbouring tokens of the training texts. The counts end up as
sorted arrays of 64-bit hashes in the session's shared checkpoint folder, one file a
partition, and the tasks that score texts map those files into memory. Where the shared
folder is not a local path, a task maps its own copy, which has no name and goes with it.

Tokens are words between ASCII white space, A-Z lower-cased, then one end token a text.
Null texts count as empty. Without training texts every token has probability 1.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.common import mixed, text_slices, word_hashes
from shoplens.llm.tokens import arrow_schema
from shoplens.session import shared_folder

# No word is empty or holds a space, so these stand for no word's hash.
END, BEGIN = (np.uint64(xxh64_intdigest(mark)) for mark in (b"", b" "))
# Counts of pairs are stored as 32-bit floats, exact up to 2**24 and never out of range.
# Token pairs that a task gathers before it passes their counts on.
GATHERED_PAIRS = 4_000_000
# Text behind one file of the model.
PART_BYTES = 16 << 20
# One text in so many tells which words are frequent enough to be spread over several files.
SAMPLED = 100


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all texts in a row, and the number of tokens of each text."""
    found, sizes = [], []
    for text in texts:
        words = text.lower().split()
        found += [word_hashes(words), np.array([END])]
        sizes.append(len(words) + 1)
    return np.concatenate(found), np.array(sizes)


def contexts_of(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; the first of a text follows BEGIN."""
    before = np.roll(tokens, 1)
    before[0] = END
    return np.where(before == END, BEGIN, before)


def pair_hashes(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mixed(contexts * np.uint64(0x9E3779B97F4A7C15) + tokens)


@dataclass(frozen=True)
class Parts:
    """Which file holds a pair or a word. Frequent contexts are spread over several."""

    count: int
    frequent: np.ndarray
    spread: np.ndarray

    def of_words(self, words: np.ndarray) -> np.ndarray:
        return (mixed(words) % np.uint64(self.count)).astype(np.int64)

    def of_pairs(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        ways = np.ones(len(contexts), np.uint64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, contexts), len(self.frequent) - 1)
            ways = np.where(self.frequent[at] == contexts, self.spread[at], ways)
        return self.of_words(contexts + tokens % ways)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the place of one occurrence, and the sums of each value."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else order
    return ordered[first], order[first], *[np.add.reduceat(v[order], first) if len(keys) else v for v in values]


def _blocks(part: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """The columns cut by part, as bytes."""
    order = np.argsort(part, kind="stable")
    stops = np.flatnonzero(np.diff(part[order], append=-1)) + 1
    starts = np.concatenate([[0], stops[:-1]]).astype(int)
    columns = [c[order] for c in columns]
    return [(int(part[order[a]]), *[c[a:b].tobytes() for c in columns]) for a, b in zip(starts, stops)]


_PAIRS = "part long, contexts binary, runs binary, tokens binary, counts binary"
_WORDS = "part long, words binary, counts binary"
# Per word: pairs that end in it; pairs that begin with it and occur once, twice, more often; its
# occurrences before another token, as the low and high half of a 64-bit number.
_STATS = 6
LOW, HIGH = 0xFFFFFFFF, 32


def _count_pairs(batches, parts: Parts) -> Iterator[pa.RecordBatch]:
    def counted(gathered: list) -> pa.RecordBatch:
        contexts, tokens = (np.concatenate(x) for x in zip(*gathered))
        _, at, counts = _summed(pair_hashes(contexts, tokens), np.ones(len(tokens), np.uint32))
        contexts, tokens = contexts[at], tokens[at]
        part = parts.of_pairs(contexts, tokens)
        order = np.lexsort((contexts, part))
        contexts, tokens, counts, part = contexts[order], tokens[order], counts[order], part[order]
        rows = []
        stops = np.flatnonzero(np.diff(part, append=-1)) + 1
        for a, b in zip(np.concatenate([[0], stops[:-1]]).astype(int), stops):
            # A context is written once, with the number of tokens that follow it.
            first = np.flatnonzero(np.concatenate([[True], contexts[a + 1:b] != contexts[a:b - 1]]))
            rows.append((int(part[a]), contexts[a:b][first].tobytes(), np.diff(first, append=b - a).astype("<u4").tobytes(),
                         tokens[a:b].tobytes(), counts[a:b].astype("<u4").tobytes()))
        return pa.record_batch([pa.array(c) for c in zip(*rows)], names=["part", "contexts", "runs", "tokens", "counts"])

    gathered, size = [], 0
    for _, texts in text_slices(batches):
        tokens, _ = tokens_of(texts)
        gathered.append((contexts_of(tokens), tokens))
        size += len(tokens)
        if size >= GATHERED_PAIRS:
            yield counted(gathered)
            gathered, size = [], 0
    if gathered:
        yield counted(gathered)


def _column(rows: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def _write(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Write the arrays as one file, which appears under its name only when complete."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    part = f"{path}/.{name}-{os.getpid()}-{os.urandom(4).hex()}"
    with store.open_output_stream(part) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array))
    store.move(part, f"{path}/{name}")


def _store_pairs(rows: pa.Table, folder: str, parts: Parts) -> pa.Table:
    """Add a part's pairs up, write them, and pass on what they say about single words."""
    contexts = np.repeat(_column(rows, "contexts", "<u8"), _column(rows, "runs", "<u4"))
    tokens = _column(rows, "tokens", "<u8")
    keys, at, counts = _summed(pair_hashes(contexts, tokens), _column(rows, "counts", "<u4").astype(np.int64))
    contexts, tokens = contexts[at], tokens[at]
    often = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
    _write(folder, f"pairs-{rows['part'][0]}", np.array([len(keys), *often], "<u8"), keys, counts.astype("<f4"))
    ends, _, n = _summed(tokens, np.ones(len(tokens), np.int64))
    begins, _, *stats = _summed(contexts, *[(c).astype(np.int64) for c in (counts == 1, counts == 2, counts > 2)], counts)
    words = np.concatenate([ends, begins])
    table = np.zeros((len(words), _STATS), "<u4")
    table[:len(ends), 0] = n
    table[len(ends):, 1:] = np.stack([*stats[:3], stats[3] & LOW, stats[3] >> HIGH], 1)
    out = _blocks(parts.of_words(words), words, table)
    return pa.table([pa.array(c) for c in zip(*out)], names=["part", "words", "counts"])


def _store_words(rows: pa.Table, folder: str) -> pa.Table:
    """Add up what is known of each word of a part, write it, and report the totals."""
    table = _column(rows, "counts", "<u4").reshape(-1, _STATS).astype(np.int64)
    total = table[:, 4] + (table[:, 5] << HIGH)
    words, _, *stats = _summed(_column(rows, "words", "<u8"), *table.T[:4], total)
    often = np.bincount(np.minimum(stats[0], 5), minlength=6)[1:5]
    _write(folder, f"words-{rows['part'][0]}", np.array([len(words), *often], "<u8"), words,
           np.stack([*stats[:4], stats[4] & LOW, stats[4] >> HIGH], 1).astype("<u4"))
    real = words != BEGIN
    begins = int(stats[4][~real].sum())  # each text has one begin and one end
    return pa.table({"n_words": [int(real.sum())], "n_tokens": [int(stats[4][real].sum()) + begins]})


def _mapped(folder: str, name: str, kind: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The header, keys and counts of a file; all empty if there is no such file."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return np.zeros(5, "<u8"), np.empty(0, "<u8"), np.empty((0, width), kind)
    if isinstance(store, fs.LocalFileSystem):
        raw = np.memmap(path, np.uint8, "r")
    else:
        with store.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
            shutil.copyfileobj(source, copy)
            copy.flush()
            raw = np.memmap(copy, np.uint8, "r")
    header = raw[:40].view("<u8")
    stop = 40 + 8 * int(header[0])
    return header, raw[40:stop].view("<u8"), raw[stop:].view(kind).reshape(-1, width)


def discounts(often: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = np.maximum(often.astype(float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    estimate = [0.0] + [i - (i + 1) * y * n[i] / n[i - 1] if often[i - 1] else i / 2 for i in (1, 2, 3)]
    return np.clip(estimate, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


@dataclass(frozen=True)
class Model:
    """A trained model: the folder of its files, and the totals over the training tokens."""

    folder: str
    parts: Parts
    n_tokens: int
    n_words: int

    @cached_property
    def _files(self) -> tuple:
        pairs = [_mapped(self.folder, f"pairs-{i}", "<f4", 1) for i in range(self.parts.count)]
        words = [_mapped(self.folder, f"words-{i}", "<u4", _STATS) for i in range(self.parts.count)]
        often = sum(header[1:].astype(np.int64) for header, _, _ in words)
        kinds = sum(int(header[0]) for header, _, _ in pairs)
        words_by_count = np.array([*often[:2], self.n_words - often[:2].sum()])
        return (pairs, discounts(sum(header[1:].astype(np.int64) for header, _, _ in pairs)), words, discounts(often),
                kinds, words_by_count)

    @staticmethod
    def _found(files: list, part: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        """The counts stored for each key, zeros where it is unknown."""
        order = np.lexsort((keys, part))
        part, wanted = part[order], keys[order]
        out = np.zeros((len(keys), width), np.int64)
        stops = np.flatnonzero(np.diff(part, append=-1)) + 1
        for a, b in zip(np.concatenate([[0], stops[:-1]]).astype(int), stops):
            _, known, counts = files[part[a]]
            if len(known):
                at = np.minimum(np.searchsorted(known, wanted[a:b]), len(known) - 1)
                hit = known[at] == wanted[a:b]
                out[order[a:b][hit]] = counts[at[hit]]
        return out

    def score(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Per text: n_tokens, n_known, base_score (add-one unigram) and score, both in log10."""
        pairs, off, words, off_words, kinds, words_by_count = self._files
        tokens, sizes = tokens_of(texts)
        contexts = contexts_of(tokens)
        distinct, place = np.unique(np.concatenate([tokens, contexts]), return_inverse=True)
        stats = self._found(words, self.parts.of_words(distinct), distinct, _STATS)
        stats[:, 4] += stats[:, 5] << HIGH
        of_token, of_context = stats[place[:len(tokens)]], stats[place[len(tokens):]]
        # The end token begins no pair; it occurs as often as BEGIN.
        begins = stats[np.searchsorted(distinct, BEGIN), 4]
        seen = np.where(tokens == END, begins, of_token[:, 4])

        ended = of_token[:, 0]
        lower = 1 / (self.n_words + 1)
        if kinds:
            left = (off_words[1:] * words_by_count).sum() / kinds
            lower = (ended - off_words[np.minimum(ended, 3)]) / kinds + left * lower
        count = self._found(pairs, self.parts.of_pairs(contexts, tokens), pair_hashes(contexts, tokens), 1)[:, 0]
        total = of_context[:, 4]
        chance = np.where(total > 0, (count - off[np.minimum(count, 3)] + of_context[:, 1:4] @ off[1:] * lower)
                          / np.maximum(total, 1), lower)
        starts = np.cumsum(sizes) - sizes
        base = np.log10((seen + 1) / (self.n_tokens + self.n_words + 1))
        return {"n_tokens": sizes, "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(chance), starts)}


def _frequent(batches) -> Iterator[pa.RecordBatch]:
    for _, texts in text_slices(batches):
        words, counts = np.unique(contexts_of(tokens_of(texts)[0]), return_counts=True)
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _choose_parts(texts: DataFrame) -> Parts:
    """Enough files for the texts, and the contexts of which one file would hold too many pairs."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // PART_BYTES))
    sample = (texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0).mapInArrow(_frequent, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")))
    total = sample.agg(F.sum("n")).first()[0] or 0
    # Less than 4 * count words can have such a share.
    rows = sample.where(F.col("n") * 4 * count > total).orderBy("word").collect() if count > 1 else []
    words = np.array([r["word"] for r in rows], np.int64).view(np.uint64)
    ways = np.array([-(-r["n"] * 4 * count // total) for r in rows], np.uint64)
    order = np.argsort(words)
    return Parts(count, words[order], ways[order])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Count the token pairs of every text in ``docs`` and store the model."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    folder = shared_folder(docs.sparkSession, "language-model")
    if "://" not in folder:  # Hadoop writes local folders as file:/path
        folder = "file://" + folder.removeprefix("file:")
    parts = _choose_parts(texts)
    totals = (texts.mapInArrow(partial(_count_pairs, parts=parts), _PAIRS)
              .groupBy("part").applyInArrow(lambda rows: _store_pairs(rows, folder, parts), _WORDS)
              .groupBy("part").applyInArrow(lambda rows: _store_words(rows, folder), "n_words long, n_tokens long")
              .agg(F.sum("n_words"), F.sum("n_tokens")).first())
    return Model(folder, parts, totals[1] or 0, totals[0] or 0)


def _scores(batches, model: Model, out: pa.Schema) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_slices(batches):
        found = model.score(texts)
        yield pa.record_batch([pa.array(ids, out.field(0).type), *[pa.array(found[f.name]) for f in list(out)[1:]]], schema=out)


def text_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, n_tokens, n_known, base_score and score of every whole text.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of single
    tokens with add-one smoothing; 10 ** (-score / n_tokens) is the perplexity.
    """
    picked = docs.select(id_col, text_col)
    zero = F.lit(0).cast("long")
    schema = picked.select(id_col, zero.alias("n_tokens"), zero.alias("n_known"), F.lit(0.0).alias("base_score"),
                           F.lit(0.0).alias("score")).schema
    return picked.mapInArrow(partial(_scores, model=model, out=arrow_schema(schema)), schema)
