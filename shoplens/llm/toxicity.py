"""Toxicity scores from a factorization machine over hashed terms.

The model adds, to a weight per term, an interaction for each pair of terms in a text: the
product of their factor vectors. It thereby learns that an insult next to a mention of a
group means more than both apart.

Terms are runs of letters, A-Z lower-cased, known by their 32-bit hash. A text counts each
of its terms once. Null and empty texts have no terms and get the score of the bias.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from shoplens.llm.common import text_slices
from shoplens.llm.tokens import arrow_schema

# ASCII letters and every byte of a character beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
# Labelled texts that the model is fitted on, at most.
SAMPLE_ROWS = 20_000


def terms(text: bytes) -> np.ndarray:
    """The hashes of a text's distinct terms, in order."""
    found = set(TERM.findall(text.lower()))
    return np.unique(np.fromiter(map(xxh32_intdigest, found), np.uint32, len(found)))


def _hashed(batches) -> Iterator[pa.RecordBatch]:
    for labels, texts in text_slices(batches):
        yield pa.record_batch([pa.array(labels, pa.int32()), pa.array([terms(t).tobytes() for t in texts])],
                              names=["label", "terms"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class FactorizationMachine:
    """Known term hashes in order, with a weight and a factor vector for each."""

    known: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: bytes) -> float:
        """The probability that the text is toxic."""
        found = terms(text)
        at = np.searchsorted(self.known, found)
        at = at[self.known[np.minimum(at, len(self.known) - 1)] == found] if len(self.known) else at[:0]
        factors = self.factors[at]
        pairs = (factors.sum(0) ** 2 - (factors ** 2).sum(0)).sum() / 2
        return float(_sigmoid(self.bias + self.weights[at].sum() + pairs))


def linked_terms(row: np.ndarray, term: np.ndarray, labels: np.ndarray, min_documents: int) -> list[tuple[int, int]]:
    """Pairs of terms, the clearest first, whose texts are toxic more often than either term explains.

    ``row`` and ``term`` name the terms of each text, text by text. A pair is taken if chance
    would not bring it about even once among all pairs of terms that share a text.
    """
    sizes = np.bincount(row, minlength=len(labels))
    limit = np.log(max(2.0, (sizes.astype(float) ** 2).sum() / 2))
    ends = np.cumsum(sizes)
    seen, toxic = np.bincount(term), np.bincount(term, labels[row])
    rate = np.clip(np.maximum(toxic / np.maximum(seen, 1), labels.mean() if len(labels) else 0), 1e-9, 1 - 1e-9)
    rank = np.argsort(np.argsort(seen, kind="stable"), kind="stable")
    rows_by_term, first = row[np.argsort(term, kind="stable")], np.cumsum(seen) - seen

    def together(rows: np.ndarray) -> np.ndarray:
        """How many of the texts hold each term."""
        return np.bincount(np.concatenate([term[:0], *[term[ends[r] - sizes[r]:ends[r]] for r in rows]]), minlength=len(seen))

    found = []
    for one in np.flatnonzero(toxic >= min_documents):
        rows = rows_by_term[first[one]:first[one] + seen[one]]
        bad = together(rows[labels[rows] > 0])
        chance = np.maximum(rate, rate[one])
        # Each pair is looked at from its rarer term, and only if it could pass without a harmless text.
        others = np.flatnonzero((bad >= min_documents) & (rank > rank[one]) & (-bad * np.log(chance) > limit))
        if len(others):
            bad, good, chance = bad[others], together(rows[labels[rows] == 0])[others], chance[others]
            share = bad / (bad + good)
            evidence = bad * np.log(share / chance) + good * np.log(np.maximum(1 - share, 1e-9) / (1 - chance))
            clear = (share > chance) & (evidence > limit)
            found += zip(evidence[clear].tolist(), [int(one)] * int(clear.sum()), others[clear].tolist())
    return [(one, other) for _, one, other in sorted(found, reverse=True)]


def fit(documents: list[np.ndarray], labels: np.ndarray, n_factors: int = 4, steps: int = 100, penalty: float = 0.5,
        first_penalty: float = 3.0, min_documents: int = 3, seed: int = 1) -> FactorizationMachine:
    """Fit the model to term hashes and 0/1 labels by accelerated proximal gradient steps.

    Every term that occurs in ``min_documents`` texts has a weight and factors. Their size is
    penalised in units of the slope that chance alone gives a term of that frequency, so
    those that only fit noise stay at zero, and long texts don't add noise up. Both labels
    weigh the same in sum, however rare one is.

    Factors of zero have no slope. A first fit under ``first_penalty``, which is too strict to
    learn single texts by heart, therefore tells which texts the weights leave unexplained,
    and the pairs of terms that stand out there get their first factors.
    """
    n = len(documents)
    flat = np.concatenate(documents) if documents else np.empty(0, np.uint32)
    known, term, seen = np.unique(flat, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(d) for d in documents]).astype(np.int64)
    common = seen >= min_documents
    row, term, known, seen = row[common[term]], (np.cumsum(common) - 1)[term[common[term]]], known[common], seen[common]
    # The first column holds the weights, the others the factors.
    values, bias = np.zeros((len(known), 1 + n_factors)), 0.0
    if not len(known):
        return FactorizationMachine(known, bias, values[:, 0], values[:, 1:])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / n
    chance = np.sqrt(seen * (1 - seen / (n + 1)) / (share * (1 - share))) / (4 * n)
    # A tenth of the curvature if all terms of a text moved together; few do.
    curvature = np.bincount(term, (importance * np.minimum(np.bincount(row, minlength=n), 400))[row]) / 40

    def slopes(values: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray, float]:
        """The score of each text before the sigmoid, and the slopes of the loss."""
        scores, slope = bias + np.bincount(row, values[term, 0], n), np.zeros_like(values)
        used = np.flatnonzero(values[:, 1:].any(1)[term])
        own = values[term[used], 1:]
        total = np.stack([np.bincount(row[used], f, n) for f in own.T], 1)
        scores += ((total ** 2).sum(1) - np.bincount(row[used], (own ** 2).sum(1), n)) / 2
        error = (_sigmoid(scores) - labels) * importance
        slope[:, 0] = np.bincount(term, error[row], len(known))
        near = np.flatnonzero(total.any(1)[row])
        of, at = row[near], term[near]
        for f in range(n_factors):
            slope[:, 1 + f] = np.bincount(at, error[of] * (total[of, f] - values[at, 1 + f]), len(known))
        return scores, slope, error.sum()

    def descend(start: np.ndarray, start_bias: float, penalty: float, steps: int, caution: int = 1):
        values, bias, ahead, ahead_bias, pace = start, start_bias, start, start_bias, 1.0
        step = 1 / (caution * curvature)[:, None]
        for _ in range(steps):
            scores, slope, drift = slopes(ahead, ahead_bias)
            if not (np.logaddexp(0, np.where(labels > 0, -scores, scores)) * importance).sum() < 20:
                return descend(start, start_bias, penalty, steps, 2 * caution)
            new, new_bias = ahead - step * slope, ahead_bias - 2 * drift
            size = np.repeat(np.stack([np.abs(new[:, 0]), np.sqrt((new[:, 1:] ** 2).sum(1))], 1), [1, n_factors], 1)
            new *= np.maximum(1 - step * penalty * chance[:, None] / np.maximum(size, 1e-12), 0)
            after = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
            push = (pace - 1) / after
            ahead, ahead_bias = new + push * (new - values), new_bias + push * (new_bias - bias)
            values, bias, pace = new, new_bias, after
        return values, bias

    values, bias = descend(values, bias, first_penalty, steps)
    left = slopes(values, bias)[0] < 0
    inside = left[row]
    rng = np.random.default_rng(seed)
    for pair in linked_terms((np.cumsum(left) - 1)[row[inside]], term[inside], labels[left], min_documents):
        # Both get one direction, that of an earlier pair if one of them has it already.
        ways = [values[x, 1:].copy() for x in pair if values[x, 1:].any()] or [rng.normal(size=n_factors)]
        for x in pair:
            if not values[x, 1:].any():
                values[x, 1:] = ways[0] / np.sqrt((ways[0] ** 2).sum())
    values, bias = descend(values, bias, penalty, steps)
    used = values.any(1)  # the others add nothing to a score
    return FactorizationMachine(known[used], float(bias), values[used, 0], values[used, 1:])


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit the model on at most ``sample_rows`` rows of ``labels``, the first by a hash of the id.

    ``labels`` has the id and a 0/1 label; rows with a null label are left out.
    """
    sample = (labels.where(F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows))
    rows = (docs.join(F.broadcast(sample), F.col(id_col) == F.col("_id")).select("_label", text_col)
            .mapInArrow(_hashed, "label int, terms binary").toArrow().sort_by([("label", "ascending"), ("terms", "ascending")]))
    return fit([np.frombuffer(t, np.uint32) for t in rows["terms"].to_pylist()],
               rows["label"].to_numpy().astype(float))


def _scores(batches, model: FactorizationMachine, out: pa.Schema) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_slices(batches):
        yield pa.record_batch([pa.array(ids, out.field(0).type), pa.array([model.score(t) for t in texts])], schema=out)


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1) of every whole text."""
    picked = docs.select(id_col, text_col)
    schema = picked.select(id_col, F.lit(0.0).alias("score")).schema
    return picked.mapInArrow(partial(_scores, model=model, out=arrow_schema(schema)), schema)


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py() or b"") for text in texts.cast("binary")], pa.float64())

    return docs.where(score(text_col) < threshold)
