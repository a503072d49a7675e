"""Toxicity scores from a factorization machine over hashed words.

A text is the set of its words, hashed to a fixed number of terms.  Besides one weight a
term, the model learns a short vector a term; the product of two terms' vectors is the
weight of meeting both in one text.  That catches what additive weights miss, such as an
insult that is only abuse next to the mention of a group.

The model is fitted on the driver on a bounded, documented sample of labelled documents
(``MAX_TRAINING_DOCS``), of which only the hashed terms are sent there.  Its size is fixed
by ``TERMS`` and ``FACTORS``, so every task can hold it.  Scoring reads whole texts in one
pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.readers import table_path
from .batches import limit_batches

TERMS = 1 << 18
FACTORS = 4
MAX_TRAINING_DOCS = 8_000
# A term gets a weight if this many documents of the sample hold it, and if the number of
# toxic ones among them is this many standard deviations off what chance would give.  It gets a
# vector also if that is so only among the documents that hold some term with a weight, if
# there are ``MIN_DOCS_BESIDE`` with both.
MIN_DOCS = 5
MIN_SURPLUS = 4.0
MIN_DOCS_BESIDE = 10
STEM = 4  # bytes of a word's beginning that make a term of their own
THRESHOLD = 0.5

# ASCII letters in lower case, everything else in ASCII a space, other bytes as they are.
_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalpha() else 32 if b < 128 else b
                 for b in range(256))


def terms_of(text: str | None) -> np.ndarray:
    """The distinct hashed terms of a text, ascending; none for a null text.

    Terms are words and, so that inflected forms of a rare word support each other, the
    beginnings of words.
    """
    words = set((text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    stems = {w[:STEM] for w in words}
    hashed = [*map(crc32, words), *(crc32(s, 1) for s in stems)]
    return np.unique(np.array(hashed, np.uint32) & np.uint32(TERMS - 1)).astype(np.int32)


@dataclass(frozen=True)
class FactorizationMachine:
    """Bias, a weight a term, and a vector a term (rows of ``factors``)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, terms: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-odds of texts whose terms are concatenated in ``terms``; ``ends`` has each text's end."""
        v = self.factors[terms]
        alone = self.weights[terms] - 0.5 * (v * v).sum(axis=1)
        return self.bias + _sums(alone, ends) + 0.5 * (_sums(v, ends) ** 2).sum(axis=1)

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of each text, given as its terms, to be toxic."""
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        terms = np.concatenate(texts) if texts else np.zeros(0, np.int32)
        return 1 / (1 + np.exp(-np.clip(self.margins(terms, ends).astype(float), -30, 30)))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the consecutive runs of ``values`` that end at ``ends`` (empty runs: 0)."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return np.diff(total[ends], axis=0, prepend=total[:1])


def _stands_out(texts: list[np.ndarray], labels: np.ndarray, min_docs: int) -> np.ndarray:
    """For every term in ``min_docs`` texts, whether those are toxic more or less often than the others."""
    terms, share = np.concatenate(texts), labels.mean()
    seen = np.bincount(terms, minlength=TERMS)
    toxic = np.bincount(terms, np.repeat(labels, [len(t) for t in texts]), TERMS)
    return (seen >= min_docs) & (np.abs(toxic - share * seen) > MIN_SURPLUS * np.sqrt(share * (1 - share) * seen))


def _stands_out_beside(texts: list[np.ndarray], labels: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """For every term, whether it stands out among the texts that hold one of the ``telling`` terms.

    A group's name is as common in clean texts as in toxic ones, but not beside an insult.
    """
    holders = {}
    for i, terms in enumerate(texts):
        for term in terms[telling[terms]].tolist():
            holders.setdefault(term, []).append(i)
    found = np.zeros(TERMS, bool)
    for rows in holders.values():
        if 0 < labels[rows].sum() < len(rows):
            found |= _stands_out([texts[i] for i in rows], labels[rows], MIN_DOCS_BESIDE)
    return found


def fit(texts: list[np.ndarray], labels: np.ndarray, steps: int = 240, batch: int = 1024, rate: float = 0.02,
        sparsity: float = 1e-2, decay: float = 1e-3, seed: int = 7) -> FactorizationMachine:
    """Fit on texts given as their terms, by Adam steps on the logistic loss.

    ``sparsity`` draws single weights to exactly zero, ``decay`` shrinks the vectors, so
    that the many neutral terms of a long text don't add up to a verdict.  Labels of one
    class only give a constant model.
    """
    labels = np.asarray(labels, float)
    share = (labels.sum() + 1) / (len(labels) + 10)  # as if ten more texts, one of them toxic, were known
    bias = float(np.log(share / (1 - share)))
    weights, factors = np.zeros(TERMS, np.float32), np.zeros((TERMS, FACTORS), np.float32)
    if not len(labels) or labels.min() == labels.max():
        return FactorizationMachine(bias, weights, factors)
    telling = _stands_out(texts, labels, MIN_DOCS)
    if not telling.any():
        return FactorizationMachine(bias, weights, factors)
    known = np.flatnonzero(telling | _stands_out_beside(texts, labels, telling))
    place = np.full(TERMS, -1)
    place[known] = np.arange(len(known))
    texts = [p[p >= 0] for p in (place[t] for t in texts)]
    rng, n = np.random.default_rng(seed), len(known)
    state = np.concatenate((np.zeros((n, 1)), rng.normal(0, 0.02, (n, FACTORS))), axis=1)
    first, second, order = np.zeros_like(state), np.zeros_like(state), np.zeros(0, int)
    for step in range(1, steps + 1):
        if not len(order):
            order = rng.permutation(len(texts))
        chosen, order = order[:batch], order[batch:]
        sizes = np.array([len(texts[i]) for i in chosen])
        terms, ends = np.concatenate([texts[i] for i in chosen]), np.cumsum(sizes)
        v = state[terms, 1:]
        met = _sums(v, ends)
        margin = bias + _sums(state[terms, 0] - 0.5 * (v * v).sum(axis=1), ends) + 0.5 * (met ** 2).sum(axis=1)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
        bias -= rate * error.sum()
        each = np.repeat(error, sizes)
        slopes = np.column_stack((each, each[:, None] * (np.repeat(met, sizes, axis=0) - v)))
        gradient = np.column_stack([np.bincount(terms, s, n) for s in slopes.T])
        gradient[:, 1:] += decay * state[:, 1:]
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        state -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-4)
        state[:, 0] = np.sign(state[:, 0]) * np.maximum(np.abs(state[:, 0]) - rate * sparsity, 0) * telling[known]
    weights[known], factors[known] = state[:, 0], state[:, 1:]
    return FactorizationMachine(bias, weights, factors)


def learned_from(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; every fifth is held out to test the scores."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCS) -> FactorizationMachine:
    """Fit the model on about ``most`` of the labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null
    rows are ignored).  Without labelled documents every text scores 0.1.
    """
    limit_batches(docs.sparkSession)
    usable = (labels.where(F.col("toxic").isNotNull() & learned_from(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = most / max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(1.0, share) * 1_000_000))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "toxic": rows["toxic"].astype(float),
                                "terms": [terms_of(t) for t in rows["text"]]})

    # The chosen ids are at most ``most`` up to the hash's noise, so they fit a broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(hashed, "doc_id long, toxic double, terms array<int>").toArrow()
            .sort_by("doc_id"))  # the same model whatever the partitions
    ends = np.cumsum(pc.list_value_length(rows["terms"]).to_numpy())
    texts = np.split(pc.list_flatten(rows["terms"]).to_numpy(), ends[:-1]) if len(ends) else []
    return fit(texts, rows["toxic"].to_numpy())


def toxicity_score(model: FactorizationMachine, text: str = "text") -> Column:
    """A column with the model's score, from 0 to 1, of each whole text; null scores like an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores([terms_of(t) for t in texts]))

    return score(F.col(text))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores ``THRESHOLD`` or more under a model trained
    on ``docs`` and ``labels``.  Repeated rows share their fate; other columns are untouched."""
    return docs.where(toxicity_score(train(docs, labels)) < THRESHOLD)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from the labelled part of them."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    model = train(docs, spark.read.parquet(table_path(root, "labels")))
    return (docs.select("doc_id", (~learned_from(F.col("doc_id"))).alias("held_out"),
                        toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
