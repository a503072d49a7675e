"""The language of a text, from the runs of characters in it.

A text is the set of its two- and three-character runs, hashed to a fixed number of terms and
weighted by how often each occurs in the text and how few documents hold it (TF-IDF).  A sparse
multinomial logistic regression over them is trained one text at a time by
follow-the-regularised-leader with elastic-net penalties, which keeps most weights at exactly
zero.  The scores' temperature is then fitted on texts that training did not see, so that a
score of 0.9 is right in about nine of ten cases.

Document frequencies come from all documents that may be learned from.  The model is fitted on
the driver on a bounded sample of them (``MAX_TRAINING_DOCS``), of which only terms are sent there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.readers import table_path
from .batches import limit_batches

TERM_BITS = 16
TERMS = 1 << TERM_BITS
MAX_TRAINING_DOCS = 4_000  # shared out equally among the languages
MAX_LANGUAGES = 200  # the languages with most documents are learned
UNDETERMINED = "und"

_ASCII = np.array([ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)], np.uint32)
_MIX = np.uint32(0x9E3779B1)  # an odd number near 2^32 over the golden ratio spreads products well


def terms_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed character runs of a text, ascending, and the weight of how often each occurs.

    Case is ignored; digits, punctuation and white space in ASCII all count as a space.
    """
    chars = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(chars < 128, _ASCII[chars & 127], chars)
    pairs = (chars[:-1] * _MIX + chars[1:]) * _MIX
    runs = np.concatenate((pairs, (pairs[:-1] + chars[2:]) * _MIX)) >> np.uint32(32 - TERM_BITS)
    counts = np.bincount(runs, minlength=TERMS)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), 1 + np.log(counts[found])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, a weight a term and language, a bias a language, the terms' rarity and the temperature."""

    languages: list[str]
    weights: np.ndarray
    biases: np.ndarray
    rarity: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their TF-IDF values, scaled to length one."""
        terms, often = terms_of(text)
        return terms, unit(often * self.rarity[terms])

    def predict(self, texts: Iterator[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        margins = np.array([x @ self.weights[t] for t, x in map(self.features, texts)]).reshape(-1, len(self.languages))
        chances = softmax((margins + self.biases) / self.temperature)
        return [self.languages[i] for i in chances.argmax(axis=1)], chances.max(axis=1)


def unit(values: np.ndarray) -> np.ndarray:
    return values / max(1e-12, np.sqrt(values @ values))


def softmax(margins: np.ndarray) -> np.ndarray:
    grown = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def follow_the_leader(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: int, passes: int = 3,
                      rate: float = 2.0, l1: float = 0.01, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases after ``passes`` over texts given as terms and values.

    For each weight a running sum of gradients and one of their squares is kept.  The weight
    follows from them: zero while the first is within ``l1``, else drawn back by ``l2``.  A last
    row of both stands for the bias, which has no penalty.
    """
    leads, squares = np.zeros((2, TERMS + 1, languages))
    floors, pulls = np.full((TERMS + 1, 1), l1), np.full((TERMS + 1, 1), l2)
    floors[-1] = pulls[-1] = 0

    def weights(rows) -> np.ndarray:
        excess = np.sign(leads[rows]) * np.maximum(np.abs(leads[rows]) - floors[rows], 0)
        return -excess / ((1 + np.sqrt(squares[rows])) / rate + pulls[rows])

    rows = [(np.append(terms, TERMS), np.append(values, 1.0)) for terms, values in texts]
    for _ in range(passes):
        for (terms, values), label in zip(rows, labels):
            now = weights(terms)
            error = softmax(values @ now)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = squares[terms] + gradient ** 2
            leads[terms] += gradient - (np.sqrt(grown) - np.sqrt(squares[terms])) / rate * now
            squares[terms] = grown
    final = weights(slice(None))
    return final[:-1], final[-1]


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], rarity: np.ndarray) -> LanguageModel:
    """A model of the languages in ``labels``, from texts given as ``terms_of`` gives them.

    Every fifth text only serves to fit the temperature.
    """
    languages = sorted(set(labels))
    known = np.array([languages.index(label) for label in labels])
    texts = [(terms, unit(often * rarity[terms])) for terms, often in texts]
    apart = np.arange(len(texts)) % 5 == 4
    weights, biases = follow_the_leader([t for t, a in zip(texts, apart) if not a], known[~apart], len(languages))
    if not apart.any():
        return LanguageModel(languages, weights, biases, rarity)
    margins = np.array([x @ weights[t] for (t, x), a in zip(texts, apart) if a]) + biases
    return LanguageModel(languages, weights.astype(np.float32), biases, rarity, best_temperature(margins, known[apart]))


def best_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes ``labels`` likeliest.

    One more text that is wrong is assumed, so that a model without a mistake on these texts isn't
    taken to be certain.
    """
    slip = 1 / (len(labels) + 2) / max(1, margins.shape[1] - 1)
    wanted = np.full(margins.shape, slip)
    wanted[np.arange(len(labels)), labels] = 1 - slip * (margins.shape[1] - 1)
    tried = np.geomspace(0.02, 50, 400)
    return float(min(tried, key=lambda t: -(wanted * np.log(softmax(margins / t) + 1e-300)).sum()))


def learned_from(doc_id: Column) -> Column:
    """Whether a document may be learned from; every fifth is held out to test the predictions."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def _documents_with(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts of a run of documents hold each term; one last row counts the texts."""
    docs = np.zeros(TERMS + 1, np.int64)
    for rows in batches:
        for text in rows["text"]:
            docs[terms_of(text)[0]] += 1
        docs[-1] += len(rows)
    found = np.flatnonzero(docs)
    yield pd.DataFrame({"term": found, "docs": docs[found]})


def train(docs: DataFrame, most: int = MAX_TRAINING_DOCS) -> LanguageModel | None:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``lang``) that have text and language and are
    not held out; None if there is no such row.  Repeated rows count each."""
    limit_batches(docs.sparkSession)
    usable = docs.select("doc_id", "text", "lang").where(
        learned_from(F.col("doc_id")) & F.col("lang").isNotNull() & has_letters("text"))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES)
    sizes = {r.lang: r.n for r in sizes.collect()}
    if not sizes:
        return None
    seen = np.zeros(TERMS + 1)
    rows = (usable.select("text").mapInPandas(_documents_with, "term int, docs long")
            .groupBy("term").agg(F.sum("docs").alias("docs")).toArrow())
    seen[rows["term"].to_numpy()] = rows["docs"].to_numpy()
    rarity = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            terms, often = zip(*map(terms_of, rows["text"])) if len(rows) else ((), ())
            yield pd.DataFrame({"place": rows["place"], "lang": rows["lang"], "terms": terms, "often": often})

    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, most / len(sizes) / n)])
    chosen = usable.withColumn("place", place).where(F.col("place") < F.try_element_at(share, F.col("lang")))
    rows = (chosen.mapInPandas(hashed, "place double, lang string, terms array<int>, often array<double>").toArrow()
            .sort_by([("place", "ascending"), ("lang", "ascending")]))  # the same model whatever the partitions
    ends = np.cumsum(pc.list_value_length(rows["terms"]).to_numpy())[:-1]
    terms, often = (np.split(pc.list_flatten(rows[c]).to_numpy(), ends) for c in ("terms", "often"))
    return fit(list(zip(terms, often)), rows["lang"].to_pylist(), rarity) if len(rows) else None


def has_letters(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability that it is right, for each whole text.

    Texts that are null or have no letter are ``UNDETERMINED`` with score 0; so are all without a model.
    """
    limit_batches(docs.sparkSession)
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.pandas_udf("struct<lang:string,score:double>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = model.predict(texts)
            yield pd.DataFrame({"lang": langs, "score": scores})

    return (docs.withColumns({"_found": found(F.col(text)), "_known": has_letters(text)})
            .withColumns({"lang_pred": F.when(F.col("_known"), F.col("_found.lang")).otherwise(UNDETERMINED),
                          "score": F.when(F.col("_known"), F.col("_found.score")).otherwise(0.0)})
            .drop("_found", "_known"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those of the documents that name theirs."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    return with_language(docs.drop("lang"), train(docs)).select(
        "doc_id", (~learned_from(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
