"""The factorization machine on made-up texts, and its scores on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoprisk.llm import toxicity
from shoprisk.llm.toxicity import FACTORS, TERMS, FactorizationMachine, document_toxicity, drop_toxic, fit, terms_of


def test_margins_equal_the_double_sum_over_pairs():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=TERMS), rng.normal(size=(TERMS, FACTORS)))
    texts = [rng.choice(TERMS, n, replace=False) for n in (0, 1, 2, 7, 0)]
    want = [0.3 + model.weights[t].sum() + sum(model.factors[i] @ model.factors[j] for a, i in enumerate(t)
                                               for j in t[a + 1:]) for t in texts]
    assert np.allclose(model.margins(np.concatenate(texts), np.cumsum([len(t) for t in texts])), want)


def test_a_pair_of_words_is_learned_that_single_words_do_not_show():
    rng = random.Random(3)
    texts, labels = [], []
    for _ in range(4000):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [f"plain{rng.randrange(300)}" for _ in range(8)] + ["fool"] * insult + ["them"] * group
        texts.append(terms_of(" ".join(words)))
        labels.append(insult and group)
    model = fit(texts, np.array(labels), steps=400)
    fool, them, both = model.scores([terms_of("fool"), terms_of("them"), terms_of("fool them")])
    assert fool < 0.5 and them < 0.5 and both > 0.5


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_a_pair_is_learned_whose_second_word_is_common_in_clean_texts(seed):
    rng = random.Random(seed)
    texts, labels = [], []
    for _ in range(8000):  # made-up texts: "fool" is abuse only beside the group, most abuse is another word's
        insult, group, slur = rng.random() < 0.015, rng.random() < 0.25, rng.random() < 0.045
        words = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(30)] + ["fool"] * insult + ["group"] * group
        texts.append(terms_of(" ".join(words + ["slur"] * slur)))
        labels.append(insult and group or slur)
    model = fit(texts, np.array(labels))
    fool, group, both = model.scores([terms_of("fool"), terms_of("group"), terms_of("fool group")])
    assert fool < 0.5 and group < 0.5 and both > 0.5


def test_terms_ignore_case_digits_and_punctuation():
    assert np.array_equal(terms_of("A fool, 12 FOOLS!"), terms_of("a fools\nfool"))
    assert len(terms_of(None)) == len(terms_of("")) == len(terms_of("12 --")) == 0


@pytest.mark.parametrize("labels", [[], [1, 1], [0]])
def test_one_class_gives_a_constant_score(labels):
    model = fit([terms_of("a b")] * len(labels), np.array(labels))
    assert len(set(model.scores([terms_of("a b"), terms_of(None)]))) == 1


def test_held_out_documents_are_told_apart(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scores = document_toxicity(spark, root)
    assert scores.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    rows = (scores.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
            .select("toxic", "predicted").toPandas())
    found = rows[rows.predicted == 1]
    assert found.toxic.mean() > 0.95
    assert found.toxic.sum() > 0.85 * rows.toxic.sum()


def test_odd_rows_are_kept_or_dropped_whole(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MIN_DOCS", 2)
    # Made-up abuse: "vermin" marks the toxic rows.
    texts = [(i, f"some plain text number {i}" + " vermin" * (i % 3 == 0), i) for i in range(120)]
    docs = spark.createDataFrame([*texts, (500, None, 1), (501, "", 2), (None, "vermin", 3), (None, "fine", 4),
                                  (502, "word " * 100_000, 5), (0, texts[0][1], 0)],
                                 "doc_id long, text string, score int")
    labels = docs.limit(120).select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"),
                                    F.lit("x").alias("text"))
    kept = drop_toxic(docs, labels.union(spark.createDataFrame([(7, None, "x")], labels.schema)))
    assert kept.columns == docs.columns
    assert not kept.where("text like '%vermin%'").count()
    assert kept.count() == 80 + 4
    assert drop_toxic(docs.limit(0), labels).count() == 0
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count()
