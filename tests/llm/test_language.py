"""Language identification: its training against a plain version, and its accuracy on held-out documents."""

import math
import random

import numpy as np
import pytest

from shoprisk.llm.language import (TERMS, best_temperature, document_languages, fit, follow_the_leader, softmax, terms_of,
                                   train, with_language)

SCHEMA = "score string, doc_id long, text string, lang string"


def plain_leader(texts, labels, languages, passes, rate, l1, l2):
    """The same update, one weight at a time."""
    lead, square = {}, {}

    def weight(key):
        z, floor, pull = lead.get(key, 0.0), 0 if key[0] is None else l1, 0 if key[0] is None else l2
        return 0.0 if abs(z) <= floor else -(z - math.copysign(floor, z)) / ((1 + math.sqrt(square.get(key, 0.0))) / rate + pull)

    for _ in range(passes):
        for (terms, values), label in zip(texts, labels):
            pairs = [*zip(terms.tolist(), values.tolist()), (None, 1.0)]
            now = {(t, k): weight((t, k)) for t, _ in pairs for k in range(languages)}
            margins = [sum(now[t, k] * x for t, x in pairs) for k in range(languages)]
            chances = softmax(np.array(margins))
            for (t, x) in pairs:
                for k in range(languages):
                    g, old = (chances[k] - (k == label)) * x, square.get((t, k), 0.0)
                    lead[t, k] = lead.get((t, k), 0.0) + g - (math.sqrt(old + g * g) - math.sqrt(old)) / rate * now[t, k]
                    square[t, k] = old + g * g
    return weight


def test_training_equals_the_plain_version():
    rng = np.random.default_rng(5)
    texts = [(np.sort(rng.choice(40, n, replace=False)), rng.random(n)) for n in rng.integers(1, 12, 60)]
    labels = rng.integers(0, 3, 60)
    weights, biases = follow_the_leader(texts, labels, 3, passes=2, rate=0.7, l1=0.2, l2=0.1)
    plain = plain_leader(texts, labels, 3, 2, 0.7, 0.2, 0.1)
    assert np.allclose(weights[:40], [[plain((t, k)) for k in range(3)] for t in range(40)])
    assert np.allclose(biases, [plain((None, k)) for k in range(3)])
    assert 0 < (weights[:40] == 0).sum() < 120 and not weights[40:].any()


def test_temperature_makes_scores_as_sure_as_they_are_right():
    rng = np.random.default_rng(2)
    margins = rng.normal(size=(20_000, 3))
    labels = np.array([rng.choice(3, p=p) for p in softmax(margins)])
    assert best_temperature(4 * margins, labels) == pytest.approx(4, rel=0.1)
    assert best_temperature(np.eye(3)[[0, 1, 2]], np.arange(3)) > 0.02


def test_terms_ignore_case_digits_and_punctuation():
    first, second = terms_of("Été, 12 Ä"), terms_of("été:...7 ä")
    assert set(first[0]) == set(second[0])
    assert len(terms_of(None)[0]) == len(terms_of("")[0]) == 1 and terms_of("x" * 500_000)[0].max() < TERMS


def test_held_out_documents_are_recognised(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = document_languages(spark, root)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"] and found.count() == docs.count()
    rows = found.where("held_out").join(docs.where("lang is not null").select("doc_id", "lang"), "doc_id").toPandas()
    right = rows.lang == rows.lang_pred
    assert right.mean() > 0.99
    assert abs(right.mean() - rows.score.mean()) < 0.01


def test_odd_rows(spark):
    rng = random.Random(4)
    words = {"aa": ["bada", "duba", "bodu"], "zz": ["kiste", "tiske", "sekti"]}  # two made-up languages
    rows = [("s", i, " ".join(rng.choices(words[lang], k=9)), lang) for i in range(200) for lang in words]
    odd = [("s", 1000, None, "aa"), (None, None, "bada duba", None), ("s", 1001, "", None), ("s", 1002, "12 -- 5", "zz"),
           ("s", 1003, "KISTE " * 100_000, None), *rows[:2]]
    docs = spark.createDataFrame(rows + odd, SCHEMA).drop("score")
    found = with_language(docs, train(docs))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert found.where("doc_id < 1000 and lang = lang_pred and score > 0.5").count() == 402
    assert {r.doc_id: r.lang_pred for r in found.where("doc_id >= 1000 or doc_id is null").collect()} == \
        {1000: "und", None: "aa", 1001: "und", 1002: "und", 1003: "zz"}


def test_without_anything_to_learn_from_nothing_is_determined(spark):
    docs = spark.createDataFrame([("s", 1, "some text", None)], SCHEMA)
    assert train(docs) is None and train(docs.limit(0)) is None
    assert [(r.lang_pred, r.score) for r in with_language(docs, None).collect()] == [("und", 0.0)]


@pytest.mark.parametrize("labels", [["xx"], ["xx"] * 12])
def test_one_language_is_always_predicted(labels):
    model = fit([terms_of("some text")] * len(labels), labels, np.ones(TERMS))
    assert model.predict(["other", None])[0] == ["xx", "xx"]
