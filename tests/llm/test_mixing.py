"""Targets against the step-by-step rule, and the mix's promises on small made-up tables."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoprisk.llm import mixing
from shoprisk.llm.mixing import _permuted, document_mix, document_sizes, mix_documents, mix_plan, mixture_targets


def reshared(sizes, weights=(3, 1, 2)):
    """Targets by sharing, cutting off and sharing again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total >= 2 * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in open_}
        for s in above:
            target[s] = 2 * sizes[s]
        left -= sum(2 * sizes[s] for s in above)
        open_ -= above
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_the_rule_step_by_step(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 50, 5000, 90_000]) for s in ["a", "b", "Z", "é", "", None, "zz"][:3 + seed]}
    got = mixture_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    want = reshared(sizes)
    assert {r.source: r.target for r in got} == pytest.approx(want)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 257, 1000])
def test_permutations_hit_every_place_once(spark, size):
    places = [r[0] for r in spark.range(size).orderBy("id").select(
        _permuted(F.col("id"), F.lit(size), F.lit(5), F.lit(0))).collect()]
    assert sorted(places) == list(range(size))
    assert size < 100 or places != sorted(places)


def test_each_source_gets_its_target_and_no_word_comes_too_often(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 16)
    monkeypatch.setattr(mixing, "_GROUP_DOCS", 20)
    monkeypatch.setattr(mixing, "_SLOT_CHUNK", 8)
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([0, 1, 5, 40, 300])) for i in range(200)]
    taken, documents = mix_plan(spark.createDataFrame(rows, "doc_id long, source string, size long"), shards=4)
    source, size = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    words, passes, shards = Counter(), Counter(), Counter()
    for r in taken.collect():
        words[source[r.doc_id]] += r.words
        shards[r.shard] += r.words
        for k in range(r.first, r.first + r.words):
            passes[r.doc_id, r["pass"], k] += 1
        assert r.first + r.words <= size[r.doc_id]
    assert set(passes.values()) == {1} and max(p for _, p, _ in passes) <= 1
    assert len(shards) == 4
    for r in documents.collect():
        assert abs(words[source[r.doc_id]] - r.target) <= 0.5


def test_texts_of_the_mix_are_the_words_taken(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 4)
    texts = ["one two\n three  four five six seven.", "a b", None, "", " \n ", "x " * 50, "lone", "p q r s t u v w"] * 3
    rows = [(i, t, "e", "ab"[i % 2], -1, i) for i, t in enumerate(texts)] + [(None, "no id", "e", "a", 1, 1), (1, "a b", "e", "b", 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, total string, source string, n_chars long, words int")
    got = mix_documents(docs)
    assert got.columns == docs.columns
    counts = defaultdict(int)
    for r in got.collect():
        own = re.findall(mixing.WORD, texts[r.doc_id])
        found = re.findall(mixing.WORD, r.text)
        rest = iter(own)
        assert found and all(w in rest for w in found)  # in the document's order
        assert found != own or r.text == texts[r.doc_id]
        assert r.n_chars == len(r.text)
        counts[r.doc_id] += len(found)
    taken, _ = mix_plan(document_sizes(docs))
    want = {r.doc_id: r.n for r in taken.groupBy("doc_id").agg(F.sum("words").alias("n")).collect()}
    want[1] = want.get(1, 0) * 2  # stored twice
    assert {k: v for k, v in counts.items()} == {k: v for k, v in want.items() if v}
    assert mix_documents(docs.limit(0)).count() == 0


def test_reruns_agree(spark, data_dir):
    runs = [sorted(document_mix(spark, f"{data_dir}/sf0.01").collect()) for _ in range(2)]
    assert runs[0] == runs[1]
    assert all(r.taken <= 2 * r.size for r in runs[0])
