"""Source divergence against a plain version that walks over all terms and pairs."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from shoprisk.llm.divergence import document_source_divergence, source_divergence

SCHEMA = "term string, lang string, source string, text string, value int"


def plain(rows, min_docs=3, top=200):
    rows = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
                                        re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
            for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in rows}:
        docs = Counter(t for r in rows if r[0] == lang for t in set(r[2]))
        kept = [t for t, n in docs.items() if n >= min_docs]
        uses = {s: Counter(t for r in rows if r[:2] == (lang, s) for t in r[2]) for s in {r[1] for r in rows if r[0] == lang}}
        uses[None] = sum(uses.values(), Counter())
        total = {s: sum(c[t] for t in kept) for s, c in uses.items()}
        share = {s: {t: 1 + 10**9 * (c[t] + 1) // (total[s] + len(kept)) for t in kept} for s, c in uses.items()}
        for s in uses.keys() - {None}:
            def value(q, t):
                return (share[s][t] - share[q][t]) ** 2 // share[q][t]
            pair = [(-sum(value(q, t) for t in kept), q) for q in uses.keys() - {None, s}]
            term = [(-value(None, t), t) for t in kept if uses[s][t] and share[s][t] > share[None][t]]
            for part, items in (("pair", pair), ("term", term)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))
                out += [(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(ranked) if part == "pair" or i < top]
    return sorted(out)


def made_up(seed, docs):
    rng = random.Random(seed)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["É", "é", "ÉTÉ", "The", "THE", "x1y", "日本"]
    rows = [(rng.choice(["en", "fr"]), rng.choice("aaabcd"),
             " ".join(words[min(int(rng.expovariate(0.02)), len(words) - 1)] for _ in range(rng.randrange(80))))
            for _ in range(docs)]
    return rows + [(None, "a", "one one"), (None, None, "one two"), ("", "b", "one"), ("de", "only", None), ("de", "e", ""),
                   ("en", None, None), ("it", "a", "x " * 100_000), *[("it", "b", "x y")] * 3]


@pytest.mark.parametrize("top", [200, 5])
def test_equals_the_plain_version(spark, top):
    rows = made_up(top, 400)
    docs = spark.createDataFrame([("t", *r, 1) for r in rows], SCHEMA)
    got = source_divergence(docs, top_terms=top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(rows, top=top)


def test_small_blocks_and_parts_change_nothing(spark, monkeypatch):
    from shoprisk.llm import divergence
    rows = made_up(3, 300)
    docs = spark.createDataFrame([("t", *r, 1) for r in rows], SCHEMA)
    for name, value in (("BLOCK_TERMS", 50), ("_HELD_TERMS", 20), ("_COMPARED", 100)):
        monkeypatch.setattr(divergence, name, value)
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain(rows)


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_documents_equal_the_plain_version(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{root}/documents.parquet").select("lang", "source", "text").collect()
    got = sorted(map(tuple, document_source_divergence(spark, root).collect()))
    assert got == plain([tuple(r) for r in rows])
    for _, ranks in groupby(got, key=lambda r: r[:3]):
        assert sorted(r[5] for r in ranks) == list(range(1, len({r[5] for r in got if r[:3] == _}) + 1))
