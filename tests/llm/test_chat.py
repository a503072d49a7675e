"""Round trips of made-up conversations that hold marks, odd roles and gaps."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from shoprisk.llm.chat import conversation_digests, escape, format_conversations, read_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, turns int"
NASTY = ["<|end|>\n", "<\\|end|>", "<\\\\|and|><|", "<", "|>", "$1 \\1", "a<|user|>b", "</s>[INST] ok [/INST]", "é\n\n ", "", None]


def test_escaping_is_undone_and_leaves_no_mark(spark):
    rows = spark.createDataFrame([(t,) for t in NASTY], "t string").select("t", escape(F.col("t")).alias("e"),
                                                                         unescape(escape(F.col("t"))).alias("u"))
    for t, e, u in rows.collect():
        assert t == u and "<|" not in (e or "")


def test_conversations_come_back(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", t, 0) for i, t in enumerate(NASTY * 2)]
    rows += [(2, None, "assistant", "last", 0), (2, 5, None, "nobody", 0), (2, 1, "assistant", "x", 0), (2, 1, "assistant", "x", 0),
             (3, 0, "<|odd|>\nrole", "long " * 50_000, 0), (None, 0, "user", "nowhere", 0)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.conv_id: r for r in read_conversations(format_conversations(turns)).collect()}
    digests = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert sorted(got) == sorted(digests) == [1, 2, 3]
    for conv, r in got.items():
        own = sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is None, x[1] or 0))
        want = [(x[2] or "", x[3] or "") for x in own]
        assert [tuple(t) for t in r.turns] == want
        said = "".join(t for role, t in want if role == "assistant")
        assert r.learned_text == said
        d = digests[conv]
        assert d.n_turns == len(want) and d.loss_chars == len(said) and d.formatted_chars == len(r.formatted)
        assert d.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in want).encode()).hexdigest()
        assert d.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.formatted.count("<|end|>\n") == len(list(groupby(want, key=lambda t: t[0])))


def test_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
