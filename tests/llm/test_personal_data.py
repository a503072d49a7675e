"""Strict spans against plain patterns, and what the votes add.  All personal data is made up."""

import hashlib
import re

from shoprisk.llm.personal_data import KINDS, document_personal_data, find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in twice) % 10 == 0


def plain_spans(text):
    found = []
    for rank, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


TEXTS = [None, "", "a@b.c@d.e.f x@y", "a@b.com_x@y.z é😀 q@w.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255", "+1 (017) 555-7713, +49 1",
         "4111 1111-1111 1111 4111111111111112 4111111111111111", "+1+22222222222+3333333333.", "@ . + 1", "1" * 50_000,
         "a." * 30_000 + "b@" + "c." * 30_000 + "d", "+1" + "(" * 20_000, "x@-.-", "12 34 56 78 90 12 3", "a%b+c@d-e.f-g"]


def test_strict_spans_equal_the_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate([*TEXTS, *TEXTS[:4]])], "doc_id long, text string, kind string")
    for r in find_personal_data(docs).collect():
        text = [*TEXTS, *TEXTS[:4]][r.doc_id] or ""
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.strict] == plain_spans(text), text[:80]
        assert all(text[s.start:s.end] == s.value for s in r.spans)
        assert {tuple(s) for s in r.strict} <= {tuple(s) for s in r.spans}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_votes_add_a_phone_number_but_no_order_number(spark):
    rows = [(i, f"Please call +1 (0{i % 90 + 10}) 555-{1000 + i} now, or write to me{i}@mail.example.com.") for i in range(60)]
    rows += [(100 + i, f"Please call (0{i + 10}) 555-{2000 + i} now.") for i in range(20)]
    rows += [(200 + i, f"Order no. {i + 10}-{i + 100}-{3000 + i} costs too much.") for i in range(60)]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(len(got[i].spans) == 2 for i in range(60))
    assert not any(got[200 + i].spans for i in range(60))


def test_stored_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = document_personal_data(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(r.spans.split(",")) | {""}
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in KINDS]
