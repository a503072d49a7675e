"""Fingerprints and groups against a plain all-pairs version on small made-up texts."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from shoprisk.llm.simhash import close_fingerprints, drop_near_duplicates, fingerprint, near_duplicate_groups

SCHEMA = "doc_id long, text string, source string, fp string, n int"


def plain_fingerprint(text, words):
    tokens = [t for t in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ")
              .replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, linked):
    """Smallest key reachable for each key of ``values``."""
    root = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if root[b] < root[a] and linked(values[a], values[b]):
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "one TWO", "A b c d e f g a b c", "É é x  y z w",
                                  "word " * 200_000, "x" * 300_000])
def test_fingerprint_equals_the_plain_version(text):
    assert fingerprint(text, 3) == plain_fingerprint(text, 3)


def test_hash_is_the_one_spark_computes(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("an example of"))).first()
    assert row[0] % 2**64 == fingerprint("An example OF", 3)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(50)]
    base = [[rng.choice(words) for _ in range(120)] for _ in range(12)]
    rows = []
    for i in range(150):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((1000 - i, " ".join(text), "s", "extra", i))
    rows += [(5, None, None, None, None), (3, "", "s", "x", 1), (3, "", "s", "x", 1), (9, "short", "s", "x", 1)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words=3, max_bits=2).collect()
    prints = {r[0]: plain_fingerprint(r[1], 3) for r in rows}
    want = components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == \
        sorted((r[0], prints[r[0]], want[r[0]]) for r in rows)


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_crowded_blocks_lose_and_add_no_link(spark, bits):
    rng = random.Random(bits)
    family = {(7 << 40) ^ (rng.getrandbits(12) & rng.getrandbits(12)) for _ in range(300)}
    family |= {rng.getrandbits(63) for _ in range(50)}
    values = {v: v for v in family}
    links = close_fingerprints(spark.createDataFrame([(v,) for v in family], "fp long"), bits).collect()
    assert all((r.a ^ r.b).bit_count() <= bits for r in links)
    found = {frozenset((r.a, r.b)) for r in links}
    assert components(values, lambda a, b: frozenset((a, b)) in found) == \
        components(values, lambda a, b: (a ^ b).bit_count() <= bits)


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "a b c d e f", "s", "x", 1), (2, "A b C d e f", "s", "y", 2), (7, "quite another text here", "t", "z", 3),
            (None, "a b c d e f", "s", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.n for r in kept.collect()) == [1, 2, 3]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
