"""Vector codes against Lloyd's method in plain Python integers."""

import hashlib
import math
import random

import pytest

from shoprisk.llm.vector_codes import compress, embedding_codes

SCHEMA = "code string, vec_id long, embedding array<float>, label int"


def plain(rows, parts, entries, rounds):
    """(vec_id, label) -> codes and error, and the codebooks, for rows (vec_id, embedding, label)."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def find(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            home = [find(c[p], book)[1] for c in cut]
            for e in range(len(book)):
                own = [c[p] for c, h in zip(cut, home) if h == e]
                if own:
                    book[e] = [sum(x) // len(own) for x in zip(*own)]
    found = [[find(c[p], books[p]) for p in range(parts)] for c in cut]
    return [(i, bytes(e for _, e in f), sum(d for d, _ in f), label) for (i, _, label), f in zip(kept, found)], books


def made_up(n, size, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(5)]
    rows = [(i * 3 % (3 * n + 1), [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.choice([0, 1, None]))
            for i in range(n)]
    rows += [(10_000 + i, rows[0][1], 0) for i in range(n // 2)]
    return rows + [(1, None, 0), (4, [None] * size, 1), (5, [math.nan] * size, 1), (7, [math.inf] * size, None)]


@pytest.mark.parametrize("entries, rounds, n", [(16, 2, 300), (16, 4, 300), (64, 2, 20), (1, 1, 30)])
def test_equals_the_plain_version(spark, entries, rounds, n):
    vectors = spark.createDataFrame([("x", *r) for r in made_up(n, 12, n)], SCHEMA)
    codes, books = compress(vectors, parts=4, entries=entries, rounds=rounds)
    # The stored single-precision components are what both versions start from.
    want, want_books = plain([(r.vec_id, r.embedding, r.label) for r in vectors.collect()], 4, entries, rounds)
    assert books.tolist() == want_books
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == sorted(w[:3] for w in want)


def test_stored_vectors_equal_the_plain_version(spark, data_dir):
    root = f"{data_dir}/odd"
    stored = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    want, books = plain([(r.vec_id, r.embedding, r.label) for r in stored], 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    by_label = {}
    for _, _, error, label in want:
        by_label[label] = by_label.get(label, 0) + error
    got = sorted(map(tuple, embedding_codes(spark, root).collect()))
    assert got == sorted((i, code.hex(), error, by_label[label], digest) for i, code, error, label in want)


def test_odd_tables(spark):
    assert compress(spark.createDataFrame([], SCHEMA))[0].count() == 0
    assert compress(spark.createDataFrame([("x", 1, None, 1)], SCHEMA))[0].count() == 0
    rows = [("x", 2, [], 1), ("x", 3, [1.0, 2.0, 3.0], None), ("x", None, [1e30], 1), ("x", 2, [], 1)]
    codes = compress(spark.createDataFrame(rows, SCHEMA), parts=2)[0]
    assert codes.columns == ["vec_id", "label", "code", "error"]
    assert codes.count() == 4 and all(r.error == 0 for r in codes.collect())
