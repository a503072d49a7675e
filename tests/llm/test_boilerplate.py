"""Boilerplate lines against a plain count on made-up sites."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoprisk.llm import boilerplate
from shoprisk.llm.boilerplate import drop_boilerplate, page_host, page_lines, page_texts


def plain(pages, share=0.3, least=2):
    totals, counts = Counter(h for _, h, _ in pages), Counter((h, x) for _, h, lines in pages for x in set(lines or ()))
    known = {(h, x) for (h, x), n in counts.items() if h and n >= least and n > share * totals[h]}
    return sorted((i or -1, "\n".join(x for x in lines or () if (h, x) not in known), len(lines or ())) for i, h, lines in pages)


@pytest.mark.parametrize("broadcast", [boilerplate.BROADCAST_BYTES, 0])
def test_lines_go_by_their_share_of_the_host(spark, monkeypatch, broadcast):
    monkeypatch.setattr(boilerplate, "BROADCAST_BYTES", broadcast)
    rng = random.Random(4)
    lines = [f"line {i}" for i in range(12)]
    pages = [(i, rng.choice(["a", "a", "a", "b", "c", None]),
              [rng.choice(lines[:rng.randrange(1, 13)]) for _ in range(rng.randrange(8))]) for i in range(120)]
    pages += [(None, "a", ["line 0"]), (500, "a", None), (501, "new", ["only"]), (7, "a", ["line 1"]), (7, "a", ["line 1"]),
              (502, "b", ["x" * 200_000] * 3)]
    got = drop_boilerplate(spark.createDataFrame(pages, "page_id long, host string, lines array<string>")).collect()
    assert sorted((-1 if r.page_id is None else r.page_id or -1, r.text, r.n_lines) for r in got) == plain(pages)
    assert any(r.n_dropped for r in got)


def test_a_line_on_two_of_four_pages_goes(spark):
    pages = [(i, "a", ["menu"] * (i < 2) + [f"text {i}"]) for i in range(4)] + [(9, "b", ["menu"])]
    got = drop_boilerplate(spark.createDataFrame(pages, "page_id long, host string, lines array<string>")).collect()
    assert {r.page_id: r.text for r in got} == {0: "text 0", 1: "text 1", 2: "text 2", 3: "text 3", 9: "menu"}


def test_markup_becomes_lines(spark):
    html = ("<!-- no --><title>T &amp; t</title><script>var x='<p>';</script><ul><li><a href='/'>Home</a></li></ul>"
            "<P class=x>One <b>two</b>\nthree<br/>1 < 2 <style>p{}")
    row = spark.createDataFrame([(html, "HTTPS://me@WWW.Example.com:80/a"), (None, "no address"), ("", None)], "h string, u string")
    got = row.select(page_lines(F.col("h")), page_host(F.col("u"))).collect()
    assert got[0] == (["T &amp; t", "Home", "One two", "three", "1 < 2"], "www.example.com")
    assert got[1] == (None, None) and got[2] == ([], None)


def test_every_stored_page_has_a_text(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        pages = spark.read.parquet(f"{data_dir}/{folder}/pages.parquet")
        texts = page_texts(spark, f"{data_dir}/{folder}")
        assert texts.count() == pages.count() and texts.where("n_dropped > 0").count()
    assert drop_boilerplate(spark.createDataFrame([], "page_id long, host string, lines array<string>")).count() == 0
