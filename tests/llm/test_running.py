"""Running totals and maxima of arrays against plain loops."""

from itertools import accumulate

from pyspark.sql import functions as F

from shoprisk.llm.running import BLOCK, with_running


def test_running_values_equal_a_plain_loop(spark):
    sizes = [0, 1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 5 * BLOCK + 7]
    rows = [(n, [(i * 37) % 101 for i in range(n)]) for n in sizes]
    df = spark.createDataFrame(rows, "n int, x array<int>")
    sums = with_running(df, {"sums": "x"}, 0, lambda a, b: a + b)
    got = with_running(sums, {"most": "x"}, -1, lambda a, b: F.greatest(a, b)).select("n", "sums", "most").collect()
    for (n, values), (m, sums, most) in zip(rows, got):
        assert n == m
        assert sums == list(accumulate(values, initial=0))[:n]
        assert most == list(accumulate(values, max, initial=-1))[:n]
