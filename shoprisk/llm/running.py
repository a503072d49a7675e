"""Running combinations over the items of an array column, in Spark expressions.

Adding to an array copies it, so one pass that collects its results takes time in the square
of their number.  Here the array is cut into blocks: only a block's own results are copied.
The steps are columns of their own, as Spark's analysis of deeply nested lambdas is slow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 128


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` has it in a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_running(df: DataFrame, arrays: dict[str, str], first: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Add an array column for each of ``arrays`` (new name: column of integer arrays).

    It has, for each item, ``first`` combined with all items before it.  ``combine`` has to be
    associative, with ``first`` as its neutral value: a sum from 0, or a maximum from a value
    below all others.  An empty array gives an empty one.
    """
    def scan(items: Column, start: Column) -> Column:
        """``start``, then its combinations with the first item, the first two and so on."""
        return F.aggregate(items, F.array(start), lambda done, item: F.array_append(done, combine(F.element_at(done, -1), item)))

    def cut(values: str) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(values), F.lit(BLOCK)), lambda at: at < F.size(values))
        return F.transform(starts, lambda at: F.slice(values, at + 1, F.lit(BLOCK)))

    def join(name: str) -> Column:
        blocks = F.arrays_zip(F.col(f"{name} blocks").alias("own"), F.col(f"{name} starts").alias("start"))
        return F.flatten(F.transform(F.filter(blocks, lambda b: b["own"].isNotNull()),
                                     lambda b: F.slice(scan(b["own"], b["start"]), F.lit(1), F.size(b["own"]))))

    df = df.withColumns({f"{name} blocks": cut(values) for name, values in arrays.items()})
    df = df.withColumns({f"{name} starts": scan(F.transform(f"{name} blocks", lambda own: F.aggregate(
        own, F.lit(first), lambda a, b: combine(a, b))), F.lit(first)) for name in arrays})
    return (df.withColumns({name: join(name) for name in arrays})
            .drop(*[f"{name} {step}" for name in arrays for step in ("blocks", "starts")]))
