"""Deduplication that stays correct and balanced when one key is very hot.

The helpers are plain aggregations, so Spark combines rows map-side before the
shuffle: however many copies a key has, each task sends at most one row per key
(only ``count_rarely_repeated_keys`` sends every key as it is).
A window (``row_number() over (partition by key ...)``) would instead send every copy
of a hot key to one task and sort them there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import default_parallelism, shared_dir
from ..sources.readers import POSITION

# Largest number of repeated keys that is broadcast.
BROADCAST_KEYS_MAX = 1_000_000
# Rows whose keys one task counts: few enough for a task's memory.  With more than the largest
# number of tasks, a shuffle would be cut into too many pieces; each then counts more keys and may spill.
COUNTED_PER_TASK = 500_000
COUNTING_TASKS_MAX = 10_000


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (POSITION,),
                  keep_order_cols: bool = False) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` value (file position by
    default, i.e. the first row in file order).  Rows with a null key form their own
    group, as in SQL ``GROUP BY``."""
    keys = list(keys)
    order = [c for c in order_by]
    carried = [c for c in df.columns if c not in keys and (keep_order_cols or c not in order)]
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*[F.col(c) for c in carried]), ordering).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in carried]).select(
        *[c for c in df.columns if c in keys or c in carried])


def count_rarely_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key (``_n``), for a large table in which most keys have one row.

    Combining rows before the shuffle gains nothing here, and keys shrink so well in it that adaptive
    execution would join them to partitions too large to count in memory.  So the keys alone are
    dealt to as many tasks as their number needs.  The copies of a key meet in one task, which only
    counts them.
    """
    needed = min(ceil(df.count() / COUNTED_PER_TASK), COUNTING_TASKS_MAX)
    tasks = max(default_parallelism(df.sparkSession), needed)
    return df.select(*keys).repartition(tasks, *keys).groupBy(*keys).agg(F.count("*").alias("_n"))


def first_per_rarely_repeated_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (POSITION,)) -> DataFrame:
    """What ``first_per_key`` gives, for a large table in which most keys have one row.

    ``first_per_key`` sorts every whole row before the shuffle, which spills once a task reads
    more rows than its memory holds.  Here a count per key finds the keys that repeat, and only
    their rows are sorted and shuffled; all others stay where they were read.  The repeated keys
    are checkpointed, as two joins read them.
    """
    keys = list(keys)
    shared_dir(df.sparkSession)
    repeated = (count_rarely_repeated_keys(df, keys).where(F.col("_n") > 1)
                .select(*[F.col(k).alias(f"_repeated_{k}") for k in keys]).checkpoint())
    if repeated.count() <= BROADCAST_KEYS_MAX:
        repeated = F.broadcast(repeated)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_repeated_{k}")) for k in keys])
    once, more = df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")
    first = first_per_key(more, keys, order_by)
    return once.select(*first.columns).unionByName(first)


def distinct_rows(df: DataFrame, ignore: Sequence[str] = (POSITION,)) -> DataFrame:
    """Drop exact copies, comparing every column except ``ignore`` (nulls equal)."""
    cols = [c for c in df.columns if c not in ignore]
    return df.select(*cols).distinct()
