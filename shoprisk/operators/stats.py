"""Statistics over whole tables: exact percentiles and global ranks.

None of these funnels the table through one task:

* ``exact_percentiles`` is one global aggregate; ``percentile`` keeps a count per
  distinct value, so use it for scores and quantities, not for free-form money.
* ``global_rank`` numbers all rows 1..n in a total order without the single-partition
  window Spark would plan for ``row_number().over(Window.orderBy(...))``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import default_parallelism, shared_dir

_PART_BITS = 33  # monotonically_increasing_id: partition index in the upper 31 bits


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = 1_000_000
               ) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only after counting it: a lookup keyed
    by a low-cardinality column (a category, a band) would otherwise shuffle each key's
    rows into one task.  Beyond ``max_rows`` it is a normal join, left to adaptive
    execution (which splits skewed partitions)."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def exact_percentiles(df: DataFrame, specs: Sequence[tuple[str, str, float]]) -> DataFrame:
    """One row of linearly interpolated percentiles (nulls skipped).

    ``specs`` holds (output name, column, fraction).  A column with no values gives null.
    """
    return df.agg(*[F.percentile(F.col(c).cast("double"), F.lit(p)).alias(name) for name, c, p in specs])


def _rank_partitions(df: DataFrame) -> int:
    """As many ranges as the session's shuffle partitions (sized for the data) or cores."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), default_parallelism(spark))


def _numbered(df: DataFrame, order_by: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """The rows in balanced ranges of the order: ``_part`` numbers the range, ``_local`` the row inside it.

    They are checkpointed, because range bounds come from sampling and could differ next time.
    """
    n = num_partitions or _rank_partitions(df)
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", _PART_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _PART_BITS), _PART_BITS)).alias("_local"),
    ).drop("_mid")
    shared_dir(df.sparkSession)
    return tagged.checkpoint(eager=True)


def global_rank(df: DataFrame, order_by: Sequence[Column], out: str = "rank",
                num_partitions: int | None = None, total_col: str | None = None) -> DataFrame:
    """Add ``out`` = position 1..n of each row when the whole table is sorted by
    ``order_by``, which must be a total order (end it with a unique key).

    The rows are range-partitioned on the sort key (balanced by sampling, so one hot
    score value is spread over many tasks), sorted within each partition and numbered
    locally; a table with one row per partition supplies each partition's offset.

    The numbered rows are checkpointed once (reliably, in the session's checkpoint
    folder) before the offsets are counted: range bounds come from sampling, so every
    evaluation may split the rows differently, also of the same stored input.  Pass only
    the columns needed to sort and to join back.
    ``total_col`` adds the total row count, taken from the same per-partition table
    (no extra pass over the data).
    """
    tagged = _numbered(df, order_by, num_partitions)
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, so the broadcast and the unpartitioned
    # window over it are safe at any data size.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(Window.partitionBy()).alias("_total"))
    ranked = (tagged.join(F.broadcast(offsets), "_part")
              .withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("long")))
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_total").cast("long"))
    return ranked.drop("_part", "_local", "_offset", "_total")


def rank_within_groups(df: DataFrame, groups: Sequence[str], order_by: Sequence[Column], out: str = "rank"
                       ) -> DataFrame:
    """Add ``out`` = position 1, 2, ... of each row inside its group, ordered by
    ``order_by`` (a total order inside the group).

    Equivalent to ``row_number().over(Window.partitionBy(groups).orderBy(order_by))``
    but balanced when one group holds a large share of the rows: the global rank is
    range-partitioned, each group's first global rank is a partial aggregate, and the
    per-group table joins back (adaptive execution broadcasts it or splits skew).
    Rows whose group key contains a null are ranked like any other group.
    """
    keys = [F.col(g) for g in groups]
    ranked = global_rank(df, [*[k.asc_nulls_last() for k in keys], *order_by], "_g")
    renamed = {g: f"_grp{i}" for i, g in enumerate(groups)}
    firsts = ranked.groupBy(*[F.col(g).alias(renamed[g]) for g in groups]).agg(F.min("_g").alias("_g0"))
    cond = None
    for g in groups:
        c = F.col(g).eqNullSafe(F.col(renamed[g]))
        cond = c if cond is None else cond & c
    return (ranked.join(firsts, cond, "inner")
            .withColumn(out, (F.col("_g") - F.col("_g0") + 1).cast("long"))
            .drop("_g", "_g0", *renamed.values()))


def running_within_groups(df: DataFrame, groups: Sequence[str], order_by: Sequence[Column], sums: Sequence[str] = (),
                          highest: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Replace each column of ``sums`` by its running sum, and each of ``highest`` by the highest
    value so far, over the rows of the group up to and including this one.

    Equivalent to windows over ``groups``, but a group with a large share of the rows is spread
    over many tasks: the rows are cut into balanced ranges, each range runs by itself, and what
    a group had in earlier ranges is carried in.  Only a range's first group can have begun
    earlier, so there are few such groups.  Group columns must not be null; rows that are equal in
    ``order_by`` come in any order.
    """
    keys = list(groups)
    rows = _numbered(df, [*[F.col(k).asc() for k in keys], *order_by], num_partitions)
    values = {**{c: F.sum for c in sums}, **{c: F.max for c in highest}}
    own = Window.partitionBy("_part", *keys).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    here = rows.withColumns({c: f(c).over(own) for c, f in values.items()})

    split = rows.groupBy("_part").agg(F.min_by(F.struct(*keys), "_local").alias("_k")).select("_k.*").distinct()
    ends = rows.join(F.broadcast(split), keys, "left_semi").groupBy("_part", *keys).agg(*[f(c).alias(c) for c, f in values.items()])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_part", *keys, *[f(c).over(earlier).alias(f"_before_{c}") for c, f in values.items()])
    whole = {c: F.coalesce(F.col(c) + F.col(f"_before_{c}"), c, f"_before_{c}") for c in sums}
    whole |= {c: F.greatest(c, f"_before_{c}") for c in highest}
    return here.join(F.broadcast(carried), ["_part", *keys], "left").withColumns(whole).select(*df.columns)
