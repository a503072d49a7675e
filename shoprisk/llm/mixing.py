"""A training mix that gives every source its target share of words.

The words of a source form one stream, packed into blocks of a fixed length.  The mix has
slots, each for one block: a source gets as many as its target needs.  Every slot goes to
an output shard by a hash, so the number of slots that a shard has of each source is a
multinomial draw, while each source's total stays exact.  A source's n-th slot takes the
block that a pseudorandom permutation of its block numbers has at place n; slots and blocks
meet in a join on that number.  A target above the source's size starts another pass with
another permutation, so no word is taken twice before all are taken once.

Only numbers are shuffled until the last step joins the chosen ranges of words to the texts.
Everything is built-in Spark expressions, and a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.readers import table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)  # of the sources in code-point order, over and over
SHARE = 1.5  # words of the mix as a multiple of the corpus
MOST = 2.0  # times that a source's words are taken at most
BLOCK = 512
_GROUP_DOCS = 20_000
_SLOT_CHUNK = 65_536
_ROUNDS = 20


def mixture_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                    most: float = MOST) -> DataFrame:
    """(source_no, source, source_size, target) for the sources of ``sizes`` (source, size).

    The sources share ``share`` times all words by weight.  No source gets over ``most`` times
    its size; what that leaves is shared again by weight.  Filling sources in the order in
    which they reach their limit gives the same result in one pass: a source is at its limit
    if its part of what the sources before it left would exceed it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    every = Window.partitionBy()  # these windows are over one row per source
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = (totals.withColumn("source_no", F.row_number().over(by_name) - 1)
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
                .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = numbered.withColumn("level", left / weight_left)
    full = F.col("limit") <= F.col("level") * F.col("weight")
    shared = F.min_by(F.when(~full, F.col("level")), F.when(~full, F.struct(F.col("limit") / F.col("weight"), "source_no")))
    return level.select("source_no", "source", "source_size",
                        F.when(full, F.col("limit")).otherwise(shared.over(every) * F.col("weight")).alias("target"))


def _permuted(place: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0..size-1 sends ``place``: in each round a place is
    swapped with its partner or not, as a hash of the two says."""

    def swap(x: Column, n: Column) -> Column:
        partner = F.pmod(F.xxhash64(*key, n) - x, size)
        return F.when(F.xxhash64(*key, n, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), place, swap)


def _placed(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Give each document its place in its source's stream of words (``begin``).

    Running sums are taken within groups of documents of bounded size and shifted by the sums
    of the groups before, so that a large source is not one task's work.
    """
    groups = max(1, sizes.count() // _GROUP_DOCS)
    known = (sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
             .select("doc_id", "size", "source_no", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group")))
    within = Window.partitionBy("source_no", "group").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (known.groupBy("source_no", "group").agg(F.sum("size").alias("words"))
              .select("source_no", "group", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("shift")))
    return (known.withColumn("local", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(shifts, ["source_no", "group"])
            .select("doc_id", "size", "source_no", (F.col("shift") + F.col("local")).alias("begin")))


def _slots(targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source_no, block, pass, shard, length): the blocks that the mix takes."""
    spread = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    goal, size = F.round("target").cast("long"), F.col("source_size")
    passes = (targets.where(size > 0)
              .select("source_no", (size / BLOCK).cast("long").alias("whole"), "source_size", goal.alias("goal"))
              .select("*", F.explode(F.sequence(F.lit(0), (F.col("goal") / size).cast("int"))).alias("pass"))
              .withColumn("words", F.least(size, F.col("goal") - F.col("pass") * size)).where("words > 0"))
    last = F.ceil(F.col("words") / BLOCK) - 1
    chunks = (passes.select("*", F.explode(F.sequence(F.lit(0), (last / _SLOT_CHUNK).cast("long"))).alias("chunk"))
              .repartition(spread, "source_no", "pass", "chunk"))
    begin = F.col("chunk") * _SLOT_CHUNK
    slots = chunks.select("*", F.explode(F.sequence(begin, F.least(last, begin + _SLOT_CHUNK - 1))).alias("slot"))
    key = F.lit(seed), F.col("source_no"), F.col("pass")
    # The unfinished block at a source's end keeps the last place.
    block = F.when(F.col("slot") < F.col("whole"), _permuted(F.col("slot"), F.col("whole"), *key)).otherwise(F.col("slot"))
    return slots.select("source_no", block.alias("block"), "pass",
                        F.pmod(F.xxhash64(*key, F.col("slot")), F.lit(shards)).alias("shard"),
                        F.least(F.lit(BLOCK), F.col("words") - F.col("slot") * BLOCK).alias("length"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): number of words per document, 0 for a null text."""
    return (docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("n"))
            .where(F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.max_by("source", F.struct("n", "source")).alias("source"), F.max("n").cast("long").alias("size")))


def mix_plan(sizes: DataFrame, shards: int = 64, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Decide the mix for documents (doc_id, source, size).

    The first table has a row for each range of a document's words that the mix takes:
    ``doc_id``, ``pass``, ``shard``, ``first`` (0-based) and ``words``.  The second has a row per
    document: ``doc_id``, ``size``, ``source_size`` and ``target`` of its source.
    """
    shared_dir(sizes.sparkSession)
    sizes = sizes.checkpoint()
    targets = mixture_targets(sizes).checkpoint()
    placed = _placed(sizes, targets).checkpoint()
    end = F.col("begin") + F.col("size")
    pieces = placed.where("size > 0").select(
        "doc_id", "source_no", "begin", end.alias("end"),
        F.explode(F.sequence((F.col("begin") / BLOCK).cast("long"), ((end - 1) / BLOCK).cast("long"))).alias("block"))
    head = F.col("block") * BLOCK
    first = F.greatest(F.col("begin"), head)
    # The slots come from a handful of rows, which hides from the planner how many they are.
    taken = (pieces.join(_slots(targets, shards, seed).hint("merge"), ["source_no", "block"])
             .select("doc_id", "pass", "shard", (first - F.col("begin")).alias("first"),
                     (F.least(F.col("end"), head + F.col("length")) - first).alias("words")).where("words > 0"))
    return taken, placed.join(targets, "source_no").select("doc_id", "size", "source_size", "target")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with the texts that it takes, in the columns of ``docs``.

    A document has a row for each pass over its source that takes words of it, with just
    those words and the white space before them; a document taken whole keeps its text as it
    is.  ``n_chars``, if there, is the length of the new text.  Rows that share a ``doc_id`` count
    as one document, as long as the longest, and all get its ranges.  Rows without ``doc_id`` and
    texts without words take no part.
    """
    taken, _ = mix_plan(document_sizes(docs))
    ranges = taken.groupBy("doc_id", "pass").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("ranges"),
                                                 F.sum("words").alias("total"))
    words = F.regexp_extract_all("d.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    whole = F.col("t.total") >= F.regexp_count("d.text", F.lit(WORD))
    text = F.when(whole, F.col("d.text")).otherwise(
        F.element_at(F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform(
            "t.ranges", lambda r: F.slice(w, (r["first"] + 1).cast("int"), r["words"].cast("int")))), "")), 1))
    mixed = docs.alias("d").join(ranges.alias("t"), F.col("d.doc_id") == F.col("t.doc_id")).select("d.*", text.alias("_mixed"))
    new = {"text": F.col("_mixed"), "n_chars": F.length("_mixed").cast("long")}
    return mixed.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    taken, documents = mix_plan(document_sizes(spark.read.parquet(table_path(root, "documents"))))
    words = taken.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return documents.join(words, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
