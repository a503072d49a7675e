"""Which sources of a language use its words differently, and which words set them apart.

Every source of a language gives each of the language's common terms a share, smoothed so
that none is zero.  Two sources are compared by the squared difference of their shares over
the second one's share, summed over all terms; a source and its language, term by term.
Shares are whole numbers of billionths, so that results are exact and repeatable.

A source's shares depend on a term's count only.  So terms are numbered, and a bitmap per
source and count marks the terms that have this count there.  For two sources, ANDing two such
bitmaps and counting the bits gives the number of terms with that pair of counts, which is
multiplied by the pair's divergence.  Terms that a source lacks need no bitmap: their number is
what the others leave over.

Terms are dealt by hash into blocks of bounded size, each handled by itself.  Within a block
they are numbered by frequency and bitmaps are cut into 64-bit words: rare terms have the same
few counts, and frequent ones, whose counts all differ, are together in few words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.stats import join_small
from ..session import shared_dir
from ..sources.readers import table_path
from .batches import limit_batches

MIN_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
BLOCK_TERMS = 4096
_HELD_TERMS = 500_000  # distinct terms that a task counts before it hands them on
_COMPARED = 1 << 22  # pairs of bitmap words compared at once

# Letters A-Z in lower case, everything else in ASCII a space, other bytes as they are.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, per language and source, of a run of documents."""
    found, held = defaultdict(lambda: (Counter(), Counter())), 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in found.items():
            size = len(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                 pa.array(list(uses), pa.binary()), pa.array(list(uses.values()), pa.int64()),
                 pa.array([docs[term] for term in uses], pa.int64())],
                ["lang", "source", "term", "uses", "docs"])
        found.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = text.translate(_LETTERS).split()
            uses, docs = found[lang, source]
            held -= len(uses)
            uses.update(terms)
            docs.update(set(terms))
            held += len(uses)
            if held > _HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def common_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, source, term, uses, lang_uses, once) for terms in ``min_docs`` documents of a language.

    ``uses`` counts a term's occurrences in the source, ``lang_uses`` in the language; ``once`` is
    true in one of a term's rows.  Terms are runs of letters A-Z, in lower case, and of characters
    beyond ASCII.  ``docs`` has ``lang``, ``source`` and ``text``, none of them null.
    """
    limit_batches(docs.sparkSession)
    counted = (docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
               .mapInArrow(_count_terms, "lang string, source string, term binary, uses long, docs long")
               .withColumn("term", F.col("term").cast("string")))
    per_source = (counted.repartition("lang", "term").groupBy("lang", "source", "term")
                  .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")  # at most one row a source
    return (per_source.withColumns({"lang_docs": F.sum("docs").over(term), "lang_uses": F.sum("uses").over(term),
                                    "once": F.col("source") == F.min("source").over(term)})
            .where(F.col("lang_docs") >= min_docs).drop("docs", "lang_docs"))


def share(uses: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all uses, in billionths and at least 1; null without any terms."""
    part = F.lit(SCALE).cast("decimal(10,0)") * (uses + 1).cast("decimal(19,0)")
    return F.call_function("div", part, F.nullif(total + terms, F.lit(0)).cast("decimal(19,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """Squared difference of two shares over the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def joint_divergence(block: pa.Table) -> pa.Table:
    """What the terms that both of two sources use add to the sources' divergence, per pair.

    ``block`` has a row per source and term: ``uses``, ``share`` and, for terms that the source
    lacks, ``least``.  Counted as lacking already, a term adds the difference to that only.
    """
    terms, sources = (block[c].combine_chunks().dictionary_encode() for c in ("term", "source"))
    totals = np.zeros(len(terms.dictionary), np.int64)
    totals[terms.indices.to_numpy()] = block["lang_uses"].to_numpy()
    number = np.empty(len(totals), np.int64)
    number[np.argsort(-totals, kind="stable")] = np.arange(len(totals))
    number, source = number[terms.indices.to_numpy()], sources.indices.to_numpy().astype(np.int64)
    uses, shares, least = (block[c].to_numpy() for c in ("uses", "share", "least"))

    order = np.lexsort((uses, source, number >> 6))
    keys = np.stack((number >> 6, source, uses))[:, order]
    starts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0))))
    bits = np.bitwise_or.reduceat(np.left_shift(np.uint64(1), (number[order] & 63).astype(np.uint64)), starts)
    word, source = keys[0, starts], keys[1, starts]
    shares, least = shares[order][starts], least[order][starts]

    count = len(sources.dictionary)
    sums, ends = np.zeros(count * count, np.int64), np.searchsorted(word, np.arange(word[-1] + 1), side="right")
    for begin, end in zip(np.concatenate(([0], ends[:-1])), ends):
        step = max(1, _COMPARED // (end - begin))
        for first in range(begin, end, step):
            both = np.bitwise_count(bits[first:min(first + step, end), None] & bits[None, begin:end])
            a, b = np.nonzero(both)
            cells, a, b = both[a, b].astype(np.int64), a + first, b + begin
            p, q, p0, q0 = shares[a], shares[b], least[a], least[b]
            np.add.at(sums, source[a] * count + source[b], cells * (_f(p, q) - _f(p, q0) - _f(p0, q) + _f(p0, q0)))
    left, right = np.divmod(np.arange(count * count), count)
    apart = left != right
    return pa.table({"lang": pa.array([block["lang"][0].as_py()] * int(apart.sum()), pa.string()),
                     "source": pc.take(sources.dictionary, pa.array(left[apart])),
                     "item": pc.take(sources.dictionary, pa.array(right[apart])), "value": sums[apart]})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language of ``docs``.

    Part ``pair`` has the source's divergence from each other source of its language, part
    ``term`` the ``top_terms`` terms that the source uses more than its language does, with
    their divergence.  Ranks go from the largest value, ties by the item's text.  A null language,
    source or text counts as an empty one; repeated rows count each; sources without text have
    pairs too.  Without documents there are no rows.  Columns beside the three are not read.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = common_terms(docs, min_docs).checkpoint()
    langs = terms.groupBy("lang").agg(F.count_if("once").alias("terms"), F.sum("uses").alias("lang_total"))
    groups = (docs.select("lang", "source").distinct()
              .join(terms.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    groups = groups.withColumn("least", F.coalesce(share(F.lit(0), F.col("total"), F.col("terms")), F.lit(1))).checkpoint()
    shares = join_small(terms, groups, ["lang", "source"], "inner").withColumns({
        "share": share(F.col("uses"), F.col("total"), F.col("terms")),
        "lang_share": share(F.col("lang_uses"), F.col("lang_total"), F.col("terms"))})

    blocks = max(1, -(-(langs.agg(F.sum("terms")).first()[0] or 0) // BLOCK_TERMS))
    joint = (shares.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
             .select("lang", "block", "source", "term", "uses", "lang_uses", "share", "least").groupBy("lang", "block")
             .applyInArrow(joint_divergence, "lang string, source string, item string, value long"))
    # A source's terms against the share that another source gives to what it lacks, and the reverse.
    levels = shares.groupBy("lang", "source", "share", "least").agg(F.count("*").alias("n"))
    others = groups.select("lang", F.col("source").alias("other"), F.col("least").alias("other_least"), "terms")
    levels = levels.join(others, "lang").where("source != other")
    zero, other = F.col("least"), F.col("other_least")
    alone = levels.groupBy("lang", "source", "other").agg(
        F.sum(F.col("n") * (divergence(F.col("share"), other) - divergence(zero, other))).alias("ahead"),
        F.sum(F.col("n") * (divergence(other, F.col("share")) - divergence(other, zero))).alias("behind"))
    lacking = groups.select("lang", "source", "least").join(others, "lang").where("source != other")
    pairs = (joint.union(alone.select("lang", "source", "other", "ahead"))
             .union(alone.select("lang", "other", "source", "behind"))
             .union(lacking.select("lang", "source", "other", F.col("terms") * divergence(zero, other)))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    marked = (shares.where(F.col("share") > F.col("lang_share"))
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                      divergence(F.col("share"), F.col("lang_share")).alias("value")))
    # Spark keeps each task's first ``top_terms`` rows of a source before it shuffles them.
    return (pairs.withColumn("rank", F.row_number().over(ranked))
            .union(marked.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources in the ``documents`` table, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(table_path(root, "documents")))
