"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint: each word shingle is hashed, and a fingerprint bit
is set when it is set in over half of the hashes.  Similar texts differ in few bits.

Close fingerprints are found by pigeonhole blocks.  The 64 bits are split into
``max_bits + 2`` blocks; two fingerprints within ``max_bits`` differing bits agree on at
least two whole blocks, so each fingerprint is keyed once by every pair of blocks, equal
keys are joined, and the Hamming distance of each candidate pair is verified.

Only distinct fingerprints take part, so exact copies cost nothing.  A key that many
fingerprints share (a large family of near copies) would still give a quadratic number of
pairs.  Those keys are resolved without pairs: between two close fingerprints lies a value
that is at most half of ``max_bits`` away from both, so each member is written once under
every value that near to it, and all that meet under a value are linked to one of them.
They are within ``max_bits`` of each other by construction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import link_components
from ..session import shared_dir
from ..sources.readers import table_path
from .batches import limit_batches
from .selection import without_documents

HASH_SEED = 42
CROWDED = 32  # fingerprints under one key from which on they are linked without pairs
_CHUNK = 65_536  # shingle hashes unpacked to bits at a time


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit fingerprint of a text: 0 for a null text or one without words.

    Letters A-Z are lower-cased; words are runs of anything but ASCII white space.  A text
    of fewer than ``words`` words is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    digest, spans = xxhash.xxh64_intdigest, zip(starts[:len(tokens) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i:i + _CHUNK]
        counts += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = 5, out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every row's text as a signed 64-bit integer column."""
    limit_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([fingerprint(t, words) for t in texts], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return docs.withColumn(out, compute(F.col(text)))


def _block_keys(fp: Column, blocks: int) -> list[Column]:
    """One key per pair of blocks: the pair's number and the fingerprint's bits in it."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    return [F.struct(F.lit(i).alias("pair"), fp.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]


def _flips(bits: int) -> list[int]:
    """All 64-bit masks with at most ``bits`` bits set, as signed integers, fewest bits first."""
    masks = [sum(1 << i for i in c) for n in range(bits + 1) for c in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints of ``prints`` (column ``fp``, no repeats).

    Every link holds two fingerprints within ``max_bits`` bits (at most 4), and any two
    such fingerprints are connected through the links.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    keyed = prints.select("fp", F.explode(F.array(*_block_keys(F.col("fp"), max_bits + 2))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    keyed = keyed.join(sizes, "key").checkpoint()
    few = keyed.where(F.col("n") <= CROWDED)
    distance = F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp")))
    pairs = few.alias("l").join(few.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("l.fp") < F.col("r.fp"))
                                & (distance <= max_bits)).select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b"))

    crowd = keyed.where(F.col("n") > CROWDED).select("fp").distinct()
    # With an odd distance one end is a bit farther from the value between them: those
    # members are linked to a member on the near side, never to each other.
    masks = F.array(*[F.lit(m) for m in _flips((max_bits + 1) // 2)])
    near = (crowd.select("fp", F.explode(masks).alias("mask"))
            .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("value"),
                    (F.bit_count("mask") <= max_bits // 2).alias("inner")))
    hubs = (near.groupBy("value").agg(F.min(F.when(F.col("inner"), F.col("fp"))).alias("hub"), F.count("*").alias("n"))
            .where((F.col("n") > 1) & F.col("hub").isNotNull()))
    stars = (near.join(hubs, "value").where(F.col("fp") != F.col("hub"))
             .select(F.col("hub").alias("a"), F.col("fp").alias("b")))
    return pairs.union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                          max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable through links, the document's own
    included.  Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows stay repeated.  A row without id belongs to a group but never names it;
    a group of such rows only has a null ``component_id``.  Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    prints = with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), words=words)
    prints = prints.select("doc_id", F.col("fingerprint").alias("fp")).checkpoint()
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = close_fingerprints(firsts.select("fp"), max_bits)
    ends = (links.join(firsts.toDF("a", "a_id"), "a").join(firsts.toDF("b", "b_id"), "b"))
    groups = link_components(ends, "a_id", "b_id")
    named = (firsts.join(groups, F.col("first_id") == F.col("node"), "left")
             .select("fp", F.coalesce("component", "first_id").alias("component_id")))
    return (prints.join(named, "fp")
            .select("doc_id", F.col("fp").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest
    ``doc_id``.  Rows that share a ``doc_id`` are one document; rows without one stay."""
    groups = near_duplicate_groups(docs, words=words, max_bits=max_bits)
    return without_documents(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def document_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, two bits."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(root, "documents")), words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
