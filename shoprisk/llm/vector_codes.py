"""Compressing vectors to a byte a part, by codebooks that are learned in place.

Components become whole numbers, a vector is cut into equal parts, and each part position has
a codebook of typical parts.  A vector's code names the nearest entry for each of its parts.

Codebooks are learned by Lloyd's method on resident members: the parts are partitioned by
position, nearest entry and a salt, so that an entry's owners hold its members.  In each round
the owners add up their members, which moves the entries, and only the parts that then belong to
another entry migrate in the next shuffle.  The salt spreads the members of a popular entry over
many owners.  All arithmetic is on integers, so the result does not depend on the partitioning.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.stats import join_small
from ..session import shared_dir
from ..sources.readers import table_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Scaled components beyond this are taken as this, so that squared distances fit 64 bits.
LARGEST = 1 << 24
_HOME = ["position", "entry", "salt"]


def nearest(codebook: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each row of ``values``, the lowest of equals, and its squared distance."""
    apart = (codebook ** 2).sum(axis=1) - 2 * (values @ codebook.T)
    found = apart.argmin(axis=1)
    return found, apart[np.arange(len(values)), found] + (values ** 2).sum(axis=1)


def whole_components(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, whole) of the usable rows: components times ``SCALE``, rounded down.

    Rows whose vector is null or has a null, infinite or not-a-number component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform("embedding", lambda x: F.floor(
        F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * SCALE))).cast("int"))
    return vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", "label", scaled.alias("whole"))


def _nearest_entry(codebooks: np.ndarray) -> Column:
    """The nearest entry's index for the columns ``position`` and ``part``."""

    @F.arrow_udf("int")
    def entry(position: pa.Array, part: pa.Array) -> pa.Array:
        position, values = position.to_numpy(), part.flatten().to_numpy().astype(np.int64).reshape(len(part), -1)
        found = np.empty(len(values), np.int32)
        for p in np.unique(position):
            found[position == p] = nearest(codebooks[p], values[position == p])[0]
        return pa.array(found)

    return entry("position", "part")


def _moved(codebooks: np.ndarray, residents: DataFrame) -> np.ndarray:
    """The codebooks with each entry at the mean of its members, rounded down; unused entries stay."""
    width = codebooks.shape[2]
    own = residents.groupBy(*_HOME).agg(F.count("*").alias("n"), *[F.sum(F.get("part", F.lit(i))).alias(f"s{i}")
                                                                   for i in range(width)])
    sums = own.groupBy("position", "entry").agg(F.sum("n").alias("n"), *[F.sum(f"s{i}") for i in range(width)])
    codebooks = codebooks.copy()
    for position, entry, n, *total in sums.collect():  # a row an entry
        codebooks[position, entry] = [s // n for s in total]
    return codebooks


def learn_codebooks(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """``first`` after ``rounds`` rounds over ``vectors`` (``vec_id`` and ``whole``, all of one length)."""
    spark = vectors.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts, _, width = first.shape
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice("whole", i * width + 1, F.lit(width)))
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, partitions // 4))).cast("int")
    spread = vectors.select(salt.alias("salt"), F.posexplode(cut).alias("position", "part"))
    codebooks, residents = first, None
    for _ in range(rounds):
        if residents is None:
            placed = spread.withColumn("entry", _nearest_entry(codebooks)).repartition(partitions, *_HOME)
        else:
            judged = residents.withColumn("now", _nearest_entry(codebooks)).persist()
            movers = judged.where("now != entry").withColumn("entry", F.col("now")).repartition(partitions, *_HOME)
            placed = judged.where("now = entry").unionByName(movers).drop("now")
        placed = placed.checkpoint()
        if residents is not None:
            judged.unpersist()
        codebooks, residents = _moved(codebooks, placed), placed
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code`` (a byte a part) and ``error`` (summed squared distances) to rows with ``whole``."""

    @F.arrow_udf("struct<code:binary,error:long>")
    def coded(whole: pa.Array) -> pa.Array:
        values = whole.flatten().to_numpy().astype(np.int64).reshape(len(whole), len(codebooks), -1)
        found = [nearest(codebook, values[:, p]) for p, codebook in enumerate(codebooks)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()),
                                           pa.array(sum(error for _, error in found), pa.int64())], ["code", "error"])

    return vectors.withColumn("found", coded("whole")).select("*", "found.code", "found.error").drop("found", "whole")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
             ) -> tuple[DataFrame, np.ndarray]:
    """Codes (vec_id, label, code, error) of all usable vectors, and the codebooks they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are not read.  Codebooks
    start from the ``entries`` (at most 256) smallest ids, fewer if there are fewer vectors.
    Vectors shorter than the longest, or than a multiple of ``parts``, count as filled up with
    zeros.  Repeated rows are vectors of their own.  Without usable vectors there are no codes.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    shared_dir(vectors.sparkSession)
    usable = whole_components(vectors)
    width = max(1, -(-(usable.agg(F.max(F.size("whole"))).first()[0] or 0) // parts))
    filled = F.concat("whole", F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("whole")))
    usable = usable.withColumn("whole", filled)
    start = usable.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).select("whole").collect()
    first = np.array([r[0] for r in start], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    codebooks = learn_codebooks(usable, first, rounds) if start else first
    return encode(usable, codebooks), codebooks


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the ``embeddings`` table, with the error of each vector and of all that share its label."""
    codes, codebooks = compress(spark.read.parquet(table_path(root, "embeddings")))
    codes = codes.checkpoint()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return (join_small(codes, labels, F.col("label").eqNullSafe(F.col("of")), "inner")
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
