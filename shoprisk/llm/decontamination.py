"""Benchmark questions leaked into a corpus, also with other numbers and names in them.

Texts are reduced to templates: words in lower case, with numbers, units after a number
and names replaced by typed placeholders.  Windows of five template words are hashed and
joined between documents and benchmark items.  What stands in the placeholders is compared
afterwards: in a question that was only given new values, the same old value always turns
into the same new one.  Questions too short for a window are looked for word by word.

The scan over the documents drops windows that no benchmark item can have, by a bitmap
whose size is fixed however large the benchmark is.  What is left is a small table, joined
exactly.  No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.readers import table_path
from .batches import limit_batches
from .selection import without_documents

WINDOW = 5
MIN_WORDS = 3  # words in a window that are not placeholders; a row of numbers is no template
MIN_SIMILARITY = 0.8
SHORTEST = 3  # words; shorter items are phrases of everyday text
FILTER_BITS = 24

# Words that are a unit where they follow a number.
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles
mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons tonnes
ml l litre litres liter liters gallon gallons cup cups
s sec second seconds min minute minutes h hour hours day days week weeks month months year years
cent cents dollar dollars euro euros rupee rupees percent degrees
""".split()

_NUMBER, _UNIT, _NAME = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_BASE, _STEP, _MIX = 0x100000001B3, np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)
_GROUP_BYTES = 1 << 19  # texts worked on at a time


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    ones = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    return np.cumprod(ones[0]), np.cumprod(ones[1])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _words(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, hash and kind of each word in UTF-8 bytes: number, capitalised, after a sentence's end.

    A word is a run of letters or of digits (with points and commas inside).
    """
    after, before = np.append(data[1:], 0), np.insert(data[:-1], 0, 0)
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    accented = (before == 0xC3) & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)  # the Latin letters from À to Þ
    lower[accented] += 32
    digit = (data >= 48) & (data <= 57)
    digit |= ((data == 44) | (data == 46)) & np.insert(digit[:-1], 0, False) & np.append(digit[1:], False)
    quote = (data == 0xE2) & (after == 0x80)  # dashes, quotation marks and dots of three bytes
    quote[1:] |= quote[:-1].copy()
    quote[1:] |= quote[:-1].copy()
    kind = np.where(digit, 1, np.where((((lower >= 97) & (lower <= 122)) | (data >= 128)) & ~quote, 2, 0))
    edge = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    starts, ends = edge[:-1][kind[edge[:-1]] > 0], edge[1:][kind[edge[:-1]] > 0]
    up, down = _powers(1 << max(16, len(data).bit_length()))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(lower.astype(np.uint64) * up[:len(data)])))
    hashes = _mixed((total[ends] - total[starts]) * down[starts])
    stop = np.concatenate(([0], np.cumsum(np.isin(data, np.frombuffer(b".!?:\n", np.uint8)))))
    # Only the first letter: text in capitals has no more names than other text.
    capital = (data[starts] >= 65) & (data[starts] <= 90) & (after[starts] >= 97) | accented[np.minimum(starts + 1, len(data) - 1)]
    opening = stop[starts] > stop[np.insert(ends[:-1], 0, 0)]
    return starts, hashes, kind[starts] == 1, capital, opening


_UNIT_HASHES = np.concatenate([_words(np.frombuffer(u.encode(), np.uint8))[1] for u in UNITS])


def template_windows(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """All template windows of some texts: the text's number, the window's position in it,
    its hash, and what stands in the window's placeholders (0 where it has a word)."""
    return _forms(texts, [])[0]


def _forms(texts: list[str | None], lengths: list[int] | None) -> dict[int, tuple[np.ndarray, ...]]:
    """What can be matched of some texts: form 0 has their template windows, form 1 those with the first
    word of a sentence never a name, and a form n of 3 or more sequences of n words as they are.

    Form 1 does not depend on what else a text says, so a copied passage always has it.  Sequences
    are all those of ``lengths``; without these, each text that has no window in form 1 is one.
    """
    encoded = [b"\n" + (t or "").encode("utf-8", "surrogatepass") for t in texts]
    if not encoded:
        return dict.fromkeys((0, 1), _templates(*[np.zeros(0, t) for t in (int, np.uint64, bool, bool, bool, bool)]))
    starts, hashes, number, capital, opening = _words(np.frombuffer(b"".join(encoded), np.uint8))
    text = np.searchsorted(np.cumsum([len(e) for e in encoded]), starts, side="right")
    unit = np.insert(number[:-1], 0, False)[:len(number)] & np.isin(hashes, _UNIT_HASHES) & ~opening
    # A word with a capital inside a sentence is a name, there and wherever else the text has it so.
    own = _mixed(hashes + text.astype(np.uint64))
    inside = capital & ~opening & ~unit
    name = capital & np.isin(own, own[capital & ~opening]) & ~unit
    forms = {i: _templates(text, hashes, number, unit, n, opening) for i, n in enumerate((name, inside))}
    if lengths is not None:
        return forms | {n: _sequences(text, hashes, n) for n in lengths}
    size = np.bincount(text, minlength=len(texts))
    size[forms[1][0]] = 0
    for n in np.unique(size[size >= SHORTEST]).tolist():
        found = _sequences(text, hashes, n)
        forms[n] = tuple(part[size[found[0]] == n] for part in found)
    return forms


def _sequences(text: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """All runs of ``length`` words within a text, in the shape of windows without placeholders."""
    up, down = _powers(1 << max(16, len(hashes).bit_length()))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)])))
    at = np.flatnonzero(text[:max(0, len(text) - length + 1)] == text[length - 1:])
    window = _mixed((total[at + length] - total[at]) * down[at])
    return text[at], at - np.searchsorted(text, text[at]), window, np.zeros((len(at), WINDOW), np.uint64)


def _templates(text, hashes, number, unit, name, opening) -> tuple[np.ndarray, ...]:
    kept = ~(name & np.insert(name[:-1], 0, False)[:len(name)] & ~opening)  # a name of several words is one
    slot = (number | unit | name)[kept]
    raw, text = hashes[kept], text[kept]
    words = np.select([number[kept], unit[kept], name[kept]], [_NUMBER, _UNIT, _NAME], raw)
    n = max(0, len(words) - WINDOW + 1)
    if not n:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64), np.zeros((0, WINDOW), np.uint64)
    window, literal = np.zeros(n, np.uint64), np.zeros(n, int)
    for k in range(WINDOW):
        window = _mixed(window * _STEP + words[k:k + n])
        literal += ~slot[k:k + n]
    at = np.flatnonzero((text[:n] == text[WINDOW - 1:]) & (literal >= MIN_WORDS))
    first = np.searchsorted(text, text[at])
    slots = np.where(slot, raw, np.uint64(0))
    return text[at], at - first, window[at], np.stack([slots[at + k] for k in range(WINDOW)], axis=1)


def _windows(table: DataFrame, key: str, bitmap: np.ndarray | None = None, lengths: list[int] | None = None) -> DataFrame:
    """What can be matched of a table (columns ``key`` and ``text``), only what is set in ``bitmap`` if given."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = rows["text"].to_pylist()
            groups = np.cumsum([4 * len(t or "") // 3 for t in texts]) // _GROUP_BYTES
            for group in np.unique(groups):
                part = np.flatnonzero(groups == group)
                forms = _forms([texts[i] for i in part], lengths)
                form = np.repeat(list(forms), [len(f[0]) for f in forms.values()])
                text, at, window, slots = map(np.concatenate, zip(*forms.values()))
                if bitmap is not None:
                    place = window >> np.uint64(64 - FILTER_BITS)
                    hit = (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    form, text, at, window, slots = form[hit], text[hit], at[hit], window[hit], slots[hit]
                copy = {i: crc32((texts[part[i]] or "").encode("utf-8", "surrogatepass")) for i in np.unique(text)}
                lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * WINDOW,
                                                 slots.view(np.int64).reshape(-1))
                yield pa.RecordBatch.from_pydict({
                    key: rows[key].take(pa.array(part[text])), "copy": pa.array([copy[i] for i in text], pa.int64()),
                    "form": form, "at": at, "window": window.view(np.int64), "slots": lists})

    kind = table.schema[key].dataType.simpleString()
    return table.select(key, "text").mapInArrow(
        read, f"{key} {kind}, copy long, form long, at long, window long, slots array<long>")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity, changed_values) for each benchmark item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns
    are not read.  ``similarity`` is the share of the item's windows that one passage of the
    document has in the item's order; ``changed_values`` counts the item's numbers, units and
    names that the passage replaces.  Items without a window, such as "What is 17 * 24?", match where
    all their words follow each other unchanged; those of fewer than three words, null texts
    included, match nothing.  Repeated rows on either side give one row; rows without id are ignored.
    """
    limit_batches(docs.sparkSession)
    items = (_windows(benchmark.where(F.col("item_id").isNotNull()), "item_id").drop("copy").distinct()
             .withColumnsRenamed({"slots": "item_slots", "at": "item_at"}))
    lengths = [r.form for r in items.where("form > 1").select("form").distinct().collect()]
    places = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int").alias("place")).distinct()
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    found = places.toPandas()["place"].to_numpy(np.int64)  # at most 2**FILTER_BITS values
    np.bitwise_or.at(bitmap, found >> 3, (1 << (found & 7)).astype(np.uint8))

    hits = _windows(docs.where(F.col("doc_id").isNotNull()), "doc_id", bitmap, lengths).distinct().join(items, ["form", "window"])
    # An item may have a window several times: the place counts at which most windows are as far from the document's.
    aligned = Window.partitionBy("doc_id", "copy", "item_id", "form", F.col("at") - F.col("item_at"))
    hits = (hits.withColumn("beside", F.count("*").over(aligned)).groupBy("doc_id", "copy", "item_id", "form", "at")
            .agg(F.max_by(F.struct("item_at", "item_slots", "slots"), F.struct("beside", -F.col("item_at"))).alias("best"))
            .select("doc_id", "copy", "item_id", "form", "at", "best.*"))
    passage = Window.partitionBy("doc_id", "copy", "item_id", "form").orderBy("at")
    restart = F.coalesce(F.col("item_at") <= F.lag("item_at").over(passage), F.lit(False))
    values = F.filter(F.arrays_zip(F.col("item_slots").alias("old"), F.col("slots").alias("new")), lambda p: p["old"] != 0)
    passages = (hits.withColumn("restart", restart.cast("int"))
                .withColumn("passage", F.sum("restart").over(passage))
                .groupBy("doc_id", "copy", "item_id", "form", "passage")
                .agg(F.count_distinct("item_at").alias("n"),
                     F.array_distinct(F.flatten(F.collect_set(values))).alias("values")))
    sizes = items.groupBy("item_id", "form").agg(F.count("*").alias("windows"))
    old = F.size(F.array_distinct(F.transform("values", lambda p: p["old"])))
    changed = F.size(F.array_distinct(F.transform(F.filter("values", lambda p: p["old"] != p["new"]), lambda p: p["old"])))
    return (passages.join(sizes, ["item_id", "form"])
            .withColumn("similarity", F.col("n") / F.col("windows"))
            # One new value for each old one, but for a few slips.
            .where((F.col("similarity") >= similarity) & (old >= F.size("values") * similarity))
            .groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.min(changed).cast("long").alias("changed_values")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.  Rows without ``doc_id`` stay."""
    return without_documents(docs, benchmark_leaks(docs, benchmark))


def document_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table, one row per document and item."""
    return benchmark_leaks(spark.read.parquet(table_path(root, "documents")),
                           spark.read.parquet(table_path(root, "benchmark")))
