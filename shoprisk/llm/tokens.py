"""Token ids of a corpus in packed binary files, in ascending document order.

Documents are split into ranges of ids; each range is encoded and written to one file by
one task, batch by batch.  A small table with a row for each file says where in the
sequence of all ids a file begins.  Files have unique names and count only once they are
in that table, so a task that runs twice does no harm.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.readers import table_path
from .batches import limit_batches
from .packing import PackedReader, PackedWriter
from .storage import new_file, new_folder, open_file

_WHITE = r" \t\n\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # as the tokenizer sees white space
_UNEVEN = re.compile(f" (?:[{_WHITE}]|\\Z)")
_PIECES = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_TWO_LINES = re.compile(f"(.*[^{_WHITE}])(\n)([^{_WHITE}].*)", re.DOTALL)
_MOST_PIECES = 1_000_000
_SHORT = 5  # letters of a word that is common enough to keep with its punctuation

# The character that a byte-level tokenizer's vocabulary has for each byte: printable Latin-1
# characters stand for themselves, the other bytes for the characters from 256 on, in order.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: b for b in _PLAIN} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_PLAIN}))}


class _Pieces(dict):
    """Ids of pieces of text that stand behind ``prefix``, as bytes, encoded when first met."""

    def __init__(self, tokenizer: Tokenizer, prefix: str, plain: dict | None = None, most: int = _MOST_PIECES):
        super().__init__()
        self.tokenizer, self.model, self.prefix = tokenizer, tokenizer.model, prefix
        self.plain, self.most = self if plain is None else plain, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        if found := _WORD.fullmatch(piece):
            word, marks = found.groups()
            if marks:  # a word and what follows it never share a token
                ids = self[word] + self.plain[marks]
                if len(word) <= _SHORT:
                    self[piece] = ids
                return ids
            # Of one word, the merges alone decide.
            ids = [t.id for t in self.model.tokenize((self.prefix + word).encode().decode("latin-1").translate(_BYTE_CHARS))]
        elif "\n" in piece and (found := _TWO_LINES.fullmatch(piece)):  # nor do lines
            return self[found[1]] + self.plain[found[2]] + self.plain[found[3]]
        else:
            ids = self.tokenizer.encode(self.prefix + piece, add_special_tokens=False).ids
        self[piece] = ids = np.array(ids, "<u4").tobytes()
        return ids


class Encoder:
    """Encodes whole texts with a tokenizer file of the ``tokenizers`` library.

    A byte-level tokenizer never joins what stands before white space with what comes after,
    nor a word with its punctuation, so its texts are encoded in pieces cut there, and each
    distinct piece only once.  Other tokenizers get whole texts.

    Text that spells a special token, such as ``<|endoftext|>``, becomes that token, as the
    library does by default; with ``special_as_text`` it is ordinary text.  ``most_pieces``
    bounds how many pieces of each kind are remembered: fewer take less memory and more time.
    """

    def __init__(self, path: str, special_as_text: bool = False, most_pieces: int = _MOST_PIECES):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.whole = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if not (special_as_text and t.special)]
        before = self.tokenizer.pre_tokenizer
        self.in_pieces = self.tokenizer.normalizer is None and "ByteLevel(add_prefix_space=False" in repr(before) \
            and "use_regex=True" in repr(before) and "Sequence" not in repr(before)
        self.pieces = _Pieces(self.tokenizer, "", most=most_pieces)
        self.words = _Pieces(self.tokenizer, " ", self.pieces, most_pieces)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.in_pieces or any(token in text for token in self.whole):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _UNEVEN.search(text):
            return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text)))
        first, *words = text.split(" ")
        return (self.pieces[first] if first else b"") + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(path: str, special_as_text: bool, most_pieces: int) -> Encoder:
    return Encoder(path, special_as_text, most_pieces)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      special_as_text: bool = False, most_pieces: int = _MOST_PIECES) -> DataFrame:
    """Encode every whole text and write the ids to files in ``folder``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Each document ends with
    ``end_id``, which is all that a null or empty text has.  Documents are in ascending order
    of ``doc_id``, repeated ones in the order of their texts.  Gives one row per file:
    ``path``, ``start`` (ids in the files before it), ``n_docs`` and ``n_ids``.  Rows without
    ``doc_id`` come first and are read back with the smallest 64-bit id.  No documents give
    no files.  ``tokenizer`` is a file that every executor has; ``special_as_text`` and
    ``most_pieces`` are as in ``Encoder``.
    """
    limit_batches(docs.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for rows in batches:
            if writer is None:
                system, path, address = new_file(folder, ".ids")
                writer = PackedWriter(system.open_output_stream(path))
            encode, end = _encoder(tokenizer, special_as_text, most_pieces).encode, np.array([end_id], "<u4").tobytes()
            texts = [encode(t) + end for t in rows["text"].fillna("")]
            for at in range(0, len(texts), 1024):
                part = texts[at:at + 1024]
                writer.add(rows["doc_id"].to_numpy()[at:at + 1024], [len(t) // 4 for t in part],
                           np.frombuffer(b"".join(part), "<u4"))
        if writer:
            n_docs, n_ids = writer.close()
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [address], "n_docs": [n_docs],
                                "n_ids": [n_ids]})

    files = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), "text")
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
             .mapInPandas(write, "part int, path string, n_docs long, n_ids long").checkpoint())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_docs", "n_ids")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the files that ``write_token_files`` lists.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers in a binary column.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start in ((p, s) for rows in batches for p, s in zip(rows["path"], rows["start"])):
            with open_file(path) as file:
                packed = PackedReader(file)
                ends = np.cumsum(packed.lengths)
                begins = ends - packed.lengths
                groups = ends >> 20  # about a million ids at a time
                for own in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(groups)) + 1):
                    if len(own):
                        ids = packed.ids(int(begins[own[0]]), int(ends[own[-1]])).astype("<u4").tobytes()
                        cuts = 4 * (np.append(begins[own], ends[own[-1]]) - begins[own[0]])
                        yield pd.DataFrame({"doc_id": packed.documents[own], "start": start + begins[own],
                                            "ids": [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]})

    return (files.select("path", "start").repartition(max(1, files.count()))  # a task for each file
            .mapInPandas(read, "doc_id long, start long, ids binary"))


def token_index(docs: DataFrame, tokenizer: str, special_as_text: bool = False, most_pieces: int = _MOST_PIECES) -> DataFrame:
    """Write the token files of ``docs`` to a new folder and describe each document in them."""
    files = write_token_files(docs, new_folder(docs.sparkSession, "tokens"), tokenizer,
                              special_as_text=special_as_text, most_pieces=most_pieces)
    return read_token_files(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files.

    The tokenizer file is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    return token_index(spark.read.parquet(table_path(root, "documents")),
                       os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
