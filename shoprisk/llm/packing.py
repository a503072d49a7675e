"""Word-aligned packing of token ids (Simple-8b) and the file format built on it.

Each 64-bit word holds as many consecutive ids as fit: the low four bits select how many
there are and how many bits each has, the other sixty hold them.  Selector 0 is the escape
for an id of more than sixty bits, which follows in a word of its own.

A file holds blocks of ``BLOCK`` ids, each packed on its own, then a footer with the place
of every block and the number and length of every document.  Any id is found without
reading the ids before it, and many blocks are packed and unpacked at once.

    words of all blocks | first word of each block | id of each document |
    number of ids of each document | blocks, documents, ids | magic number

All numbers are little-endian and have 64 bits.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
MAGIC = int.from_bytes(b"s8b-ids1", "little")

# Ids in a word and bits of each, by selector.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_MOST = int(COUNTS.max())
_BITS = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.uint8)


def _selectors(blocks: np.ndarray) -> np.ndarray:
    """For each place in each block, the selector that packs most ids from there on."""
    bits = np.zeros((len(blocks), blocks.shape[1] + _MOST), np.uint8)
    # The exponent of a float64 is exact below 2**53; above it may round up, never down.
    small = len(blocks) and blocks.max() < len(_BITS)
    bits[:, :blocks.shape[1]] = _BITS[blocks] if small else np.frexp(blocks.astype(np.float64))[1]
    spans = {1: bits}
    for size in (2, 4, 8, 16, 32, 64):
        half = spans[size // 2]
        spans[size] = np.maximum(half, np.pad(half[:, size // 2:], ((0, 0), (0, size // 2))))
    # Where a selector fits, so do all after it, which hold fewer and wider ids: counting those
    # that fit gives the first.  None fits an id that needs the escape.
    fitting = np.zeros(blocks.shape, np.uint8)
    for selector in range(1, len(COUNTS)):
        count = int(COUNTS[selector])
        size = 1 << (count.bit_length() - 1)
        widest = np.maximum(spans[size][:, :blocks.shape[1]], spans[size][:, count - size:][:, :blocks.shape[1]])
        fitting += widest <= np.uint8(WIDTHS[selector])
    return (len(COUNTS) - fitting) % np.uint8(len(COUNTS))


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold ``ids``, and how many of them belong to each block of ids."""
    n = -(-len(ids) // BLOCK)
    blocks = np.zeros((n, BLOCK), np.uint64)
    blocks.reshape(-1)[:len(ids)] = ids
    selectors, first = _selectors(blocks), np.zeros((n, BLOCK), bool)
    row, at = np.arange(n), np.zeros(n, int)
    while len(row):  # one word of every block that is not through
        first[row, at] = True
        at = at + COUNTS[selectors[row, at]]
        row, at = row[at < BLOCK], at[at < BLOCK]
    place = np.flatnonzero(first)
    chosen, padded = selectors.reshape(-1)[place], np.pad(blocks, ((0, 0), (0, _MOST))).reshape(-1)
    from_row = place // BLOCK * (BLOCK + _MOST) + place % BLOCK
    words = chosen.astype(np.uint64)
    for selector in range(2, len(COUNTS)):
        own = np.flatnonzero(chosen == selector)
        begin, held = from_row[own], np.full(len(own), selector, np.uint64)
        for k in range(COUNTS[selector] if len(own) else 0):
            held |= padded[begin + k] << np.uint64(4 + k * WIDTHS[selector])
        words[own] = held
    escaped = np.flatnonzero(chosen == 0)
    words = np.insert(words, escaped + 1, blocks.reshape(-1)[place[escaped]])
    sizes = np.bincount(place // BLOCK, minlength=n) + np.bincount(place[escaped] // BLOCK, minlength=n)
    return words, sizes


def unpack(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All ids of whole blocks, given their words and the number of words of each; the last
    block may end in zeros that fill it up."""
    selectors = (words & np.uint64(15)).astype(int)
    raw = np.zeros(len(words) + 1, bool)
    for i in np.flatnonzero(selectors == 0):
        raw[i + 1] = not raw[i]  # what follows an escape is an id, whatever its low bits say
    raw = raw[:-1]
    block = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.where(raw, 0, COUNTS[selectors])
    at = np.cumsum(counts) - counts
    begin = np.cumsum(sizes) - sizes
    at += block * (BLOCK + _MOST) - at[begin][block] if len(words) else 0
    ids = np.zeros(len(sizes) * (BLOCK + _MOST), np.uint64)
    for selector in range(2, len(COUNTS)):
        own = np.flatnonzero((selectors == selector) & ~raw)
        begin, held = at[own], words[own] >> np.uint64(4)
        mask, width = np.uint64((1 << int(WIDTHS[selector])) - 1), np.uint64(WIDTHS[selector])
        for k in range(COUNTS[selector] if len(own) else 0):
            ids[begin + k] = held & mask
            held >>= width
    escaped = np.flatnonzero((selectors == 0) & ~raw)
    ids[at[escaped]] = words[escaped + 1]
    return ids.reshape(len(sizes), BLOCK + _MOST)[:, :BLOCK].reshape(-1)


class PackedWriter:
    """Writes documents' ids to an open binary file, holding back less than a block of them."""

    def __init__(self, file):
        self.file, self.rest, self.sizes = file, np.zeros(0, np.uint64), []
        self.documents, self.lengths = [], []

    def add(self, documents: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, their ids concatenated in ``ids``."""
        self.documents.append(np.asarray(documents, "<i8"))
        self.lengths.append(np.asarray(lengths, "<i8"))
        self.rest = np.concatenate((self.rest, ids))
        self._flush(len(self.rest) // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        words, sizes = pack(self.rest[:count])
        self.file.write(words.astype("<u8").tobytes())
        self.sizes.append(sizes)
        self.rest = self.rest[count:]

    def close(self) -> tuple[int, int]:
        """Finish the file; gives its number of documents and of ids."""
        self._flush(len(self.rest))
        sizes = np.concatenate([*self.sizes, np.zeros(0, int)])
        documents, lengths = (np.concatenate([*x, np.zeros(0, "<i8")]) for x in (self.documents, self.lengths))
        counts = len(documents), int(lengths.sum())
        footer = (np.cumsum(sizes) - sizes, documents, lengths, [len(sizes), *counts, MAGIC])
        self.file.write(b"".join(np.asarray(part, "<i8").tobytes() for part in footer))
        self.file.close()
        return counts


class PackedReader:
    """Reads documents' ids from a file that is open for reading at any place."""

    def __init__(self, file):
        self.file = file
        n_blocks, n_documents, self.n_ids, magic = self._numbers(file.size() // 8 - 4, 4)
        if magic != MAGIC:
            raise ValueError("not a file of packed ids")
        end = file.size() // 8 - 4 - n_blocks - 2 * n_documents
        self.begins = np.append(self._numbers(end, n_blocks), end)
        self.documents = self._numbers(end + n_blocks, n_documents)
        self.lengths = self._numbers(end + n_blocks + n_documents, n_documents)

    def _numbers(self, at: int, count: int, kind: str = "<i8") -> np.ndarray:
        self.file.seek(int(at) * 8)
        return np.frombuffer(self.file.read(int(count) * 8), kind)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` up to ``stop``, reading only the blocks that hold them."""
        if start >= stop:
            return np.zeros(0, np.uint64)
        first, last = start // BLOCK, -(-stop // BLOCK)
        begins = self.begins[first:last + 1]
        words = self._numbers(begins[0], begins[-1] - begins[0], "<u8")
        return unpack(words, np.diff(begins))[start - first * BLOCK:stop - first * BLOCK]
