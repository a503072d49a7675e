"""Round trips of packed ids, with every width, escapes and odd lengths."""

import io

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoprisk.llm.packing import BLOCK, PackedReader, PackedWriter, pack, unpack


class File(io.BytesIO):
    def size(self):
        return len(self.getbuffer())

    def close(self):
        pass


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1),
                          st.sampled_from([2**60 - 1, 2**60, 2**53 - 1, 16, 32])), max_size=700))
def test_ids_come_back(ids):
    words, sizes = pack(np.array(ids, np.uint64))
    assert unpack(words, sizes)[:len(ids)].tolist() == ids


@pytest.mark.parametrize("width", range(54))
def test_small_ids_take_few_words(width):
    words, _ = pack(np.full(BLOCK, (1 << width) - 1, np.uint64))
    assert len(words) <= -(-BLOCK // (60 // max(width, 1))) if width <= 30 else len(words) == BLOCK


@given(st.lists(st.lists(st.integers(0, 2**61), max_size=600), max_size=8))
def test_documents_come_back_from_any_place(documents):
    writer = PackedWriter(file := File())
    for i, ids in enumerate(documents):
        writer.add([i - 3], [len(ids)], np.array(ids, np.uint64))
    assert writer.close() == (len(documents), sum(map(len, documents)))
    reader = PackedReader(file)
    assert reader.documents.tolist() == [i - 3 for i in range(len(documents))]
    ends = np.cumsum(reader.lengths)
    for ids, end in zip(documents, ends.tolist()):
        assert reader.ids(end - len(ids), end).tolist() == ids


def test_another_file_is_refused():
    with pytest.raises(ValueError):
        PackedReader(File(bytes(80)))
