import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm.arrays import split_words
from playledger.llm.batches import SLICE_BYTES, text_slices
from playledger.llm.hash_index import NOT_FOUND, HashIndex


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00 \né", max_size=40).map(str.encode), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts().tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_long_word_hashes_depend_on_byte_position():
    words = [b"a" * position + b"b" + b"a" * (40 - position) for position in range(41)]
    assert len(set(split_words(words).hashes())) == len(words)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_hash_index_returns_insertion_position_or_not_found(keys, probe_keys):
    index = HashIndex(len(keys))
    for batch in np.array_split(np.array(keys, np.uint64), 2):
        index.add(batch)
    expected = [
        keys.index(key) if key in keys else NOT_FOUND for key in keys + probe_keys
    ]
    assert index.find(np.array(keys + probe_keys, np.uint64)).tolist() == expected


def test_text_slices_keep_every_text_intact():
    texts = [None, "a" * (3 * SLICE_BYTES), "", *["b" * (SLICE_BYTES // 3)] * 9]
    slices = [text_slice for _, text_slice in text_slices(pa.array(texts))]
    assert sum(slices, []) == [(text or "").encode() for text in texts]
    assert len(slices) > 3
