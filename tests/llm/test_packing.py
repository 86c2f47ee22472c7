import zlib
from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playledger.llm import packing
from playledger.llm.jobs import PACKING_VOCABULARY
from playledger.llm.tokenization import tokenizer_file
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text


def test_differencing_matches_hand_computed_loads():
    assert [
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 2)
    ] == [16, 14]
    assert [
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 3)
    ] == [11, 11, 8]


def test_window_count_increases_until_all_chunks_fit():
    assert [load for load, _ in packing.fit_windows([6, 6, 6], 10)] == [6, 6, 6]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_each_chunk_is_assigned_to_one_window_within_capacity(lengths):
    windows = packing.fit_windows(lengths, 50)
    assert sorted(
        index for _, chunk_indices in windows for index in chunk_indices
    ) == list(range(len(lengths)))
    assert all(
        load == sum(lengths[index] for index in chunk_indices) <= 50
        for load, chunk_indices in windows
    )


def test_padding_is_low_for_typical_lengths():
    lengths = np.minimum(
        4096, np.random.default_rng(0).lognormal(6.3, 1, 2000).astype(int) + 1
    ).tolist()
    assert sum(lengths) / (4096 * len(packing.fit_windows(lengths, 4096))) > 0.99


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, Random(seed).randrange(300)) for seed in range(150)),
    ]
    path = tokenizer_file(PACKING_VOCABULARY)
    capacity = 512
    packed_df = packing.pack_documents(
        documents(spark, texts), path, 2, capacity, group_pieces=400
    ).cache()
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 7, capacity).collect()
    }
    packed_df.unpersist()

    restored_ids = [[] for _ in texts]
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert (chunk.start, chunk.ids_crc32) == (
            len(restored_ids[chunk.doc_id]),
            zlib.crc32(ids),
        )
        restored_ids[chunk.doc_id] += ids.tolist()
    tokenizer = Tokenizer.from_file(path)
    assert restored_ids == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert all(chunk.doc_tokens == len(restored_ids[chunk.doc_id]) for chunk in chunks)

    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    for sequence_id, sequence_chunks in groupby(
        sorted_chunks, key=lambda chunk: chunk.sequence_id
    ):
        offsets, lengths = zip(
            *((chunk.offset, chunk.length) for chunk in sequence_chunks)
        )
        size = sum(lengths)
        ids = np.frombuffer(sequences[sequence_id].ids, "<u4")
        assert [*offsets, size] == [0, *accumulate(lengths)] and size <= capacity
        assert ids[size:].tolist() == (
            [] if size.bit_count() == 1 else [7] * (capacity - size)
        )


def test_layout_is_independent_of_partitioning(spark):
    texts = [generate_text(seed, seed % 5 * 10) for seed in range(80)]
    path = tokenizer_file(PACKING_VOCABULARY)
    layouts = (
        packing.pack_documents(
            documents(spark, texts, num_partitions), path, 2, 256, keep_ids=False
        )
        for num_partitions in (1, 4)
    )
    first, second = (sorted(layout.collect()) for layout in layouts)
    assert first == second


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_does_not_skew_groups(spark, doc_id):
    rows = [(doc_id, generate_text(0, 5), "en", "web")] * 600 + [
        (100 + n, generate_text(n, 5), "en", "web") for n in range(600)
    ]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    path = tokenizer_file(PACKING_VOCABULARY)
    chunks = packing.pack_documents(
        df, path, 2, 256, keep_ids=False, group_pieces=50
    ).collect()
    assert Counter(chunk.doc_id for chunk in chunks) == Counter(row[0] for row in rows)
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(rows)
    assert (
        max(
            Counter(
                chunk.sequence_id // packing.SEQUENCES_PER_GROUP for chunk in chunks
            ).values()
        )
        <= 2 * 50
    )
