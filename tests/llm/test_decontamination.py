import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import decontamination
from playledger.llm.arrays import join_texts
from playledger.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    split_normalized_words,
    generate_text,
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.data(),
    st.lists(st.text("ab", min_size=1, max_size=90).map(str.encode), max_size=8),
)
def test_pattern_search_finds_every_occurrence_once(data, patterns):
    text = b"".join(
        data.draw(
            st.lists(st.sampled_from([b"a", b"b", b"c" * 40, *patterns]), max_size=30)
        )
    )
    buffer, offsets = join_texts(patterns)
    actual = np.c_[PatternSet(buffer, offsets[:-1], offsets[1:]).search(text)].tolist()
    expected = [
        [start, i]
        for start in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]
    assert sorted(actual) == expected


def reference_overlap(text, items):
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_normalized_words(item)
        ngram_size = min(10, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                matched_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 300])
def test_overlap_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    first_text = generate_text(1, 40)
    second_text = generate_text(2, 25)
    items = [(9, first_text), (10, first_text[60:]), (10, second_text), (9, first_text)]
    items += [(3, "Straße 日本語"), (None, "ONE"), (5, "?!"), (6, None)]
    words = first_text.split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 50)} {first_text.upper()} {generate_text(4, 9)}",
        ",\n-".join(words[5:15]),
        " ".join(words[5:14]),
        "x" + " ".join(words[5:15]),
        " ".join(words[:5]),
        " ".join(words[5:10]),
        f"{second_text} {second_text} {first_text}",
        EDGE_CASE_TEXTS[-1] + second_text,
    ]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    result_df = decontamination.find_contamination(
        documents(spark, texts), benchmark_df, block_bytes=block_bytes
    )
    rows = by_id(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )
    assert [tuple(row[1:]) for row in rows] == [
        reference_overlap(text, items) for text in texts
    ]


def test_empty_benchmark_drops_no_documents(spark):
    benchmark_df = spark.createDataFrame([], "item_id bigint, text string")
    assert (
        decontamination.drop_contaminated(
            documents(spark, ["a", None]), benchmark_df
        ).count()
        == 2
    )
