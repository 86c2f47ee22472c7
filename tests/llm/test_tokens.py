import json
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playledger.llm.jobs import COUNTING_VOCABULARY, PACKING_VOCABULARY
from playledger.llm.token_counts import count_tokens
from playledger.llm.tokenization import CachedTokenizer, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, generate_text

FRAGMENTS = [
    *"aZs7 \n\t\r\x0b\x1c\x00'.<=_",
    *"éΣİ日🙂²’\u00a0\u0085\u2003\u3000\u0301\u0338",
]
FRAGMENTS += ["ll", "  ", "<|endoftext|>"]


@cache
def both_tokenizers(name):
    return Tokenizer.from_file(tokenizer_file(name)), CachedTokenizer(
        tokenizer_file(name), cache_entries=64
    )


@pytest.mark.parametrize("name", [COUNTING_VOCABULARY, PACKING_VOCABULARY])
@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_despite_cache_overflow(name, texts):
    reference_tokenizer, cached_tokenizer = both_tokenizers(name)
    encoded = cached_tokenizer.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(
        Path(tokenizer_file(COUNTING_VOCABULARY)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="does not split"):
        CachedTokenizer(str(tmp_path / "other.json"))


@pytest.mark.parametrize("table_entries", [0, 20, 100_000])
def test_counts_match_reference_for_any_lookup_table_size(spark, table_entries):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's  over <|endoftext|>\n\n 42",
        *(generate_text(seed, 200) for seed in range(20)),
    ]
    reference_tokenizer, _ = both_tokenizers(COUNTING_VOCABULARY)
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_file(COUNTING_VOCABULARY), table_entries
    )
    non_null_texts = [text or "" for text in texts]
    expected = [
        (
            len(text.encode()),
            len(reference_tokenizer.encode(text, add_special_tokens=False)),
        )
        for text in non_null_texts
    ]
    assert [(row.n_bytes, row.n_tokens) for row in by_id(counts_df)] == expected
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
