"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table with the encoded lengths of frequent pre-tokens. Misses are
encoded by the tokenizer and stored in a per-worker cache. Pre-tokens are never shuffled, and the
contents of the two tiers affect only performance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from playledger.llm.batches import annotate, prepare_workers, text_slices
from playledger.llm.hash_index import NOT_FOUND, HashIndex
from playledger.llm.tokenization import CachedTokenizer

TABLE_ENTRIES = 1 << 18
SAMPLE_DOCUMENTS = 10_000

_NUM_SAMPLING_TASKS = 4


@dataclass(frozen=True)
class TokenCountTable:
    """A lookup table from pre-token hash to token count."""

    index: HashIndex
    lengths: np.ndarray


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, measured over the full text without adding special tokens.

    The broadcast table holds up to ``table_entries`` of the most frequent pre-tokens in a sample of about
    ``sample_size`` documents. Null and empty texts count as 0. All rows are preserved, including duplicates
    and rows without an id. Existing output columns are overwritten, and empty input returns no rows.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer = sc.broadcast(CachedTokenizer(tokenizer_path))
    sample_df = documents.select("text").sample(
        min(1.0, sample_size / max(1, documents.count())), seed=1
    )
    lookup_table = sc.broadcast(
        build_token_count_table(sample_df, tokenizer, table_entries)
    )

    def count_batch(texts: list[bytes]) -> dict:
        pre_tokens = tokenizer.value.pre_tokens(texts)
        keys = pre_tokens.hashes()
        entries = lookup_table.value.index.find(keys)
        lengths = lookup_table.value.lengths[entries]
        misses = np.flatnonzero(entries == NOT_FOUND)
        lengths[misses] = tokenizer.value.lengths(pre_tokens, misses, keys[misses])
        return {
            "n_bytes": [len(text) for text in texts],
            "n_tokens": pre_tokens.totals(lengths),
        }

    return annotate(documents, count_batch, "n_bytes bigint, n_tokens bigint")


def build_token_count_table(
    sample_df: DataFrame, tokenizer: Broadcast, max_entries: int
) -> TokenCountTable:
    """Build the lookup table for the most frequent pre-tokens.

    A fixed number of tasks each emit up to ``max_entries`` candidates, which are merged on the driver.
    """

    def find_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                pre_tokens = tokenizer.value.pre_tokens(texts)
                keys, first_indices, counts = np.unique(
                    pre_tokens.hashes(), return_index=True, return_counts=True
                )
                lengths = tokenizer.value.lengths(pre_tokens, first_indices, keys)
                partial_counts.append(
                    pa.table(
                        {"key": keys.view(np.int64), "length": lengths, "count": counts}
                    )
                )
                if sum(map(len, partial_counts)) > 4 * max_entries:
                    partial_counts = [
                        _most_frequent(pa.concat_tables(partial_counts), max_entries)
                    ]
        if partial_counts:
            yield from _most_frequent(
                pa.concat_tables(partial_counts), max_entries
            ).to_batches()

    prepare_workers(sample_df.sparkSession)
    top_k_df = sample_df.repartition(_NUM_SAMPLING_TASKS).mapInArrow(
        find_top_k, "key bigint, length int, count bigint"
    )
    top_entries = _most_frequent(top_k_df.toArrow(), max_entries)
    # Append a sentinel length for missing keys, which the second tier resolves afterwards.
    lengths = np.append(top_entries["length"].to_numpy(), 0).astype(np.int32)
    return TokenCountTable(
        HashIndex.of(top_entries["key"].to_numpy().view(np.uint64)), lengths
    )


def _most_frequent(partial_counts: pa.Table, max_entries: int) -> pa.Table:
    totals = partial_counts.group_by(["key", "length"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return (
        totals.rename_columns({"count_sum": "count"})
        .sort_by([("count", "descending")])
        .slice(0, max_entries)
    )
