"""Detect benchmark passages in documents to keep evaluation data out of the training set.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Documents and
benchmark items are both normalized to words separated by single spaces, and every sliding window of
an item's words is matched against the documents with the Wu-Manber algorithm.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from playledger.llm.arrays import classify_bytes, join_texts, concat_ranges
from playledger.llm.batches import annotate
from playledger.llm.wu_manber import PatternSet
from playledger.operators.joins import join_lookup
from playledger.sources.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_BLANK, _TEXT_END = ord(" "), 0xFF
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _BLANK for byte in range(256)
).lower()
_MATCHES_SCHEMA = "n_words bigint, passages array<struct<start: bigint, end: bigint, item_id: string>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``; ``passages``, the word ranges (end exclusive) covered by each item's windows; ``n_hit``,
    the number of words in any passage; ``item_ids``, distinct and sorted as strings; and ``contaminated``.

    The benchmark's size is computed first, then it is broadcast in blocks of about ``block_bytes``. Each
    block requires one scan of the documents.

    Null and empty texts on either side have no words and never match. Duplicate items count once, and
    an item with a null id counts toward ``n_hit`` but is omitted from ``item_ids``. All documents are
    preserved, including long and duplicate ones; existing columns with the output names are overwritten.
    If the benchmark is empty, no document is flagged.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text") != "")
        .distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )

    def match_block(df: DataFrame, block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        windows = documents.sparkSession.sparkContext.broadcast(
            _ItemWindows(block_items, window_words)
        )
        return annotate(df, lambda texts: windows.value.find(texts), _MATCHES_SCHEMA)

    annotated = match_block(documents, 0)
    if num_blocks > 1:
        annotated = _add_passages(
            annotated,
            [
                match_block(documents.select("text"), block)
                for block in range(1, num_blocks)
            ],
        )
    return annotated.withColumn(
        "passages", array_sort(array_distinct("passages"))
    ).withColumns(
        {
            "n_hit": _count_covered_words(col("passages")),
            "item_ids": array_sort(array_distinct(array_compact("passages.item_id"))),
            "contaminated": size("passages") > 0,
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving the input columns."""
    annotated = find_contamination(
        documents.select(struct("*").alias("row"), "text"), benchmark, window_words
    )
    return annotated.filter(~col("contaminated")).select("row.*")


def _add_passages(annotated: DataFrame, other_scans: Sequence[DataFrame]) -> DataFrame:
    """Run the scans sequentially, materialize only their matches, and join them to ``annotated`` on the text digest."""
    digest = sha2("text", 256)
    matches = [
        materialize(
            scan.filter(size("passages") > 0).select(
                digest.alias("_digest"), "passages"
            )
        )
        for scan in other_scans
    ]
    extra_passages = (
        reduce(DataFrame.union, matches)
        .groupBy("_digest")
        .agg(flatten(collect_set("passages")).alias("_more"))
    )
    joined = join_lookup(
        annotated.withColumn("_digest", digest), extra_passages, ["_digest"]
    )
    return joined.withColumn(
        "passages", concat("passages", coalesce("_more", array()))
    ).drop("_digest", "_more")


def _count_covered_words(sorted_passages: Column) -> Column:
    def merge_passage(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc["reach"], passage["end"])
        new_words = max_end - greatest(acc["reach"], passage["start"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("bigint")
    return aggregate(
        sorted_passages, struct(zero.alias("words"), zero.alias("reach")), merge_passage
    )["words"]


class _NormalizedTexts:
    """Normalized texts in a single buffer, with one space before each word and after each text's last word.

    Word ``k`` of text ``i`` follows the space at ``blanks[first_blank[i] + k]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        terminator = bytes([_TEXT_END])
        data, _ = join_texts(
            [text.replace(terminator, b" ") for text in texts], b" ", b" " + terminator
        )
        normalized = classify_bytes(data, _NORMALIZATION_TABLE)
        keep_mask = normalized != _BLANK
        keep_mask[1:] |= normalized[:-1] != _BLANK
        keep_mask[:1] = True
        normalized = normalized[keep_mask]
        self.data = normalized.tobytes()
        self.blanks = np.flatnonzero(normalized == _BLANK)
        self.first_blank = np.append(
            0, np.searchsorted(self.blanks, np.flatnonzero(normalized == _TEXT_END))
        )
        self.word_counts = np.diff(self.first_blank) - 1


class _ItemWindows:
    """Search patterns for the sliding windows of a block of items, including the surrounding spaces."""

    def __init__(self, items: pa.Table, window_words: int):
        normalized = _NormalizedTexts(items["text"].cast(pa.binary()).to_pylist())
        widths = np.minimum(normalized.word_counts, window_words)
        window_counts = np.where(widths > 0, normalized.word_counts - widths + 1, 0)
        starts = concat_ranges(normalized.first_blank[:-1], window_counts)
        self._ids = items["item_id"].combine_chunks()
        self._widths = widths
        self._items = np.repeat(np.arange(len(items), dtype=np.int32), window_counts)
        self._patterns = PatternSet(
            normalized.data,
            normalized.blanks[starts],
            normalized.blanks[starts + widths[self._items]] + 1,
        )

    def find(self, texts: Sequence[bytes]) -> dict:
        normalized = _NormalizedTexts(texts)
        positions, window_ids = self._patterns.search(normalized.data)
        item, start, end = self._passages(
            self._items[window_ids], np.searchsorted(normalized.blanks, positions)
        )
        text_start = normalized.first_blank[
            np.searchsorted(normalized.first_blank, start, side="right") - 1
        ]
        fields = [start - text_start, end - text_start, self._ids.take(item)]
        passages = pa.StructArray.from_arrays(fields, ["start", "end", "item_id"])
        offsets = np.searchsorted(start, normalized.first_blank)
        return {
            "n_words": normalized.word_counts,
            "passages": pa.ListArray.from_arrays(offsets, passages),
        }

    def _passages(
        self, item: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge each item's overlapping or adjacent matches into passages, sorted by start position."""
        order = np.lexsort((start, item))
        item, start = item[order], start[order]
        end = start + self._widths[item]
        starts_passage = np.ones(len(item), bool)
        starts_passage[1:] = (item[1:] != item[:-1]) | (start[1:] > end[:-1])
        order = np.argsort(start[starts_passage])
        return (
            item[starts_passage][order],
            start[starts_passage][order],
            end[np.roll(starts_passage, -1)][order],
        )
