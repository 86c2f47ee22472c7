"""Quality rules with adaptive thresholds per language and source.

Long words are normal in German, and symbols are normal in source code. Each signal therefore gets a
quantile sketch per language and source, and a document fails if it is an IQR outlier within its group.
Unlike a fixed percentile cutoff, this removes nothing from a group that has no outliers.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from playledger.llm import quantile_sketch
from playledger.llm.arrays import (
    WHITE_SPACE,
    Spans,
    hash_windows,
    concat_ranges,
    split_words,
)
from playledger.llm.batches import annotate
from playledger.operators.joins import join_lookup
from playledger.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_NOT_WORD_CHARACTERS = WHITE_SPACE + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. ``min_spread`` is a floor on the IQR, since most values in a group may be equal."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.03),
    Signal("capitals", "n_capitals", "word_chars", 0.04),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
)


def judge_quality(
    documents: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = IQR_MULTIPLIER,
    min_group: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the :func:`measure` columns and the verdict for each document.

    Texts are scanned once. Null or empty text has no words and fails. A null language or source forms its
    own group. Duplicate rows are counted and evaluated individually, and thresholds are inclusive. Other
    columns are dropped, and empty input returns no rows.
    """
    metrics_df = materialize(
        measure(documents.select("doc_id", "lang", "source", "text")).drop("text")
    )
    return apply_limits(
        metrics_df, fit_limits(metrics_df, signals, fence, min_group), signals
    )


def filter_by_rules(documents: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return the documents whose id passed :func:`judge_quality`, with their columns unchanged."""
    return join_lookup(
        documents,
        verdicts_df.filter("kept").select("doc_id").distinct(),
        ["doc_id"],
        "left_semi",
    )


def measure(documents: DataFrame) -> DataFrame:
    """Add :data:`COUNT_COLUMNS`, computed over the full text, and the ``base_failed`` flag.

    ``base_failed`` marks text that is too short or too repetitive regardless of source.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an n-gram of :data:`REPEAT_WINDOW` words that recurs in the text.
    """
    counts_df = annotate(
        documents,
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    n_words = col("n_words")
    n_repeat = col("n_repeat_words")
    return counts_df.withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words),
    )


def fit_limits(
    metrics_df: DataFrame, signals: Sequence[Signal], fence: float, min_group: int
) -> DataFrame:
    """Compute a ``limits`` map from signal to ``low`` and ``high`` bounds for each ``lang`` and ``source``.

    The bounds lie ``fence`` interquartile ranges beyond the quartiles of the documents that pass the base
    rules. Groups with fewer than ``min_group`` such documents fall back to their language's merged sketches.
    """
    values = explode(
        create_map(
            *(expr for signal in signals for expr in (lit(signal.name), signal.value()))
        )
    )
    valid_df = metrics_df.filter(~col("base_failed")).select(
        "lang", "source", values.alias("signal", "value")
    )
    sketch_df = quantile_sketch.sketch(
        valid_df, ["lang", "source", "signal"], col("value")
    )
    sketch_df = materialize(
        sketch_df.withColumn("language", _null_safe_join_key("lang"))
    )

    keys = ["language", "signal"]
    group_df = quantile_sketch.quantiles(
        sketch_df, [*keys, "lang", "source"], q1=0.25, q3=0.75
    )
    language_df = quantile_sketch.quantiles(
        quantile_sketch.merge(sketch_df, keys), keys, wide_q1=0.25, wide_q3=0.75
    )
    q1, q3 = (
        when(col("count") >= min_group, col(q)).otherwise(col(f"wide_{q}"))
        for q in ("q1", "q3")
    )

    def compute_bounds(signal: Signal) -> Column:
        margin = fence * greatest(q3 - q1, lit(signal.min_spread))
        low = q1 - margin if signal.two_sided else lit(0.0)
        return when(
            col("signal") == signal.name,
            struct(low.alias("low"), (q3 + margin).alias("high")),
        )

    entry = struct("signal", coalesce(*map(compute_bounds, signals)))
    grouped = join_lookup(group_df, language_df.drop("count"), keys).groupBy(
        "lang", "source"
    )
    return grouped.agg(map_from_entries(collect_list(entry)).alias("limits"))


def apply_limits(
    metrics_df: DataFrame, limits_df: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Add ``failed_signals`` and ``kept``. Groups without limits are checked against the base rules only."""

    def flag_outlier(signal: Signal) -> Column:
        bounds = col("_limits")[signal.name]
        return when(~signal.value().between(bounds["low"], bounds["high"]), signal.name)

    join_key = _null_safe_join_key("lang", "source")
    limits_df = limits_df.select(
        join_key.alias("_group"), col("limits").alias("_limits")
    )
    joined_df = join_lookup(
        metrics_df.withColumn("_group", join_key), limits_df, ["_group"]
    )
    df = joined_df.withColumn(
        "failed_signals", array_compact(array(*map(flag_outlier, signals)))
    )
    return df.withColumn(
        "kept", ~col("base_failed") & (size("failed_signals") == 0)
    ).drop("_group", "_limits")


def _null_safe_join_key(*columns: str) -> Column:
    """Build a join key in which nulls compare equal."""
    return to_json(struct(*columns))


def _compute_text_counts(texts: list[bytes]) -> dict:
    words = split_words(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts(),
        "word_chars": [
            len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_capitals": [
            len(text) - len(text.translate(None, _CAPITALS)) for text in texts
        ],
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.totals(_in_repeated_window(words)),
    }


def _in_repeated_window(words: Spans) -> np.ndarray:
    """Return a mask of words covered by an n-gram that recurs in the same text, comparing by 64-bit hash."""
    window_counts = np.maximum(0, words.counts() - REPEAT_WINDOW + 1)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    text_ids = np.repeat(np.arange(len(window_counts), dtype=np.uint64), window_counts)
    keys = hash_windows(words.hashes(), REPEAT_WINDOW)[window_starts] + text_ids
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = window_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
