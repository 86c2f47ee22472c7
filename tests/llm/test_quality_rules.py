from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from playledger.llm import quality_rules, quantile_sketch
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    split_on_whitespace,
)


def plain_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_brute_force(spark):
    phrase = "a b c d e f g h i "
    text_at_threshold = phrase + " ".join(map(str, range(42))) + " " + phrase
    texts = [
        *EDGE_CASE_TEXTS,
        phrase,
        phrase,
        text_at_threshold,
        text_at_threshold.replace(" 7 ", " "),
        "<#> $5\n \n \n<#> $5",
    ]
    texts += [generate_text(seed, 10 * seed, vocabulary=3) for seed in range(20)]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    rows = by_id(quality_rules.measure(documents(spark, texts)))
    assert [tuple(row[column] for column in columns) for row in rows] == list(
        map(plain_counts, texts)
    )


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.r_[np.zeros(300), np.random.default_rng(0).lognormal(0, 2, 1700)]
    rows = [("all", i % 7, float(value)) for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, part int, v double")
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["k", "part"], col("v")), ["k"]
    )
    row = quantile_sketch.quantiles(
        merged_df, ["k"], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert row["count"] == len(values)
    assert [row.low, row.middle, row.high] == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR * 1.01
    )


def test_outlier_thresholds_are_computed_per_group(strained):
    def make_tabular_text(seed):
        return generate_text(seed, 60).replace(" ", " | ")

    cases = [
        *((generate_text(seed, 60), "en", "news", True) for seed in range(240)),
        *((make_tabular_text(seed), "en", "tables", True) for seed in range(60)),
        *((make_tabular_text(seed), None, None, True) for seed in range(60)),
        (make_tabular_text(1), "en", "news", False),
        (make_tabular_text(1), "en", "too small for limits of its own", False),
        (generate_text(1, 60), "en", "too small for limits of its own", True),
        (generate_text(1, 60).upper(), "en", "news", False),
        (make_tabular_text(1).upper(), None, None, False),
    ]
    df = strained.createDataFrame(
        [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)], DOCUMENT_SCHEMA
    )
    assert [row.kept for row in by_id(quality_rules.judge_quality(df))] == [
        case[-1] for case in cases
    ]
