"""Test that every operator returns its documented result for empty input, edge-case rows and column name conflicts."""

import pytest
from pyspark.sql.functions import col, lit

from playledger.llm import (
    decontamination,
    jobs,
    near_duplicates,
    packing,
    pii,
    quality_classifier,
    quality_rules,
)
from playledger.llm.language_model import score_texts
from playledger.llm.licenses import scan_licenses
from playledger.llm.token_counts import count_tokens
from playledger.llm.tokenization import tokenizer_file
from playledger.llm.url_filter import classify_urls
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text

DUPLICATE_ROW = (2, generate_text(1, 30), "en", "web")
ROWS = [
    (0, None, None, None),
    (1, "", "en", None),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (None, generate_text(2, 30), None, "web"),
]
CONFLICTING_COLUMNS = (
    "spans score kept row n_words n_tokens n_bytes start length ids group host path rule verdict passages "
    "contaminated training component_id signature words labels token quality redacted"
).split()


def _make_benchmark(df):
    items = [(1, "absent words"), (None, None), (2, "")]
    return df.sparkSession.createDataFrame(items, "item_id bigint, text string")


def _train_model(df):
    labels_df = df.sparkSession.createDataFrame(
        [(2, 1), (0, 0), (1, None), (None, 1)], "doc_id bigint, quality int"
    )
    return quality_classifier.train_classifier(df, labels_df)


# Each operator and its expected output for null or empty text.
REPORTS = {
    "pii": (pii.find_personal_data, {"spans": []}),
    "rules": (
        quality_rules.judge_quality,
        {"n_words": 0, "base_failed": True, "kept": False},
    ),
    "urls": (
        lambda df: classify_urls(df.withColumnRenamed("text", "url")),
        {"host": "", "path": "", "rule": None, "verdict": "allow"},
    ),
    "decontamination": (
        lambda df: decontamination.find_contamination(df, _make_benchmark(df)),
        {"n_words": 0, "n_hit": 0, "item_ids": [], "contaminated": False},
    ),
    "classifier": (
        lambda df: quality_classifier.score_quality(df, _train_model(df)),
        {"score": 0.0},
    ),
    "packing": (
        lambda df: packing.pack_documents(
            df, tokenizer_file(jobs.PACKING_VOCABULARY), 2
        ),
        {"start": 0, "length": 1, "doc_tokens": 1, "ids": b"\x02\0\0\0"},
    ),
    "licenses": (scan_licenses, {"n_words": 0, "labels": [], "score": 0.0}),
    "duplicates": (
        near_duplicates.find_near_duplicates,
        {"n_shingles": 0, "kept": True},
    ),
    "language model": (
        lambda df: score_texts(df, col("doc_id") > 0, 1),
        {"n_tokens": 1, "n_known": 1},
    ),
    "token counts": (
        lambda df: count_tokens(df, tokenizer_file(jobs.COUNTING_VOCABULARY)),
        {"n_bytes": 0, "n_tokens": 0},
    ),
}

# Each filter and the non-null document IDs it is expected to keep.
FILTERS = {
    "pii": (pii.redact_personal_data, [0, 1, 2, 2]),
    "rules": (
        lambda df: quality_rules.filter_by_rules(df, quality_rules.judge_quality(df)),
        [2, 2],
    ),
    "decontamination": (
        lambda df: decontamination.drop_contaminated(df, _make_benchmark(df)),
        [0, 1, 2, 2],
    ),
    "classifier": (
        lambda df: quality_classifier.filter_by_quality_score(df, _train_model(df)),
        [2, 2],
    ),
    "duplicates": (near_duplicates.drop_near_duplicates, [0, 1, 2]),
}


@pytest.fixture(scope="module")
def odd_table(spark):
    return (
        spark.createDataFrame(ROWS, DOCUMENT_SCHEMA)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    )


@pytest.mark.parametrize("name", REPORTS)
def test_returns_one_result_per_edge_case_row(odd_table, name):
    operator, expected = REPORTS[name]
    result_df = operator(odd_table)
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert sorted(map(str, (row.doc_id for row in rows))) == [
        "0",
        "1",
        "2",
        "2",
        "None",
    ]
    assert [
        {column: row[column] for column in expected}
        for row in rows
        if row.doc_id in (0, 1)
    ] == [expected] * 2


@pytest.mark.parametrize("name", REPORTS)
def test_empty_input_returns_empty_result(spark, name):
    operator, expected = REPORTS[name]
    result_df = operator(spark.createDataFrame([], DOCUMENT_SCHEMA).coalesce(1))
    assert result_df.collect() == []
    assert set(expected) <= set(result_df.columns)


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_input_rows_unchanged(odd_table, name):
    operator, expected_ids = FILTERS[name]
    result_df = operator(odd_table)
    rows = result_df.collect()
    assert result_df.dtypes == odd_table.dtypes
    assert set(rows) <= set(odd_table.collect())
    assert sorted(row.doc_id for row in rows if row.doc_id is not None) == expected_ids
