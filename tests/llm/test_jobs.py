"""Tests for the corpus jobs and pipeline on the sample corpus."""

import hashlib

import duckdb
import pytest
from pyspark.sql.functions import avg, col, count, count_if, expr

import corpus_pipeline
from playledger import cli
from playledger.llm import jobs
from playledger.llm.pii_patterns import KINDS, find_pattern_spans
from playledger.llm.tables import read_table
from playledger.sql import load_statement
from tests.llm.corpus import DOCUMENT_SCHEMA, by_id, generate_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("name", ["benchmark_overlap", "duplicate_groups"])
def test_jobs_match_reference_sql(spark, corpus_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(
            load_statement("playledger.llm", name)
        ).to_arrow_table()
    actual = getattr(jobs, name)(spark, corpus_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_pii_report_counts_and_hashes_pattern_matches(spark, corpus_dir):
    documents = by_id(read_table(spark, corpus_dir, "documents"))
    for row, document in zip(
        by_id(jobs.personal_data(spark, corpus_dir)), documents, strict=True
    ):
        spans = find_pattern_spans(document.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span.kind == kind for span in spans) for kind in KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)


def test_quality_jobs_are_accurate_on_unseen_labels(spark, corpus_dir):
    labels_df = read_table(spark, corpus_dir, "labels")
    classifier_df = jobs.quality_scores(spark, corpus_dir).filter("held_out")
    rule_based_df = jobs.quality_verdicts(spark, corpus_dir).withColumn(
        "predicted", col("kept").cast("int")
    )
    for predictions_df in (classifier_df, rule_based_df):
        is_correct = (col("predicted") == col("quality")).cast("int")
        assert (
            predictions_df.join(labels_df, "doc_id").agg(avg(is_correct)).first()[0]
            > 0.92
        )


@pytest.mark.parametrize(
    "name, table, some",
    [
        (
            "url_verdicts",
            "pages",
            "rule = 'org/' AND verdict = 'allow' AND category IS NULL",
        ),
        (
            "license_findings",
            "documents",
            "base_labels = 'mit' AND n_base = 1 AND first_word = last_word",
        ),
        (
            "language_model_scores",
            "documents",
            "held_out AND n_known < n_tokens AND score < 0",
        ),
        ("token_lengths", "documents", "over_limit AND n_tokens < n_bytes"),
    ],
)
def test_reports_preserve_input_row_count(spark, corpus_dir, name, table, some):
    row_count, match_count = (
        getattr(jobs, name)(spark, corpus_dir)
        .agg(count("*"), count_if(expr(some)))
        .first()
    )
    assert 0 < match_count < row_count == read_table(spark, corpus_dir, table).count()


@pytest.mark.parametrize(
    "job, columns",
    [
        (jobs.url_verdicts, "page_id:bigint,url:string"),
        (jobs.personal_data, "doc_id:bigint,text:string"),
        (jobs.benchmark_overlap, "doc_id:bigint,text:string"),
    ],
)
def test_map_side_jobs_prune_columns_and_use_one_udf_without_shuffle(
    spark, corpus_dir, job, columns
):
    plan = job(spark, corpus_dir)._jdf.queryExecution().executedPlan().toString()
    assert f"ReadSchema: struct<{columns}>" in plan
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_jobs_run_from_cli(spark, corpus_dir, tmp_path):
    assert (
        cli.main(
            [
                "token_lengths",
                corpus_dir,
                "--limit",
                "0",
                "--save",
                f"{tmp_path}/lengths",
            ],
            [jobs],
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/lengths").filter("NOT over_limit").isEmpty()


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The low-quality texts, duplicates, benchmark contamination and email address are synthetic.
    texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(100)}
    low_quality = {
        doc_id: generate_text(doc_id, 120).replace(" ", "$$$ ")
        for doc_id in range(100, 130)
    }
    texts |= low_quality | {
        200: texts[0],
        201: texts[1] + " Kalo.",
        202: f"{generate_text(202, 90)} {generate_text(-999, 30)}",
        203: None,
    }
    texts[2] += " Write to ann@example.org."
    documents = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    tables = {
        "documents": (documents, f"{DOCUMENT_SCHEMA}, n_chars bigint"),
        "labels": (
            [(doc_id, int(doc_id < 100)) for doc_id in range(20, 125)],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(1, generate_text(-999, 30))], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_outputs = [
        by_id(spark.read.parquet(f"{tmp_path}/out/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    clean_ids = list(range(100))
    assert [[row.doc_id for row in rows] for rows in stage_outputs] == [
        [*clean_ids, 200, 201, 202],
        [*clean_ids, 202],
        clean_ids,
        clean_ids,
    ]
    assert [row.text for row in stage_outputs[-1]] == [
        texts[doc_id].replace("ann@example.org", "[EMAIL]") for doc_id in clean_ids
    ]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[-1])
    assert [row.doc_id for row in by_id(result_df)] == clean_ids


def test_pipeline_stages_handle_empty_input(spark, corpus_dir):
    empty_df = read_table(spark, corpus_dir, "documents").limit(0)
    assert [
        stage(spark, empty_df, corpus_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
