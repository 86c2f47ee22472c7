"""Verify that each job with a DuckDB reference query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.resources import files

import pytest
from pyspark.errors import AnalysisException

from playledger.plans.jobs import build_warehouse
from playledger.sql import load_statement
from tests.support import assert_same_rows, run_duckdb

PACKAGES = [
    f"playledger.{name}"
    for name in ("plans", "extracts", "quality", "analytics", "incremental")
]
PACKAGE_BY_QUERY = {
    path.stem: package
    for package in PACKAGES
    for path in sorted((files(package) / "sql").iterdir())
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, strained, data_dir, awkward_dir, empty_dir):
    """Map each selected job to a future of its (actual, expected) results. Jobs are small, so they run concurrently."""
    session, input_dir = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }[request.param]

    def run_job_and_reference(name):
        job = getattr(import_module(f"{PACKAGE_BY_QUERY[name]}.jobs"), name)
        return job(session, input_dir).toArrow(), run_duckdb(
            input_dir, load_statement(PACKAGE_BY_QUERY[name], name)
        )

    tests = (
        item
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    )
    cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(5)
    yield {
        case["name"]: pool.submit(run_job_and_reference, case["name"])
        for case in cases
        if case["outcomes"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PACKAGE_BY_QUERY)
def test_job_matches_its_statement(outcomes, name):
    actual, expected = outcomes[name].result()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_jobs_on_published_warehouse_match_reference_or_raise(
    spark, awkward_dir, tmp_path
):
    def check_job_on_warehouse(name):
        try:
            result_df = getattr(import_module(f"{PACKAGE_BY_QUERY[name]}.jobs"), name)(
                spark, str(tmp_path)
            )
        except FileNotFoundError:
            return False
        except AnalysisException as error:
            assert "received_at" in str(error), name
            return False
        assert_same_rows(
            result_df,
            run_duckdb(awkward_dir, load_statement(PACKAGE_BY_QUERY[name], name)),
        )
        return True

    build_warehouse(spark, awkward_dir, str(tmp_path))
    with ThreadPoolExecutor(5) as pool:
        succeeded = dict(
            zip(PACKAGE_BY_QUERY, pool.map(check_job_on_warehouse, PACKAGE_BY_QUERY))
        )
    assert succeeded["gross_revenue"] and succeeded["conversion_funnel"]
    assert not any(
        succeeded[name]
        for name in ("missing_parent_keys", "user_key_coverage", "key_conflicts")
    )
