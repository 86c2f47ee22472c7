import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, xxhash64

from playledger import settings
from playledger.incremental import jobs
from playledger.incremental.sessions import SessionFact
from playledger.session import copy_session
from playledger.sources import stored_table
from playledger.sources.catalog import SESSIONS, Sources
from playledger.sources.files import Location
from playledger.sources.stored_table import Layout, StoredTable
from tests.support import rows, write_sources


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path), "id bigint, value bigint", floor(col("id") / 10)
    )


def upsert_rows(spark, table, ids, value, batch=None):
    """Upsert rows into the table, keeping the maximum value for each id."""
    updates_df = spark.range(ids.start, ids.stop).withColumn(
        "value", lit(value).cast("bigint")
    )
    table.merge(
        updates_df,
        ["id"],
        lambda df: df.groupBy("id").agg(F.max("value").alias("value")),
        batch,
    )


def list_data_files(directory):
    return set(directory.rglob("*.parquet"))


def make_reports(spark, ids, score):
    """Build synthetic session reports with the same received_at, so deduplication keeps the highest score per id."""
    reports = [
        (session_id, 1, None, None, "WWW", None, score, datetime(2024, 1, 1))
        for session_id in ids
    ]
    return spark.createDataFrame(
        reports, f"{SESSIONS.schema}, received_at timestamp_ntz"
    )


@pytest.fixture
def row_shuffles(monkeypatch):
    """Record the input columns of each shuffle in a Parquet write, ignoring single-column (key-only) shuffles."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, *args, **options):
        df = writer._df
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        shuffles.extend(re.findall(r"\) Exchange\nInput \[\d+\]: (.*,.*)", plan))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    return shuffles


def test_merge_rewrites_only_changed_partitions(spark, table, tmp_path):
    upsert_rows(spark, table, range(25), None)
    snapshot_df = table.read()
    files_before = list_data_files(tmp_path)
    upsert_rows(spark, table, range(35), None)
    assert rows(table.read()) == [(row_id, None) for row_id in range(35)]
    assert {
        path.parent.parent.name for path in list_data_files(tmp_path) ^ files_before
    } == {"part=2", "part=3"}
    assert snapshot_df.count() == 25


def test_replayed_batch_writes_no_data(spark, table, tmp_path):
    upsert_rows(spark, table, range(30), 1, batch=0)
    files_before = list_data_files(tmp_path)
    upsert_rows(spark, table, range(30), 1)
    upsert_rows(
        spark,
        StoredTable(spark, str(tmp_path), "id bigint, value bigint", lit(0)),
        range(30),
        2,
        batch=0,
    )
    assert list_data_files(tmp_path) == files_before
    assert rows(table.read().select("value").distinct()) == [(1,)]


def test_storage_size_stays_bounded_after_many_batches(spark, table, tmp_path):
    for batch_id in range(6):
        upsert_rows(spark, table, range(20), batch_id, batch=batch_id)
    assert rows(table.read()) == [(row_id, 5) for row_id in range(20)]
    assert spark.read.parquet(str(tmp_path / "data")).count() == 2 * 20
    assert len(list(tmp_path.glob("*.json"))) == 2


def test_cleared_partition_stays_empty_and_can_be_repopulated(spark, table):
    upsert_rows(spark, table, range(12), 1)
    upsert_rows(spark, table, range(12), 2)
    table.exchange(table.read([1]), table.read([]))
    assert (table.partitions(), table.read().count()) == ([0], 10)
    upsert_rows(spark, table, range(15, 16), 3)
    assert rows(table.read([1])) == [(15, 3)]


def test_interrupted_commit_is_not_visible_to_readers(spark, table, monkeypatch):
    original_write = Location.write_text

    def fail_after_partial_write(location, text):
        original_write(location, text[:20])
        raise ConnectionError

    upsert_rows(spark, table, range(5), 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "write_text", fail_after_partial_write)
        upsert_rows(spark, table, range(3, 8), 1, batch=0)
    assert table.read().count() == 5
    upsert_rows(spark, table, range(3, 8), 1, batch=0)
    assert table.read().count() == 8


def test_id_ranges_do_not_wrap_and_sparse_ids_use_few_partitions(spark):
    def count_partitions(id_expr):
        return (
            spark.range(50_000)
            .select(id_expr.alias("id"))
            .select(Layout(1, 10).by_id("id"))
            .distinct()
            .count()
        )

    assert count_partitions(col("id")) == 5000
    assert count_partitions(xxhash64("id")) == 256


def test_existing_directory_keeps_its_initial_layout(spark, strained, tmp_path):
    initial_layout = Layout.of(strained, str(tmp_path / "old"))
    assert (
        Layout.of(spark, str(tmp_path / "old"))
        == initial_layout
        != Layout.of(spark, str(tmp_path / "new"))
    )


def test_session_fact_is_independent_of_batch_boundaries_and_replays(
    strained, awkward_dir, tmp_path
):
    sessions_df = Sources.at(strained, awkward_dir)[SESSIONS]
    reports = sessions_df.collect()
    random.Random(1).shuffle(reports)
    fact = SessionFact(strained, str(tmp_path))
    for batch in (reports[200:], reports[:200], reports[200:]):
        fact.merge(strained.createDataFrame(batch, sessions_df.schema))

    def sort_key(report):
        sort_cols = "received_at end_datetime total_score status_code channel_code start_datetime user_id".split()
        return [(report[name] is not None, report[name]) for name in sort_cols]

    latest_by_id = {
        report.play_session_id: report for report in sorted(reports, key=sort_key)
    }
    del latest_by_id[None]
    assert rows(fact.sessions.read().select(*sessions_df.columns)) == rows(
        latest_by_id.values()
    )
    null_id_reports = {report for report in reports if report.play_session_id is None}
    assert rows(fact.unidentified.read().select(*sessions_df.columns)) == rows(
        null_id_reports
    )


def test_merge_shuffles_once_to_deduplicate_and_once_to_write(
    strained, tmp_path, row_shuffles
):
    fact = SessionFact(strained, str(tmp_path))
    fact.merge(make_reports(strained, range(120), 1))
    for expected_shuffles in (
        2,
        1,
    ):  # The second iteration replays the batch, so nothing is written.
        row_shuffles.clear()
        files_before = list_data_files(tmp_path)
        fact._merge_latest(
            make_reports(strained, range(90, 160), 2).withColumn(
                "duration_seconds", lit(None)
            )
        )
        assert len(row_shuffles) == expected_shuffles
    assert list_data_files(tmp_path) == files_before
    scores_df = fact.sessions.read().select("play_session_id", "total_score")
    assert rows(scores_df) == [
        (session_id, 1 if session_id < 90 else 2) for session_id in range(160)
    ]


def test_large_files_are_rewritten_without_shuffle(
    strained, tmp_path, row_shuffles, monkeypatch
):
    monkeypatch.setattr(stored_table, "_SMALL_FILE_BYTES", 1, raising=False)
    table = StoredTable(
        strained, str(tmp_path), "id bigint, value bigint", floor(col("id") / 10)
    )
    upsert_rows(strained, table, range(25), None)
    row_shuffles.clear()
    upsert_rows(strained, table, range(15, 35), 1)
    assert (
        len(row_shuffles) == 3
    )  # One shuffle each to find, aggregate and compare the affected rows.
    assert rows(table.read()) == [
        (row_id, None if row_id < 15 else 1) for row_id in range(35)
    ]


@pytest.mark.parametrize("lookup_bytes", [0, 1 << 20])
def test_corrections_rewrite_only_affected_partitions_as_single_files(
    strained, tmp_path, lookup_bytes
):
    session = copy_session(strained, {settings.LOOKUP_BYTES: str(lookup_bytes)})
    fact = SessionFact(session, str(tmp_path))
    fact.merge(make_reports(session, range(120), 1))
    files_before = list_data_files(tmp_path)
    fact.merge(
        make_reports(session, range(10, 60), None).union(
            make_reports(session, range(90, 130), 2)
        )
    )
    assert sorted(
        path.parent.parent.name for path in list_data_files(tmp_path) ^ files_before
    ) == ["part=1", "part=2"]
    assert fact.sessions._latest().row_counts == {"0": 50, "1": 50, "2": 30}
    scores_df = fact.sessions.read().select("play_session_id", "total_score")
    assert rows(scores_df) == [
        (session_id, 1 if session_id < 90 else 2) for session_id in range(130)
    ]


def test_upsert_job_merges_into_existing_table(spark, awkward_dir, tmp_path):
    cutoff = date(2024, 7, 1)
    partial_rows = rows(
        jobs.upsert_fact_sessions(spark, awkward_dir, str(tmp_path), since=cutoff)
    )
    merged_rows = rows(
        jobs.upsert_fact_sessions(spark, awkward_dir, str(tmp_path), until=cutoff)
    )
    assert (
        partial_rows
        != merged_rows
        == rows(jobs.upsert_fact_sessions(spark, awkward_dir))
    )


def test_backfill_is_idempotent_and_preserves_unaffected_days(
    strained, awkward_dir, tmp_path
):
    first_result = rows(
        jobs.backfill_late_sessions(
            strained, awkward_dir, str(tmp_path), date(2025, 4, 8)
        )
    )
    files_before = set(tmp_path.rglob("*"))
    assert (
        rows(
            jobs.backfill_late_sessions(
                strained, awkward_dir, str(tmp_path), date(2025, 4, 8)
            )
        )
        == first_result
    )
    assert set(tmp_path.rglob("*")) == files_before
    count_changed = [
        count != previous_count for _, _, count, _, previous_count in first_result
    ]
    assert any(count_changed) and not all(count_changed)


def test_second_backfill_counts_new_rows_regardless_of_arrival_time(strained, tmp_path):
    def make_session(session_id, start, received_at):
        return (session_id, session_id % 2, start, None, None, None, None, received_at)

    last_arrival = datetime(2025, 2, 1)
    out_dir = tmp_path / "out"
    old_rows = [
        make_session(1, "2024-01-05", datetime(2024, 1, 5)),
        make_session(2, "2024-09-01", last_arrival),
    ]
    arrivals = (datetime(2024, 9, 1), last_arrival, datetime(2025, 3, 1))
    new_rows = [
        make_session(session_id, "2024-09-01", arrival)
        for session_id, arrival in enumerate(arrivals, 3)
    ]
    jobs.backfill_late_sessions(
        strained,
        write_sources(tmp_path / "earlier", user_play_session=old_rows),
        str(out_dir),
    )
    files_before = list_data_files(out_dir / "daily_summary")
    combined_dir = write_sources(
        tmp_path / "both", user_play_session=old_rows + new_rows
    )
    assert rows(jobs.backfill_late_sessions(strained, combined_dir, str(out_dir))) == [
        (date(2024, 1, 5), "Unknown", 1, 1, 1),
        (date(2024, 9, 1), "Unknown", 4, 2, 1),
    ]
    assert len(list_data_files(out_dir / "daily_summary") ^ files_before) == 1
