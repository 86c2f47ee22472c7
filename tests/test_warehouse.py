"""End-to-end build tests, from hand-written CSV files to an audited warehouse."""

import csv
import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from playledger import cli
from playledger.analytics.jobs import revenue_by_channel
from playledger.plans import build, jobs, star
from playledger.plans.audit import audit
from playledger.quality.jobs import load_source_catalog
from playledger.sources.catalog import Sources
from playledger.sources.warehouse import Warehouse
from tests.support import rows

# All names, addresses and card numbers are synthetic.
EXTRACTS = {
    "user.csv": "User ID,IP Address,Social/Media Handle,email\n"
    '3,192.0.2.3,"two\nlines",""\n1,192.0.2.1,NA,a@mail.test\n',
    "user_registration.csv": "user_registration_id,user_id,username,email,first_name,last_name\n"
    + '10,1,ash,a@mail.test,Ash,"O\'Neil, ""Jr"""\n' * 2,
    "user_plan.csv": "user_registration_id,payment_detail_id,plan_id,start_date,end_date\n"
    "10,20,1,2024-12-11T00:00:00.000-06:00,9999-01-01T00:00:00.000-06:00\n"
    "10,20,2.0,3/31/2024,2024-10-06\n",
    "user_payment_detail.csv": "payment_detail_id,payment_method_code,payment_method_value,payment_method_expiry\n"
    "20,CARD,000011112222,12/26\n",
    "user_play_session.csv": "play_session_id,user_id,start_datetime,end_datetime,"
    "channel_code,status_code,total_score\n"
    "1,1,2024-03-10 01:59,2024-03-10 02:30,WEB,OK,5\n"
    "2,2,2024-03-11,,APP,OK,1e3\n"
    "3,2,2024-03-12,2024-03-12,APP,OK,\n",
    "plan.csv": "plan_id,Frequency Code,cost_amount\n1,M,$3.00\n2,O,20\n",
    "plan_payment_frequency.csv": "payment_frequency_code,english_description,french_description\n"
    "M,Monthly,Mensuel\nO,Onetime,Une fois\n",
    "channel_code.csv": "code,english_description,french_description\n"
    "WEB,Browser,Navigateur\nAPP,Phone app,Téléphone\n",
    "status_code.csv": "play_session_status_code,english_description,french_description\nOK,Done,Terminée\n",
}


def write_extracts(directory, **overrides):
    directory.mkdir()
    for name, text in (
        EXTRACTS | {f"{name}.csv": text for name, text in overrides.items()}
    ).items():
        if text is not None:
            (directory / name).write_text(text, encoding="utf-8")
    return str(directory)


def read_csv_records(directory):
    """Read a published CSV table's records in stored order, using a parser independent of Spark."""
    records = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += list(csv.reader(csv_file))[1:]
    return records


def read_file_contents(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("build")
    manifest = jobs.build_warehouse(
        spark, write_extracts(root / "raw"), str(root / "warehouse")
    ).collect()
    return root / "warehouse", manifest


def test_manifest_reports_row_counts_per_format_and_revenue(built):
    warehouse_dir, manifest = built
    counts = {(row.table_name, row.format): row.row_count for row in manifest}
    assert len(counts) == 22
    assert counts["dim_user", "csv"] == counts["dim_user", "parquet"] == 3
    assert counts["dim_user_registration", "csv"] == 1
    assert counts["dq_results", "parquet"] == 23
    assert all((warehouse_dir / row.path).is_dir() for row in manifest)
    assert [row.gross_revenue for row in manifest] == [
        pytest.approx(20 + 3 * 12 * 20 / 366)
    ] * 22


def test_published_csv_has_expected_order_and_values(built):
    csv_dir = built[0] / "csv"
    assert read_csv_records(csv_dir / "dim_user") == [
        ["1", "192.0.2.1", "", "a@mail.test"],
        ["2", "", "", ""],
        ["3", "192.0.2.3", "two\nlines", ""],
    ]
    assert read_csv_records(csv_dir / "insight_sessions_by_channel") == [
        ["Mobile App", "2"],
        ["Online", "1"],
    ]
    assert read_csv_records(csv_dir / "fact_payment_detail") == [
        ["20", "CARD", "000011112222", "2026-12-01 00:00:00.000000"]
    ]
    report = read_csv_records(csv_dir / "dq_results")
    assert report[0] == ["dim_user: user_id not null", "PASS", "null_count=0"]
    assert report[-1] == [
        "fact_play_session: start_datetime <= end_datetime",
        "PASS",
        "violations=0",
    ]


def test_warehouse_is_valid_input_for_reports_but_not_builds(spark, built, tmp_path):
    warehouse_dir = str(built[0])
    raw_dir = write_extracts(tmp_path / "raw")
    assert rows(revenue_by_channel(spark, warehouse_dir)) == rows(
        revenue_by_channel(spark, raw_dir)
    )
    with pytest.raises(FileNotFoundError):
        jobs.build_warehouse(spark, warehouse_dir, warehouse_dir)


@pytest.mark.parametrize("header_end, record_end", [("\r\n", "\n"), ("\n", "\r\n")])
def test_mixed_line_endings_do_not_affect_build_or_catalog(
    spark, built, tmp_path, header_end, record_end
):
    header, *records = EXTRACTS["user_play_session.csv"].splitlines()
    raw_dir = write_extracts(
        tmp_path / "raw",
        user_play_session=header + header_end + record_end.join([*records, ""]),
    )
    assert rows(jobs.build_warehouse(spark, raw_dir, str(tmp_path / "out"))) == rows(
        built[1]
    )
    assert read_csv_records(tmp_path / "out/csv/fact_play_session") == read_csv_records(
        built[0] / "csv/fact_play_session"
    )
    assert ("user_play_session", "total_score", "integer", 3, 1, 2) in rows(
        load_source_catalog(spark, raw_dir)
    )


@pytest.mark.parametrize("job", [jobs.sessions_by_channel, jobs.describe_sessions])
def test_job_fails_on_conflicting_channel_rows(spark, tmp_path, job):
    raw_dir = write_extracts(
        tmp_path / "raw",
        channel_code=EXTRACTS["channel_code.csv"] + "WEB,Browser,Fureteur\n",
    )
    with pytest.raises(Exception, match="Differing rows for channel_code WEB"):
        job(spark, raw_dir).collect()


def test_dim_user_is_sorted_across_part_files(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    jobs.dim_user(session, awkward_dir, str(tmp_path))
    files = sorted((tmp_path / "parquet/dim_user").glob("*.parquet"))
    ids = [
        user_id
        for path in files
        for user_id in pq.read_table(path)["user_id"].to_pylist()
    ]
    assert len(files) > 1
    assert (
        ids
        == sorted(ids)
        == [int(record[0]) for record in read_csv_records(tmp_path / "csv/dim_user")]
    )


def test_audit_passes_on_clean_warehouse_without_modifying_it(spark, built):
    before = read_file_contents(built[0])
    assert cli.main(["audit_warehouse", str(built[0])]) == 0
    assert read_file_contents(built[0]) == before


def test_failed_checks_are_published_and_reported_by_audit(spark, tmp_path):
    orphans = EXTRACTS["user_plan.csv"] + "10,20,77,,\n10,20,77,,\n10,20,,,\n"
    jobs.build_warehouse(
        spark,
        write_extracts(tmp_path / "raw", user_plan=orphans),
        str(tmp_path / "out"),
    )
    findings = audit(Warehouse(spark, tmp_path / "out"))
    assert rows(findings.tests.filter("NOT passed")) == [
        ("dq_all_pass", 2, False),
        ("fk_fact_user_plan_plan", 3, False),
    ]
    assert rows(findings.missing_keys) == [
        ("fk_fact_user_plan_plan", 77, 2),
        ("fk_fact_user_plan_plan", None, 1),
    ]
    assert rows(findings.failed_checks.select("detail")) == [
        ("missing_keys_count=1",),
        ("null_count=1",),
    ]
    assert cli.main(["audit_warehouse", str(tmp_path / "out")]) == 1


def test_rerun_recovers_from_interrupted_build(spark, built, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, shutil.copytree(built[0], tmp_path / "warehouse"))
    expected_counts = rows(build.count_keys(warehouse))
    build.publish_tables(Sources.at(spark, awkward_dir), warehouse, star.DIMENSIONS)
    assert rows(build.count_keys(warehouse)) != expected_counts
    assert rows(
        jobs.build_warehouse(spark, write_extracts(tmp_path / "raw"), warehouse.folder)
    ) == rows(built[1])
    assert rows(build.count_keys(warehouse)) == expected_counts


def test_build_fails_on_missing_source_before_writing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="user_payment_detail"):
        jobs.build_warehouse(
            spark,
            write_extracts(tmp_path / "raw", user_payment_detail=None),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_audit_error_includes_missing_table_name(spark, built, tmp_path):
    incomplete_dir = shutil.copytree(
        built[0], tmp_path / "warehouse", ignore=shutil.ignore_patterns("dim_plan")
    )
    with pytest.raises(FileNotFoundError, match="dim_plan"):
        audit(Warehouse(spark, incomplete_dir))


@pytest.mark.parametrize("blocked", ["csv", "parquet"])
def test_publish_propagates_write_errors(spark, tmp_path, blocked):
    (tmp_path / blocked).write_text("a file where a folder should be")
    with pytest.raises(Exception, match="(?i)not a directory|mkdirs"):
        Warehouse(spark, tmp_path).publish("numbers", spark.range(3))


def test_build_shortens_timestamps_only_for_selected_tables(spark, built, tmp_path):
    raw_dir = write_extracts(tmp_path / "raw")
    out_dir = tmp_path / "out"
    assert (
        cli.main(
            [
                "build_warehouse",
                raw_dir,
                str(out_dir),
                "--short-times",
                "fact_user_plan",
            ]
        )
        == 0
    )
    assert [
        record[3:] for record in read_csv_records(out_dir / "csv/fact_user_plan")
    ] == [
        ["2024-12-11", ""],
        ["2024-03-31", "2024-10-06"],
    ]
    assert read_csv_records(out_dir / "csv/fact_payment_detail") == read_csv_records(
        built[0] / "csv/fact_payment_detail"
    )


def test_timestamp_columns_use_shortest_lossless_format(spark, tmp_path):
    midnight = datetime(2024, 3, 10)
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        dst_gap_time.replace(microsecond=micros) for micros in (0, 500_000, 100)
    ]
    schema = ", ".join(f"{name} timestamp_ntz" for name in "abcde")
    df = spark.createDataFrame(
        [(None, *[midnight] * 4), (None, midnight, *timestamps)], schema
    )
    Warehouse(spark, tmp_path, short_times=["times"]).publish("times", df)
    records = read_csv_records(tmp_path / "csv/times")
    assert sorted(
        [text.removeprefix("2024-03-") for text in record] for record in records
    ) == [
        ["", "10", "10 00:00:00", "10 00:00:00.000", "10 00:00:00.000000"],
        ["", "10", "10 02:30:00", "10 02:30:00.500", "10 02:30:00.000100"],
    ]


def test_catalog_profiles_all_columns_even_for_header_only_file(spark, tmp_path):
    header_only = EXTRACTS["status_code.csv"].splitlines()[0]
    raw_dir = write_extracts(tmp_path / "raw", status_code=header_only)
    profile = {row[:2]: row[2:] for row in rows(load_source_catalog(spark, raw_dir))}
    assert len(profile) == 38
    assert profile["user_plan", "end_date"] == ("time", 2, 1, 1)
    assert profile["user_play_session", "user_id"] == ("integer", 3, 0, 2)
    assert profile["plan_price", "cost_amount"] == ("money", 2, 0, 2)
    assert profile["status_code", "status_code"] == ("text", 0, 0, 0)


def test_cli_passes_options_and_saves_result(spark, tmp_path):
    raw_dir = write_extracts(tmp_path / "raw")
    out_dir = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "revenue_by_payment_method",
                raw_dir,
                "--years",
                "2023",
                "2025",
                "--save",
                out_dir,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(out_dir)) == [
        ("CARD", 2023, 0, 0),
        ("CARD", 2025, 1, pytest.approx(36 * 364 / 365)),
    ]


def test_reconcile_detects_missing_stale_and_duplicate_rows_without_modifying_warehouse(
    spark, built, tmp_path
):
    warehouse = Warehouse(
        spark,
        shutil.copytree(built[0], tmp_path / "warehouse"),
        short_times=["fact_user_plan"],
    )
    subscriptions = warehouse.read("fact_user_plan")
    warehouse.publish_csv(
        "fact_user_plan", subscriptions.union(subscriptions.filter("plan_id = 1"))
    )
    before = read_file_contents(tmp_path / "warehouse")
    corrected = EXTRACTS["user_play_session.csv"].replace("1e3", "999") + ",9,,,,,\n"
    raw_dir = write_extracts(tmp_path / "raw", user_play_session=corrected)

    totals = rows(
        jobs.reconcile_warehouse(
            spark, raw_dir, warehouse.folder, str(tmp_path / "out")
        )
    )
    assert len(totals) == 18
    assert [row for row in totals if row[4] or row[5]] == [
        *(("dim_user", fmt, 4, 3, 1, 0, 1) for fmt in ("csv", "parquet")),
        *(("fact_play_session", fmt, 4, 3, 2, 1, 1) for fmt in ("csv", "parquet")),
        ("fact_user_plan", "csv", 2, 3, 0, 1, 1),
    ]
    diff_df = spark.read.parquet(
        str(tmp_path / "out/differences/fact_play_session")
    ).filter("format = 'csv'")
    assert rows(diff_df.select("total_score", "missing", "surplus")) == [
        (999, 1, 0),
        (1000, 0, 1),
        (None, 1, 0),
    ]
    assert read_file_contents(tmp_path / "warehouse") == before
    with pytest.raises(FileNotFoundError, match="dim_user is not published as csv"):
        jobs.reconcile_warehouse(spark, raw_dir, raw_dir)


def test_erasure_recovers_from_failure_and_is_idempotent(spark, tmp_path, monkeypatch):
    def truncate_then_fail(warehouse, name, table, **_):
        table.limit(0).write.parquet(warehouse.path(name, "parquet"), mode="overwrite")
        raise ConnectionError

    ended_plans = EXTRACTS["user_plan.csv"].replace("9999-01-01", "2025-01-01")
    warehouse_dir = tmp_path / "warehouse"
    cutoff = date(2025, 1, 2)
    jobs.build_warehouse(
        spark,
        write_extracts(tmp_path / "raw", user_plan=ended_plans),
        str(warehouse_dir),
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "publish", truncate_then_fail)
        jobs.erase_lapsed_players(spark, str(warehouse_dir), cutoff)

    report = rows(
        jobs.erase_lapsed_players(
            spark, str(warehouse_dir), cutoff, str(tmp_path / "out")
        )
    )
    assert rows(spark.read.parquet(str(tmp_path / "out/lapsed_players"))) == [
        (1,),
        (2,),
    ]
    for fmt in ("csv", "parquet"):
        assert [row[2:] for row in report if row[1] == fmt] == [
            (1, 1, 0),
            (2, 1, 0),
            (3, 1, 2),
            (10, 1, 0),
            (20, 1, 0),
        ]
    snapshot = read_file_contents(warehouse_dir)
    assert not any(
        value in content
        for content in snapshot.values()
        for value in (b"a@mail.test", b"000011112222")
    )
    assert rows(jobs.erase_lapsed_players(spark, str(warehouse_dir), cutoff)) == report
    assert read_file_contents(warehouse_dir) == snapshot
