import random
from datetime import datetime
from pathlib import Path

import pytest

from playledger import settings
from playledger.functions.kinds import Kind
from playledger.operators.columns import (
    normalize_headers,
    resolve_column_aliases,
    cast_columns,
)
from playledger.plans import star
from playledger.sources.catalog import SESSIONS, STATUSES, read_table
from playledger.sources.csv import (
    infer_types,
    load_csv,
    read_csv,
    read_written_csv,
    write_csv,
)
from playledger.sources.scratch import scratch_dir, scratch_scope
from tests.support import rows


def test_renames_first_matching_alias_to_canonical_name(spark):
    df = spark.createDataFrame([], "code string, play_session_status_code string")
    assert resolve_column_aliases(df, STATUSES.aliases).columns == [
        "code",
        "status_code",
    ]


def test_ignores_aliases_when_canonical_column_exists(spark):
    df = spark.createDataFrame([], "code string, status_code string")
    assert resolve_column_aliases(df, STATUSES.aliases).columns == [
        "code",
        "status_code",
    ]


def test_rejects_duplicate_normalized_headers(spark):
    with pytest.raises(ValueError, match="user_id"):
        normalize_headers(spark.createDataFrame([], "user_id string, `User ID` string"))


def test_declared_kind_overrides_name_based_inference(spark):
    df = spark.createDataFrame(
        [("someone", "3/5/2024")], "updated_by string, `due.{date}` string"
    )
    assert rows(cast_columns(df)) == [(None, datetime(2024, 3, 5))]
    assert rows(cast_columns(df, {"updated_by": Kind.TEXT})) == [
        ("someone", datetime(2024, 3, 5))
    ]


def test_conform_selects_available_columns_in_declared_order(spark):
    raw_df = spark.createDataFrame(
        [("x", "NA", "3.0")], ["client.version", "Status-Code", " User ID"]
    )
    sessions = star.with_duration(SESSIONS.conform(raw_df))
    assert sessions.dtypes == [("user_id", "bigint"), ("status_code", "string")]
    assert rows(sessions) == [(3, None)]


def test_dim_user_keeps_available_profile_columns(spark):
    profiles = spark.createDataFrame(
        [(1, "192.0.2.1"), (None, "192.0.2.2")], "user_id long, ip_address string"
    )
    without_ids = spark.createDataFrame([("name",)], "username string")
    sessions = spark.createDataFrame([(1,), (2,), (2,), (None,)], "user_id long")
    assert rows(star.dim_user(profiles, without_ids, sessions)) == [
        (1, "192.0.2.1", None, None),
        (2, None, None, None),
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [None, " x ", "a,b", '"', '""', '\\"', "\\", "a\nb", "a\r\nb", "\r"]
    texts += ["#x", "\ufeffx", "é🦊", '\0",', "y" * 100_000]
    df = spark.createDataFrame(
        [
            (text, n, datetime(2024, 3, 10, 2, 30, 0, n), text)
            for n, text in enumerate(texts)
        ],
        "first string, n bigint, at timestamp_ntz, last string",
    )
    write_csv(df, str(tmp_path / "table"))
    assert rows(read_written_csv(spark, str(tmp_path / "table"), df.schema)) == rows(df)


def test_read_csv_accepts_crlf_and_bom(spark, tmp_path):
    (tmp_path / "file.csv").write_bytes('\ufeffa,b\r\n1,"x"\r\n2\r\n'.encode())
    df = read_csv(spark, str(tmp_path / "file.csv"))
    assert (df.columns, rows(df)) == (["a", "b"], [("1", "x"), ("2", None)])


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="does not conform"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "record_ends",
    [["\n"], ["\r\n"], ["\n", "\r\n", "\r\n\r\n"]],
    ids=["LF", "CRLF", "mixed"],
)
@pytest.mark.parametrize("multi_line", [True, False])
def test_reads_all_records_across_line_endings_and_partition_sizes(
    spark, tmp_path, record_ends, multi_line
):
    rng = random.Random(2)
    values = {
        " plain ": " plain ",
        "": None,
        '""': None,
        "é": "é",
        '5" disk': '5" disk',
        '"a,""b"""': 'a,"b"',
    }
    if multi_line:
        values |= {
            f'"{text}"': text
            for text in ("a\nb", "\n", "x,\r\n,", "a\r\n", "long\n" * 300)
        }
    records = [
        (str(i), *rng.choices(list(values), k=rng.choice([0, 1, 2, 2, 2])))
        for i in range(300)
    ]
    body = "".join(",".join(record) + rng.choice(record_ends) for record in records)
    (tmp_path / "table.csv").mkdir()
    for name, header_end in (("1.csv", "\n"), ("2.csv", "\r\n")):
        (tmp_path / "table.csv" / name).write_bytes(
            f"\ufeffn,a,b{header_end}{body}".encode()
        )
    expected = [
        (record_id, *map(values.get, fields), None, None)[:3]
        for record_id, *fields in records
    ] * 2

    session = spark.newSession()
    session.conf.set(
        settings.SINGLE_LINE_SOURCES, "other" if multi_line else "other, table"
    )
    for max_partition_bytes in (1 << 20, 500):
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        df = read_table(session, str(tmp_path), "table")
        assert (df.columns, rows(df)) == (["n", "a", "b"], rows(expected))
    assert df.rdd.getNumPartitions() > 10


def test_load_csv_errors_include_file_name(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b"a,b\r1,2\r")
    for name, error in (("old.csv", ValueError), ("absent.csv", FileNotFoundError)):
        with pytest.raises(error, match=name):
            load_csv(spark, str(tmp_path / name))


def test_load_csv_normalizes_headers_and_parses_only_timestamps(spark, tmp_path):
    (tmp_path / "any.csv").write_bytes(
        b" Player/ID ,cost amount,a.b,Last Updated\r\n007,$3,NA,3/5/2024\r\n, x,,junk\n"
    )
    df = load_csv(spark, str(tmp_path / "any.csv"))
    assert df.columns == ["player_id", "cost_amount", "a.b", "last_updated"]
    assert rows(df) == [
        ("007", "$3", None, datetime(2024, 3, 5)),
        (None, " x", None, None),
    ]


def test_conform_widens_int_ids_to_bigint(spark):
    assert SESSIONS.conform(spark.createDataFrame([(1,)], "user_id int")).dtypes == [
        ("user_id", "bigint")
    ]


def test_type_inference_is_lossless(spark):
    samples = {
        "bigint": [("1", "-9007199254740993")],
        "double": [("1", "1.0E-6")],
        "timestamp_ntz": [("2024-03-10 02:30:00.000001", None)],
        "string": [
            ("007", "7"),
            ("1.5", "9007199254740993"),
            ("2024-02-30", None),
            (None, None),
            ("1", "9" * 20),
        ],
    }
    values = [pair for pairs in samples.values() for pair in pairs]
    df = spark.createDataFrame(
        list(zip(*values)), ", ".join(f"c{n} string" for n in range(len(values)))
    )
    assert [dtype for _, dtype in infer_types(df).dtypes] == [
        dtype for dtype, pairs in samples.items() for _ in pairs
    ]


def test_scratch_scope_removes_only_its_own_directories(spark):
    def to_local_path(uri):
        return Path(uri.removeprefix("file:"))

    unscoped_dir = to_local_path(scratch_dir(spark))
    with scratch_scope():
        scoped_dir = to_local_path(scratch_dir(spark))
        assert scoped_dir.is_dir()
    assert unscoped_dir.is_dir() and not scoped_dir.exists()
    assert to_local_path(spark.sparkContext.getCheckpointDir()).is_relative_to(
        unscoped_dir.parent
    )
