"""Check streaming jobs against brute-force results, with out-of-order input and failures injected around commits."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial

import pyarrow.csv
import pytest
from pyspark.errors import StreamingQueryException

from playledger.plans import billing
from playledger.plans.channels import load_sessions
from playledger.plans.jobs import subscription_revenue
from playledger.sources.catalog import PROFILES, SESSIONS, Sources
from playledger.sources.files import Location
from playledger.streaming import jobs
from playledger.streaming.core import Inbox
from tests.awkward import CHANNELS, STATUSES, generate_edge_case_tables
from tests.support import assert_same_rows, rows, make_source_table

NUM_BATCHES = 2


@pytest.fixture(scope="module")
def sessions(spark, awkward_dir):
    return load_sessions(Sources.at(spark, awkward_dir)).collect()


@pytest.fixture(scope="module")
def profiles(spark, awkward_dir):
    return Sources.at(spark, awkward_dir)[PROFILES].dropna(subset="user_id").collect()


@pytest.fixture
def replay(tmp_path, monkeypatch):
    """Run a job after each input batch. On the last, fail once between the sink commit and the checkpoint commit."""
    tables = generate_edge_case_tables(seed=7)
    commit = Location.write_text

    def commit_then_fail(location, text):
        commit(location, text)
        raise ConnectionError("killed by the test")

    def run(job_factory):
        for batch_index in range(NUM_BATCHES):
            for name in ("user_play_session", "user_profile", "user_plan"):
                shuffled = random.Random(name).sample(tables[name], len(tables[name]))
                batch = make_source_table(name, shuffled[batch_index::NUM_BATCHES])
                (tmp_path / name).mkdir(exist_ok=True)
                pyarrow.csv.write_csv(batch, tmp_path / name / f"{batch_index}.csv")
            if batch_index == NUM_BATCHES - 1:
                monkeypatch.setattr(Location, "write_text", commit_then_fail)
            run_with_retries(
                lambda: job_factory(
                    Inbox(str(tmp_path)), str(tmp_path / "out")
                ).catch_up()
            )
        # Delete the last batch's checkpoint commit files so Spark replays it, as it would after a crash.
        commit_files = list(
            (tmp_path / "out").glob(f"*_progress/commits/*{NUM_BATCHES - 1}*")
        )
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        return job_factory(Inbox(str(tmp_path)), str(tmp_path / "out")).catch_up()

    def run_with_retries(action):
        for _ in range(3):
            try:
                return action()
            except StreamingQueryException as error:
                assert "killed by the test" in str(error)
        return action()

    return run


def test_ingest_writes_each_row_exactly_once(
    strained, awkward_dir, replay, sessions, tmp_path
):
    job_factory = partial(jobs.stream_ingest_sessions, strained, awkward_dir)
    result_df = replay(job_factory)
    expected = [[row[name] for name in result_df.columns] for row in sessions]
    assert_same_rows(result_df, expected)
    assert_same_rows(
        job_factory(Inbox(str(tmp_path)), str(tmp_path / "out")).catch_up(), expected
    )


def test_hourly_counts(strained, awkward_dir, replay, sessions):
    hourly_statuses = defaultdict(list)
    for row in sessions:
        if row.start_datetime:
            statuses = hourly_statuses[
                row.start_datetime.replace(minute=0, second=0, microsecond=0),
                row.channel_group,
            ]
            statuses += [row.status_code] if row.play_session_id is not None else []
    expected = [
        (*key, len(statuses), statuses.count("FIN"))
        for key, statuses in hourly_statuses.items()
    ]
    assert_same_rows(
        replay(partial(jobs.stream_sessions_by_channel, strained, awkward_dir)),
        expected,
    )


def test_dq_monitor_counts_all_violations(strained, awkward_dir, replay, sessions):
    violations_by_day = defaultdict(list)
    for row in sessions:
        violations_by_day[row.received_at.date()].append(
            (
                *(
                    row[name] is None
                    for name in (
                        "play_session_id",
                        "user_id",
                        "channel_code",
                        "status_code",
                    )
                ),
                row.channel_code not in (None, *(code for code, *_ in CHANNELS)),
                row.status_code not in (None, *(code for code, *_ in STATUSES)),
                (row.duration_seconds or 0) < 0,
            )
        )
    expected = [
        (
            day,
            len(violations),
            *map(sum, zip(*violations)),
            "FAIL" if any(map(any, violations)) else "PASS",
        )
        for day, violations in violations_by_day.items()
    ]
    assert_same_rows(
        replay(partial(jobs.stream_dq_monitor, strained, awkward_dir)), expected
    )


def test_dedupe_drops_duplicates_and_keeps_corrections(strained, replay, sessions):
    expected = {
        tuple(row[name] for name in SESSIONS.columns)
        for row in sessions
        if row.play_session_id is not None
    }
    assert_same_rows(replay(partial(jobs.stream_dedupe_sessions, strained)), expected)


def test_late_sessions_extend_and_merge_visits(strained, replay, sessions):
    visits, gap = [], timedelta(minutes=30)
    for row in sorted(
        (r for r in sessions if r.user_id is not None and r.start_datetime),
        key=lambda r: r[1:3],
    ):
        previous = visits[-1][-1] if visits else None
        if (
            previous
            and previous.user_id == row.user_id
            and row.start_datetime - previous.start_datetime <= gap
        ):
            visits[-1].append(row)
        else:
            visits.append([row])
    expected = [
        (
            visit[0].user_id,
            visit[0].start_datetime,
            visit[-1].start_datetime,
            len(visit),
            max(
                (row.total_score for row in visit if row.total_score is not None),
                default=None,
            ),
        )
        for visit in visits
    ]
    assert_same_rows(replay(partial(jobs.stream_play_visits, strained)), expected)


def test_upsert_fills_stub_users_and_keeps_latest_profile(
    strained, replay, sessions, profiles
):
    def sort_key(profile):
        return [
            (value is not None, value) for value in (profile.received_at, *profile[1:4])
        ]

    latest = {
        profile.user_id: profile[1:4] for profile in sorted(profiles, key=sort_key)
    }
    events = sorted(sessions + profiles, key=lambda row: row.received_at, reverse=True)
    first_seen = {
        row.user_id: row.received_at for row in events if row.user_id is not None
    }
    expected = [
        (user, *latest.get(user, [None] * 3), user not in latest, ts)
        for user, ts in first_seen.items()
    ]
    assert_same_rows(replay(partial(jobs.stream_upsert_dim_user, strained)), expected)


def test_joins_sessions_to_profiles_regardless_of_arrival_order(
    strained, replay, sessions, profiles
):
    expected = [
        (user, received, row.play_session_id, row.start_datetime)
        for user, received in {
            (profile.user_id, profile.received_at) for profile in profiles
        }
        for row in sessions
        if row.user_id == user
        and row.start_datetime
        and received <= row.start_datetime < received + timedelta(days=7)
    ]
    assert_same_rows(
        replay(partial(jobs.stream_plays_after_profile, strained)), expected
    )


def test_sums_revenue_and_counts_distinct_registrations_by_plan(
    strained, awkward_dir, replay
):
    revenue_rows = subscription_revenue(strained, awkward_dir).collect()
    terms = billing.load_plan_terms(Sources.at(strained, awkward_dir))
    counts = Counter(row.plan_id for row in revenue_rows)
    expected = [
        (
            plan_id,
            billing_type,
            counts[plan_id],
            len(
                {
                    row.user_registration_id
                    for row in revenue_rows
                    if row.plan_id == plan_id
                }
                - {None}
            ),
            sum(row.gross_revenue for row in revenue_rows if row.plan_id == plan_id),
        )
        for plan_id, billing_type in rows(terms.select("plan_id", "billing_type"))
        if counts[plan_id]
    ]
    assert_same_rows(
        replay(partial(jobs.stream_revenue_by_plan, strained, awkward_dir)), expected
    )


def test_running_stream_processes_one_file_per_micro_batch(spark, tmp_path):
    records = [
        (i, 1, None, None, "W", "FIN", "5", datetime(2024, 1, 1)) for i in range(3)
    ]
    landing_zone = Inbox(str(tmp_path / "inbox"), files_per_batch=1)
    job = jobs.stream_dedupe_sessions(spark, landing_zone, str(tmp_path / "out"))
    query = job.start(every="1 second")
    try:
        for i, file_records in enumerate([records[:2], records[1:]]):
            pyarrow.csv.write_csv(
                make_source_table(SESSIONS.name, file_records), tmp_path / "upload"
            )
            (tmp_path / "upload").rename(
                tmp_path / "inbox" / SESSIONS.name / f"{i}.csv"
            )
        query.processAllAvailable()
        assert [
            batch.numInputRows for batch in query.recentProgress if batch.numInputRows
        ] == [2, 2]
    finally:
        query.stop()
    assert rows(job.read()) == [(i, 1, None, None, "W", "FIN", 5) for i in range(3)]


def test_stream_fails_on_header_mismatch(spark, tmp_path):
    header = ",".join([*reversed(SESSIONS.columns), "received_at"])
    (tmp_path / SESSIONS.name).mkdir()
    (tmp_path / SESSIONS.name / "swapped.csv").write_text(f"{header}\n1\n")
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        jobs.stream_dedupe_sessions(
            spark, Inbox(str(tmp_path)), str(tmp_path / "out")
        ).catch_up()


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_ingest_writes_all_records_or_reports_mixed_line_endings(
    spark, awkward_dir, tmp_path, header_end, record_end
):
    header = ",".join([*SESSIONS.columns, "received_at"]) + header_end
    records = "".join(f'{i},1,,,"a\nb",FIN,5,2024-01-01{record_end}' for i in range(3))
    (tmp_path / SESSIONS.name).mkdir()
    (tmp_path / SESSIONS.name / "games.csv").write_bytes((header + records).encode())
    job = jobs.stream_ingest_sessions(
        spark, awkward_dir, Inbox(str(tmp_path)), str(tmp_path / "out")
    )
    if (header_end, record_end) == ("\r\n", "\n"):
        with pytest.raises(
            StreamingQueryException, match=r"Mixed line ends in \S*games.csv"
        ):
            job.catch_up()
    else:
        result_df = job.catch_up().select(
            "play_session_id", "channel_code", "received_at"
        )
        assert rows(result_df) == [(i, "a\nb", datetime(2024, 1, 1)) for i in range(3)]
