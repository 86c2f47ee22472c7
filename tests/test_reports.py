"""Edge-case tests for the reports, using small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest

from playledger.analytics import jobs as analytics
from playledger.extracts import jobs as extracts
from playledger.incremental import jobs as incremental
from playledger.quality import jobs as quality
from tests.awkward import CHANNELS, FREQUENCIES, PLANS, STATUSES
from tests.support import rows, write_sources

MONTHLY = 1
ANNUAL = 2
ONE_TIME = 3
UNKNOWN_PLAN = 99
ARRIVAL_TIME = datetime(2024, 6, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows plus the default lookup tables."""
    lookups = {
        "channel_code": CHANNELS,
        "status_code": STATUSES,
        "plan_payment_frequency": FREQUENCIES,
    }

    def run_job(job, *args, **tables):
        return rows(
            job(
                spark,
                write_sources(tmp_path / "in", plan_price=PLANS, **lookups, **tables),
                *args,
            )
        )

    return run_job


def make_play_session(start, end=None, user=1, score=None, channel="W"):
    return (1, user, start, end, channel, "FIN", score, ARRIVAL_TIME)


def test_coverage_merges_adjacent_subscriptions_and_preserves_null_bounds(run):
    periods = [
        (None, "2024-1-5"),
        ("2024-1-5", "2024-1-9"),
        ("2024-1-9 0:00:01", None),
        ("2024-3-1", "2024-1-1"),
    ]
    assert run(
        analytics.subscription_coverage_spans,
        user_plan=[(7, 1, MONTHLY, *dates) for dates in periods],
    ) == [
        (7, 1, None, datetime(2024, 1, 9), 2),
        (7, 2, datetime(2024, 1, 9, 0, 0, 1), None, 1),
    ]


def test_billing_type_reverts_to_older_plan_when_newer_plan_ends(run):
    subs = [
        (MONTHLY, "2024-2-1", "2024-5-1"),
        (ONE_TIME, "2024-3-1", "2024-4-1"),
        (UNKNOWN_PLAN, "2024-4-1", None),
    ]
    result = run(
        analytics.sessions_by_billing_type,
        user_plan=[(7, 1, *subscription) for subscription in subs],
        user_registration=[(7, user, None, None, None, None) for user in (2, 1)],
        user_play_session=[
            make_play_session(f"2024-{month}-1") for month in range(1, 6)
        ],
    )
    assert [row[2] for row in result] == [
        "Free",
        "Subscription",
        "One-time",
        "Subscription",
        "Free",
    ]


def test_projection_includes_abandoned_plans_and_retains_new_plan_subscribers(run):
    subs = [(7, 1, MONTHLY, None, "2024-01-15"), (8, 1, ANNUAL, "2024-12-15", None)]
    result = run(analytics.plan_mix_projection, user_plan=subs)
    assert len(result) == 12 * 3
    assert result[:3] == [
        (1, "1", 0),
        (1, "2", pytest.approx(1 + 1 / 23)),
        (1, "none", pytest.approx(22 / 23)),
    ]


def test_multi_day_session_counts_towards_later_concurrency_peaks(run):
    spans = [
        ("2024-1-1 23:00", "2024-1-3 10:30"),
        ("2024-1-3 9:00", "2024-1-3 10:00"),
        ("2024-1-3 10:00", "2024-1-4"),
    ]
    assert run(
        analytics.peak_concurrent_sessions,
        user_play_session=[make_play_session(*span) for span in spans],
    ) == [
        (date(2024, 1, 1), 1, 1, datetime(2024, 1, 1, 23)),
        (date(2024, 1, 3), 2, 2, datetime(2024, 1, 3, 9)),
    ]


def test_nested_sessions_overlap_but_adjacent_sessions_do_not(run):
    minutes = [(0, 30), (0, 30), (5, 10), (20, 25), (30, 40)]
    sessions = [
        make_play_session(f"2024-1-1 9:{start}", f"2024-1-1 9:{end}")
        for start, end in minutes
    ]
    assert run(analytics.overlapping_sessions, user_play_session=sessions) == [
        (1, 4, 3, 50 * 60, 40 * 60)
    ]


def test_score_at_threshold_is_not_an_outlier(run):
    sessions = [
        make_play_session(None, score=str(score))
        for score in (-21, -20, 10, 10, 15, 20, 20, 50, 51)
    ]
    assert [
        row[4:] for row in run(analytics.score_outliers, user_play_session=sessions)
    ] == [(-21, 10, 20), (51, 10, 20)]


def test_accounts_are_linked_by_email_and_card_but_not_wallet(run):
    # The email address and card number are synthetic test data.
    result = run(
        analytics.linked_accounts,
        user_profile=[(1, None, None, " Ash@Mail.test", ARRIVAL_TIME)],
        user_registration=[
            (n, n, None, "ash@mail.test" if n == 2 else None, None, None)
            for n in range(2, 6)
        ],
        user_plan=[(user, user, MONTHLY, None, None) for user in range(2, 6)],
        user_payment_detail=[
            (user, None, "000011112222" if user < 4 else "Wallet", None)
            for user in range(2, 6)
        ],
    )
    assert result == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_reverting_to_previous_attributes_creates_new_version(run):
    handles = {1: "a", 2: "a", 3: "NA", 4: "a"}
    profiles = [
        (1, None, handle, None, datetime(2024, 1, day))
        for day, handle in handles.items()
    ]
    history = run(incremental.dim_user_history, user_profile=profiles)
    assert [(row[1], row[3], row[5].day, row[7]) for row in history] == [
        (1, "a", 1, False),
        (2, None, 3, False),
        (3, "a", 4, True),
    ]


def test_every_session_is_either_accepted_or_quarantined(spark, run, tmp_path):
    valid = make_play_session("junk", score="x")
    invalid = make_play_session("1/2/2024", "1/1/2024", user=None, channel="w")
    quarantined = run(
        quality.quarantine_sessions,
        str(tmp_path / "out"),
        user_play_session=[valid, invalid],
    )
    assert quarantined == [(*invalid, "null_user_id,unknown_channel,reversed_interval")]
    accepted_df = spark.read.parquet(str(tmp_path / "out/accepted_sessions"))
    assert rows(accepted_df) == [
        (1, 1, None, None, "W", "FIN", None, ARRIVAL_TIME, None)
    ]


def test_malformed_records_are_rejected_with_reason(spark, run, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        ("User ID,Note", "007"),
        ('"a', "1"),
        ("a b,A-B", "1,2"),
        ("a", '1"'),
        ("a", "1,2"),
    ]
    records = [
        (record_id, "file.csv", "user_profile", *pair)
        for record_id, pair in enumerate(lines)
    ]
    cells = run(
        extracts.scan_csv_extracts, str(tmp_path / "out"), extract_record=records
    )
    assert cells == [(0, 1, "user_id", "007"), (0, 2, "note", None)]
    assert rows(
        spark.read.parquet(str(tmp_path / "out/rejected_records/all")).select(
            "record_id", "reason"
        )
    ) == [
        (1, "broken quoting in header"),
        (2, "two columns with one name"),
        (3, "broken quoting in record"),
        (4, "more fields than header"),
    ]


def test_extract_jobs_sharing_output_dir_do_not_overwrite_rejected_records(
    spark, run, tmp_path
):
    # These synthetic records have more fields than their headers.
    records = [
        (1, "games.csv", "user_play_session", "a", "1,2"),
        (2, "prices.csv", "plan_price", "a", "1,2"),
    ]
    for job in (extracts.ingest_session_extracts, extracts.ingest_price_extracts):
        run(job, str(tmp_path / "out"), extract_record=records)
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/rejected_records/*").select("record_id")
    ) == [(1,), (2,)]
