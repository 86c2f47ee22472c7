"""Check full job outputs on small inputs against hand-computed results. All names and addresses are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from playledger.analytics import jobs as analytics
from playledger.extracts import jobs as extracts
from playledger.incremental import jobs as incremental
from playledger.plans import jobs as plans
from playledger.quality import jobs as quality
from tests.support import assert_same_rows, rows, write_sources

MONTHLY = 1
ANNUAL = 2
ONE_TIME = 3
UNDESCRIBED = 4
UNPRICED = 5
WEEKLY = 6
UNKNOWN = 99
LOOKUP_TABLES = {
    "plan_price": [
        (1, "M", "$10"),
        (2, "A", "100"),
        (3, "O", "50"),
        (4, "?", "1"),
        (5, "M", "free"),
        (6, "W", "-2"),
    ],
    "plan_payment_frequency": [
        (name[0], name, None) for name in ("Monthly", "Annual", "One time", "Weekly")
    ],
    "channel_code": [("W", "Browser", None), ("A", "Android", None)],
}
ARRIVAL_TIME = datetime(2024, 6, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: rows(
        job(spark, write_sources(tmp_path, **LOOKUP_TABLES, **tables), *args)
    )


def make_play_session(
    user,
    start,
    end=None,
    channel="W",
    status="FIN",
    score=None,
    number=1,
    received=ARRIVAL_TIME,
):
    return (number, user, start, end, channel, status, score, received)


def held(registration_id, plan_id, start=None, end=None, payment=None):
    return (registration_id, payment, plan_id, start, end)


def account(registration_id, user):
    return (registration_id, user, None, None, None, None)


def make_extract_rows(*records):
    return [
        (i, f"{source}.csv", source, header, line)
        for i, (source, header, line) in enumerate(records)
    ]


def test_plan_adoption_counts_distinct_registrations_per_billing_type(run):
    subscriptions = [
        held(1, MONTHLY),
        held(1, ANNUAL),
        held(1, ONE_TIME),
        held(2, MONTHLY, "2025-01-01", "2020-01-01"),
    ]
    subscriptions += [held(3, UNKNOWN), held(4, None), held(None, UNDESCRIBED)]
    assert run(plans.plan_adoption, user_plan=subscriptions) == [
        ("One-time", 1),
        ("Subscription", 2),
        ("Unknown", 0),
    ]


def test_unpriced_subscriptions_are_reported_only_if_billable_in_year(run):
    flagged = [
        held(1, UNKNOWN),
        held(1, UNKNOWN),
        held(2, None),
        held(3, UNPRICED),
        held(4, ONE_TIME),
    ]
    flagged += [held(5, MONTHLY, "2024-05-01", "2024-04-01")]
    unflagged = [held(6, MONTHLY), held(7, UNKNOWN, "2022-01-01", "2023-01-01")]
    unflagged += [held(8, ONE_TIME, "2024-05-01", "2020-01-01")]
    assert run(analytics.unpriced_subscriptions, user_plan=flagged + unflagged) == [
        (MONTHLY, "ends before it starts", 1, 1),
        (ONE_TIME, "one-time payment without a start", 1, 1),
        (UNPRICED, "unreadable price", 1, 1),
        (UNKNOWN, "unknown plan", 2, 1),
        (None, "no plan", 1, 1),
    ]


def test_recurring_revenue_movements_compare_rates_at_month_start(run):
    subscriptions = [
        held(1, MONTHLY, None, "2024-04-01"),
        held(1, ANNUAL, "2024-02-01", "2024-05-10"),
    ]
    subscriptions += [
        held(2, ANNUAL, "2024-12-31"),
        held(3, MONTHLY, "2024-07-02", "2024-07-30"),
        held(4, ONE_TIME),
    ]
    movements = run(analytics.recurring_revenue_movements, user_plan=subscriptions)
    assert len(movements) == 12
    assert [
        (month.month, *amounts) for month, *amounts in movements if any(amounts)
    ] == [
        (1, 120, 0, 100, 0, 0, 220),
        (2, 220, 0, 0, 0, 0, 220),
        (3, 220, 0, 0, -120, 0, 100),
        (4, 100, 0, 0, 0, 0, 100),
        (5, 100, 0, 0, 0, -100, 0),
        (12, 0, 100, 0, 0, 0, 100),
    ]


def test_plan_transitions_are_classified_as_contiguous_gapped_or_overlapping(run):
    first = held(1, MONTHLY, "2024-01-01", "2024-02-01")
    subscriptions = [
        first,
        first,
        held(1, ANNUAL, "2/1/2024"),
        held(1, UNKNOWN, "2024-03-01"),
        held(1, ONE_TIME),
    ]
    subscriptions += [
        held(2, MONTHLY, "2024-01-01", "2024-01-05"),
        held(2, ANNUAL, "2024-01-06"),
    ]
    assert run(analytics.plan_transitions, user_plan=subscriptions) == [
        (MONTHLY, ANNUAL, 2, 1, 1, 0),
        (ANNUAL, UNKNOWN, 1, 0, 0, 1),
    ]


def test_survival_right_censors_active_subscriptions(run):
    ended = [
        held(1, MONTHLY, "2025-01-01", end)
        for end in ("2025-01-11", "2025-01-11 23:59", "2025-04-01")
    ]
    active = [
        held(2, ANNUAL, "2025-03-02"),
        held(3, ANNUAL, "2024-01-01", "2025-04-02"),
    ]
    ignored = [
        held(4, MONTHLY, "2025-02-01", "2025-01-01"),
        held(5, MONTHLY),
        held(6, UNKNOWN, "2025-01-01"),
    ]
    assert_same_rows(
        run(analytics.subscription_survival, user_plan=ended + active + ignored),
        [("Subscription", 10, 5, 2, 0.6), ("Subscription", 90, 2, 1, 0.3)],
    )


def test_expiring_payment_methods_use_latest_expiry(run):
    expiries = [
        (1, "12/24"),
        (1, "12/24"),
        (2, "11/24"),
        (2, "03/25"),
        (3, "01/24"),
        (3, "04/25"),
        (4, "01/24"),
    ]
    subscriptions = [
        held(1, MONTHLY, payment=1),
        held(1, ANNUAL, payment=1),
        held(2, UNPRICED, payment=2),
    ]
    subscriptions += [held(3, MONTHLY, payment=3), held(4, ONE_TIME, payment=4)]
    subscriptions += [held(4, MONTHLY, None, "2025-01-01", payment=4)]
    payments = [(payment_id, "CARD", None, expiry) for payment_id, expiry in expiries]
    assert run(
        analytics.expiring_payment_methods,
        user_plan=subscriptions,
        user_payment_detail=payments,
    ) == [
        (1, datetime(2024, 12, 1), "expired", 2, 220),
        (2, datetime(2025, 3, 1), "expiring", 1, 0),
    ]


def test_cube_distinguishes_subtotals_from_null_groups_and_counts_distinct_players(run):
    sessions = [
        make_play_session(1, "2024-05-01 10:00", "2024-05-01 10:01", score="10"),
        make_play_session(
            1,
            "2024-05-02 10:00",
            "2024-05-02 09:00",
            channel="A",
            score="20",
            number=None,
        ),
        make_play_session(65, None, status=None),
    ]
    cube = run(analytics.session_outcome_cube, user_play_session=sessions)
    may = date(2024, 5, 1)
    assert len(cube) == 3 + 3 + 2 + 2 + 3 + 2 + 2 + 1
    assert [row for row in cube if row[0] in (3, 5, 7)] == [
        (3, may, None, None, 1, 1, 60, 15),
        (3, None, None, None, 1, 1, None, None),
        (5, None, "Mobile App", None, 0, 1, None, 20),
        (5, None, "Online", None, 2, 2, 60, 10),
        (7, None, None, None, 2, 2, 60, 15),
    ]


def test_retention_cohorts_use_calendar_months(run):
    sessions = [
        make_play_session(1, day)
        for day in ("2023-12-31", "2024-01-01", "2024-01-20", "2024-03-01")
    ]
    sessions += [
        make_play_session(2, "2023-12-01"),
        make_play_session(3, "2024-01-01"),
        make_play_session(None, "2023-12-01"),
        make_play_session(4, None),
    ]
    december = date(2023, 12, 1)
    assert run(analytics.player_retention_cohorts, user_play_session=sessions) == [
        (december, 0, 2, 2, 1.0),
        (december, 1, 1, 2, 0.5),
        (december, 3, 1, 2, 0.5),
        (date(2024, 1, 1), 0, 1, 1, 1.0),
    ]


def test_conversion_funnel_tracks_players_from_first_session(run):
    sessions = [
        make_play_session(user, "2024-05-10 23:00") for user in (1, 2, 3, 4, 5)
    ] + [make_play_session(5, "2024-05-10 23:00", channel="A")]
    registrations = [account(10, 1), account(10, 1), account(20, 2), account(20, 3)]
    subscriptions = [
        held(10, UNKNOWN, "2024-05-11"),
        held(10, MONTHLY, "2024-09-01"),
        held(20, MONTHLY, "2024-05-06"),
    ]
    tables = {
        "user_play_session": sessions,
        "user_registration": registrations,
        "user_plan": subscriptions,
    }
    result = run(analytics.conversion_funnel, **tables)
    assert result == [
        (date(2024, 5, 1), "Mobile App", 1, 0, 0, None),
        (date(2024, 5, 1), "Online", 4, 3, 2, -1.5),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(run):
    days = [
        f"2024-{day}"
        for day in (
            "02-28",
            "02-29 23:59",
            "02-29",
            "03-01",
            "03-03",
            "03-05",
            "03-06",
            "03-07",
        )
    ]
    daily_sessions = [
        make_play_session(2, str(date(2024, 1, 1) + timedelta(days=n)))
        for n in range(200)
    ]
    assert run(
        analytics.play_streaks,
        user_play_session=[make_play_session(1, day) for day in days] + daily_sessions,
    ) == [
        (1, 3, 3, date(2024, 2, 28), date(2024, 3, 1)),
        (2, 1, 200, date(2024, 1, 1), date(2024, 7, 18)),
    ]


def test_snapshot_diff_lists_added_filled_and_changed_users(run):
    old = datetime(2024, 6, 30)
    new = datetime(2024, 7, 1)
    profiles = [
        (1, "ip", "ash", None, old),
        (1, "ip", "Ash", "a@mail.test", new),
        (2, None, None, None, new),
    ]
    profiles += [
        (3, "ip", None, None, new),
        (4, "ip", "NA", None, old),
        (4, "ip", None, "", new),
    ]
    sessions = [
        make_play_session(2, None, received=old),
        make_play_session(5, None, received=new),
        make_play_session(6, None, received=old),
    ]
    assert run(
        incremental.dim_user_snapshot_diff,
        user_profile=profiles,
        user_play_session=sessions,
    ) == [
        (1, "changed", "ip", "Ash", "a@mail.test", "social_media_handle,email"),
        (2, "filled", None, None, None, ""),
        (3, "added", "ip", None, None, "ip_address"),
        (5, "added", None, None, None, ""),
    ]


def test_arrival_delay_on_boundary_falls_into_upper_bucket(run):
    end_times = (
        "2024-05-31 23:59:00",
        "2024-05-31 23:59:00.5",
        "2024-06-01 00:00:01",
        None,
    )
    sessions = [make_play_session(1, None, end) for end in end_times] + [
        make_play_session(1, "2024-05-25", channel="A")
    ]
    assert run(quality.late_arrival_report, user_play_session=sessions) == [
        ("Mobile App", "longer", 1, 1.0, 604_800),
        ("Online", "early", 1, 0.25, -1),
        ("Online", "hour", 1, 0.25, 60),
        ("Online", "minute", 1, 0.25, 59.5),
        ("Online", "unknown", 1, 0.25, None),
    ]


def test_equal_parsed_values_are_duplicates_but_differing_text_is_a_conflict(run):
    sessions = [
        make_play_session(1, "2024-03-05", score="3"),
        make_play_session(1, "3/5/2024", score="3.0", received=datetime(2025, 1, 1)),
    ]
    sessions += [
        make_play_session(1, None, number=2),
        make_play_session(1, None, number=None),
        make_play_session(1, None, number=None),
    ]
    payments = [
        (7, "CARD", None, None),
        (7, "card", None, None),
        (7, "CARD", "NA", None),
    ]
    assert run(
        quality.key_conflicts, user_play_session=sessions, user_payment_detail=payments
    ) == [
        ("user_payment_detail", 7, 3, 2, True),
        ("user_play_session", 1, 2, 1, False),
    ]


def test_renames_only_first_matching_alias(run):
    header = 'Frequency Code,payment-frequency,planId,"Cost / Amount",cost_amount'
    records = make_extract_rows(
        ("plan_price", header, "1"),
        ("plan_price", header, '"'),
        ("plan_price", '"broken', "1"),
    )
    assert [
        row[2:] for row in run(extracts.resolve_extract_headers, extract_record=records)
    ] == [
        (1, "frequency_code", False, False, False, 2),
        (2, "payment_frequency_code", True, True, False, 2),
        (3, "planid", False, False, False, 2),
        (4, "cost_amount", False, True, True, 2),
        (5, "cost_amount", False, True, True, 2),
    ]


def test_session_fields_are_resolved_by_name_regardless_of_position(run):
    reordered_header = "End DateTime,userId,PLAY-SESSION-ID,start_datetime"
    records = make_extract_rows(
        (
            "user_play_session",
            reordered_header,
            "3/5/2024 0:01,7,9007199254740993,5-Mar-2024",
        ),
        (
            "user_play_session",
            "user_id,total_score,channel_code,status_code",
            '1e3,1.5,"W, ""x"""',
        ),
        ("user_play_session", "user_id", "1,2"),
        ("user_profile", "user_id", "1"),
    )
    assert run(extracts.ingest_session_extracts, extract_record=records) == [
        (
            0,
            2**53 + 1,
            None,
            datetime(2024, 3, 5),
            datetime(2024, 3, 5, 0, 1),
            None,
            None,
            None,
            60,
        ),
        (1, None, 1000, None, None, 'W, "x"', None, None, None),
    ]


def test_users_from_extracts_take_attributes_from_profiles_only(run):
    records = make_extract_rows(
        ("user_profile", "User ID,E-Mail,ip_address", "007,a@mail.test,192.0.2.1"),
        ("user_profile", "email", "b@mail.test"),
        ("user_registration", "user_id,email", "8,c@mail.test"),
        *(("user_play_session", "user_id", user) for user in ("7.0", "8", "junk")),
    )
    assert run(extracts.dim_user_from_extracts, extract_record=records) == [
        (7, "192.0.2.1", None, None, True),
        (8, None, None, None, False),
    ]


def test_falls_back_to_french_only_when_english_column_is_missing(run):
    records = make_extract_rows(
        (
            "channel_code",
            "code,english_description,french_description",
            "A,,Application",
        ),
        ("channel_code", "code,french_description", "A,Application"),
        ("channel_code", "code", "A"),
        ("plan_payment_frequency", "frequency_code,french_description", "O,Une fois"),
        ("plan_payment_frequency", "frequency_code,english_description", "O,Once"),
        ("plan_payment_frequency", "frequency_code", "O"),
    )
    assert [
        row[2:] for row in run(extracts.classify_code_extracts, extract_record=records)
    ] == [
        ("A", None, "Unknown", None),
        ("A", "Application", "Mobile App", None),
        ("A", None, "A", None),
        ("O", "Une fois", "Subscription", 12),
        ("O", "Once", "One-time", 0),
        ("O", None, "Unknown", 12),
    ]


def test_file_report_computes_outcome_share_per_file(run):
    # The malformed records are synthetic.
    records = make_extract_rows(
        *(("a", "x", line) for line in ("1", "1,2", "2", '"')), ("b", "x,X", "1")
    )
    assert run(extracts.extract_file_report, extract_record=records) == [
        ("a.csv", "broken quoting in record", 1, 3, 0.25),
        ("a.csv", "good", 2, 0, 0.5),
        ("a.csv", "more fields than header", 1, 1, 0.25),
        ("b.csv", "two columns with one name", 1, 4, 1.0),
    ]


def test_charges_are_anchored_to_start_date_and_exclude_end_date(run):
    subscriptions = [
        held(1, MONTHLY, "2023-12-31 02:30", "2024-04-30 02:30"),
        held(2, ANNUAL, "2020-02-29"),
        held(3, ONE_TIME, "2024-12-31 23:59:59.5", "2020-01-01"),
        held(4, WEEKLY, "2023-12-18", "2024-01-09"),
        *(
            held(5, *unbilled)
            for unbilled in [
                (MONTHLY,),
                (UNPRICED, "2024-01-01"),
                (ONE_TIME, "2023-06-01"),
            ]
        ),
    ]
    assert [
        (row[0], *row[4:]) for row in run(plans.billing_ledger, user_plan=subscriptions)
    ] == [
        (1, 2, datetime(2024, 1, 31, 2, 30), 10),
        (1, 3, datetime(2024, 2, 29, 2, 30), 10),
        (1, 4, datetime(2024, 3, 31, 2, 30), 10),
        (2, 5, datetime(2024, 2, 29), 100),
        (3, 1, datetime(2024, 12, 31, 23, 59, 59, 500_000), 50),
        (4, 3, datetime(2024, 1, 1), -2),
        (4, 4, datetime(2024, 1, 8), -2),
    ]
    next_year_charges = run(plans.billing_ledger, None, 2025, user_plan=subscriptions)
    assert [(row[0], *row[4:]) for row in next_year_charges] == [
        (2, 6, datetime(2025, 2, 28), 100)
    ]


def test_as_of_join_uses_profile_effective_at_session_start(run):
    february, march, april = (datetime(2024, month, 1) for month in (2, 3, 4))
    profiles = [
        (1, "old", None, None, february),
        (1, "old", "", None, march),
        (1, "new", None, None, april),
    ]
    starts = [
        (1, "2024-01-31"),
        (1, "2024-03-15"),
        (1, "2024-04-01"),
        (1, None),
        (2, "2024-03-15"),
    ]
    sessions = [
        make_play_session(user, start, number=session_id)
        for session_id, (user, start) in enumerate(starts)
    ]
    joined = run(
        incremental.sessions_with_profile_as_of,
        user_profile=profiles,
        user_play_session=sessions,
    )
    assert [(*row[3:6], row[-1]) for row in joined] == [
        (None, None, None, "before_profile"),
        (1, february, "old", "linked"),
        (2, april, "new", "linked"),
        (None, None, None, "unplaced"),
        (None, None, None, "no_profile"),
    ]
