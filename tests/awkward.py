"""A small random dataset covering ties, duplicates, nulls, boundary values and malformed text.

All names, addresses and card numbers are synthetic, and the malformed values are intentional.
"""

import random
from datetime import datetime, timedelta

MAX_ID = 2**63 - 1

CHANNELS = [
    ("W", "Browser", "Navigateur"),
    ("W", "Browser", "Navigateur"),
    ("M", "Web APP", None),
    ("K", "Kiosk", ""),
    ("C", 'Console, "big"\nscreen', "Salon"),
    ("N", "N/A", "Application mobile"),
]
STATUSES = [
    ("FIN", "Finished", "Terminée"),
    ("QUIT", None, "Quittée"),
    ("QUIT", None, "Quittée"),
]
FREQUENCIES = [
    ("M", "Monthly", "Mensuel"),
    ("M", "Monthly", "Mensuel"),
    ("Y", "ANNUAL", None),
    ("O", "One\u00a0time", "Une fois"),
    ("OM", "Once a month", ""),
    ("D", "Daily", "Quotidien"),
    ("X", "null", "Une fois"),
]
PLANS = [
    (1, "M", "$2.50"),
    (2, "Y", "30"),
    (3, "O", "(40.00)"),
    (4, "OM", "1.234,56"),
    (5, "D", "-2.50"),
    (6, "X", ".15"),
    (7, None, "5."),
    (8, "M", "free"),
    (9, "O", None),
    (10, "m", "1"),
]

TEXTS = [
    None,
    "",
    "NA",
    "a",
    "A",
    " a ",
    "é",
    "e\u0301",
    "\uffee",
    "🦊",
    'x,"y"',
    "two\nlines",
    "cr\r\nlf",
    "slash\\",
]
EMAILS = [
    None,
    "",
    "nobody",
    *(f"u{n}@mail.test" for n in range(40)),
    " U1@Mail.test ",
    "000000000001",
]
SCORES = [
    None,
    "",
    "x",
    "1.5",
    "7",
    "7.0",
    " 007 ",
    "1e2",
    "0",
    "-3",
    "12",
    "15",
    "900",
    str(MAX_ID),
    str(-MAX_ID - 1),
]
TIME_FORMATS = [
    "%Y-%m-%dT%H:%M:%S.%f-06:00",
    " %Y-%m-%d %H:%M:%S.%f999",
    "%m/%d/%Y %H:%M",
    "%d-%b-%Y",
]
BAD_TIMES = [
    None,
    "",
    "NULL",
    "soon",
    "2024-02-30",
    "9999-01-01T00:00:00.000-06:00",
    "0000-01-01",
    "31/12/2024",
]
# Year boundaries, a leap day, a DST transition and the jobs' cutoff dates.
BASE_TIMES = [
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 1),
    datetime(2025, 4, 1),
]
TIME_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 0, 1e-6, -1e-6, -1, 1800, 3600, 5400, -86400, 86400, 172800, 604800)
]

HEADERS = {
    "user_play_session": [
        "play_session_id,user_id,start_datetime,end_datetime,channel_code,status_code,total_score",
        '"Start - Datetime",\u00a0User\tID ,"Note, ""free""",End/Datetime,Updated By',
        "userId,play_session_id",
        "user_id,User ID",
        'user_id,"open',
    ],
    "user_profile": ["user_id,email,ip_address", "E-Mail,USER_ID", "email"],
    "user_registration": ["user_id,email"],
    "user_plan": ["plan_id,start_date,end_date", "user_registration_id,start_date"],
    "user_payment_detail": ["payment_detail_id,payment_method_expiry", ""],
    "plan_price": [
        "plan_id,frequency_code,payment_frequency,cost_amount",
        "cost_amount",
    ],
    "plan_payment_frequency": [
        "frequency_code,french_description",
        "payment_frequency",
        "english_description",
    ],
    "channel_code": [
        "code,english_description,french_description",
        "code,channel_code",
        "code,Code,owner",
    ],
    "status_code": ["code,play_session_status_code"],
    "elsewhere": ["user_id,lifetime"],
}
FIELDS = [
    *(
        "",
        '""',
        '"NA"',
        "7",
        "007",
        "9007199254740993",
        "1.5",
        '"$1,234.50"',
        "M",
        "O",
        "Web app",
        "once",
        "weekly",
    ),
    *(
        "2024-03-10 2:30",
        "12/26",
        '"a,""b""\n"',
        '""""',
        " pad ",
        "back\\",
        "1-jan-2024",
    ),
]
MALFORMED_FIELDS = ['st"ray', '"open', '"a"b', "bare\nbreak"]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def make_skewed_key(num_keys):
        return (
            1
            if rng.random() < 0.3
            else choice([None, None, -1, 0, MAX_ID, *range(2, num_keys)])
        )

    def make_timestamp():
        return choice(BASE_TIMES) + choice(TIME_OFFSETS)

    def format_or_corrupt(timestamp):
        if rng.random() < 0.12:
            return choice(BAD_TIMES)
        return timestamp.strftime(choice(TIME_FORMATS))

    def make_session():
        start = make_timestamp()
        raw_times = format_or_corrupt(start), format_or_corrupt(
            start + choice(TIME_OFFSETS)
        )
        channel = choice(["W", "W", "M", "K", "C", "N", "w", "?", "NA", None])
        status = choice(["FIN", "FIN", "QUIT", "FIN ", "", None])
        return (
            make_skewed_key(150),
            make_skewed_key(40),
            *raw_times,
            channel,
            status,
            choice(SCORES),
            make_timestamp(),
        )

    def make_subscription():
        start, end = sorted(
            [make_timestamp(), make_timestamp()], reverse=rng.random() < 0.1
        )
        return (
            make_skewed_key(30),
            make_skewed_key(30),
            choice([None, 99, *range(1, 11)]),
            format_or_corrupt(start),
            format_or_corrupt(end),
        )

    def make_payment():
        expiry = choice(
            [None, "12/24", "01/25", "04/25", "10/98", "13/25", "2025-03-31"]
        )
        return (
            make_skewed_key(30),
            choice([None, "CARD", "card", "Unknown"]),
            choice([*EMAILS, "Wallet"]),
            expiry,
        )

    def make_extract_record(record_id):
        source = choice(list(HEADERS))
        header = choice(HEADERS[source])
        num_fields = max(1, header.count(",") + choice([-1, 0, 1, 1, 1, 1, 2]))
        line = ",".join(
            choice(MALFORMED_FIELDS if rng.random() < 0.03 else FIELDS)
            for _ in range(num_fields)
        )
        return record_id, choice(["a.csv", "b.csv", "NA"]), source, header, line

    def generate_with_duplicates(make_row, num_rows):
        rows = [make_row() for _ in range(num_rows)]
        return rows + rng.choices(rows, k=num_rows // 5) + [rows[0]] * (num_rows // 10)

    return {
        "user_play_session": generate_with_duplicates(make_session, 400),
        "user_profile": generate_with_duplicates(
            lambda: (
                make_skewed_key(50),
                choice(TEXTS[:5]),
                choice(TEXTS),
                choice(EMAILS),
                make_timestamp(),
            ),
            60,
        ),
        "user_registration": generate_with_duplicates(
            lambda: (
                make_skewed_key(30),
                make_skewed_key(50),
                choice(TEXTS),
                choice(EMAILS),
                choice(TEXTS),
                "z",
            ),
            40,
        ),
        "user_plan": generate_with_duplicates(make_subscription, 150),
        "user_payment_detail": generate_with_duplicates(make_payment, 30),
        "extract_record": [make_extract_record(record_id) for record_id in range(600)],
        "plan_price": PLANS,
        "plan_payment_frequency": FREQUENCIES,
        "channel_code": CHANNELS,
        "status_code": STATUSES,
    }
