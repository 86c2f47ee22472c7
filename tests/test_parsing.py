import random
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import struct, transform

from playledger.functions import timestamps
from playledger.functions.csv_lines import split_line, unescape
from playledger.functions.kinds import Kind
from playledger.functions.numbers import coerce_int
from playledger.functions.text import (
    MISSING_MARKERS,
    normalize_name,
    normalize_name_value,
    null_if_missing,
)
from playledger.quality.profiling import infer_dates
from tests.support import apply


def test_supported_timestamp_formats_are_detected_and_parsed(spark):
    expected = {
        "2024-3-5": (1, datetime(2024, 3, 5)),
        " 2024-03-05 10:11 ": (2, datetime(2024, 3, 5, 10, 11)),
        "2024-03-05 1:2:3": (3, datetime(2024, 3, 5, 1, 2, 3)),
        "2024-03-05 10:11:12.5": (4, datetime(2024, 3, 5, 10, 11, 12, 500000)),
        "2024-03-05 10:11:12.999999999": (4, datetime(2024, 3, 5, 10, 11, 12, 999999)),
        "3/5/2024": (5, datetime(2024, 3, 5)),
        "03/05/2024 7:05": (6, datetime(2024, 3, 5, 7, 5)),
        "5-mAr-2024": (7, datetime(2024, 3, 5)),
        "15-OCT-2024": (7, datetime(2024, 10, 15)),
        "2024-03-02T00:00:00.000-06:00": (8, datetime(2024, 3, 2)),
        "2024-03-10T02:30Z": (8, datetime(2024, 3, 10, 2, 30)),
        "10/98": (9, datetime(1998, 10, 1)),
        "01/69": (9, datetime(1969, 1, 1)),
        "12/68": (9, datetime(2068, 12, 1)),
    }
    parsed = apply(
        spark,
        lambda col: struct(
            timestamps.detect_timestamp_format(col), timestamps.parse_timestamp(col)
        ),
        expected,
    )
    assert parsed == expected


def test_unsupported_formats_and_invalid_timestamps_parse_to_null(spark):
    invalid_values = [
        *(
            None,
            "",
            "junk",
            "2024",
            "2024-03",
            "2024-02-30",
            "2023-02-29",
            "13/26",
            "00/26",
            "5-Foo-2024",
        ),
        *(
            "2024-03-05 24:00",
            "2024-03-05 10:11:60",
            "2024-03-05 10",
            "2024-3-5T10:11",
            "2024-03-05 10:11Z",
        ),
        *(
            "2024-03-05\n",
            "\t2024-03-05",
            "2024-03-05T10:11:12.",
            "2024-03-05T10:11:12.1234567890",
        ),
        *("31/12/2024", "２０２４-03-05"),
    ]
    assert set(apply(spark, timestamps.parse_timestamp, invalid_values).values()) == {
        None
    }


def test_timestamps_outside_nanosecond_range_parse_to_null(spark):
    in_range = [timestamps.MIN_TIMESTAMP, timestamps.MAX_TIMESTAMP]
    out_of_range = [
        "1677-09-21 00:12:43.145224",
        "2262-04-11 23:47:16.854776",
        "9999-01-01T00:00:00.000-06:00",
    ]
    parsed = apply(
        spark,
        lambda col: timestamps.parse_timestamp(col).cast("string"),
        in_range + out_of_range,
    )
    assert parsed == {text: text for text in in_range} | dict.fromkeys(out_of_range)


def test_durations_and_hours_ignore_dst_transitions(spark):
    start = timestamps.timestamp_literal("2024-03-10 01:59:59.75")
    end = timestamps.timestamp_literal("2024-03-10 02:30:00")
    result_df = spark.range(1).select(
        timestamps.duration_seconds(start, end),
        timestamps.duration_seconds(end, start),
        timestamps.hour_of(end),
    )
    assert result_df.first() == (1800.25, -1800.25, datetime(2024, 3, 10, 2))


def test_coerce_int_matches_exact_arithmetic(spark):
    def parse_exact_int(text):
        if not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        ):
            return None
        value = Fraction(text.strip())
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    rng = random.Random(3)
    parts = (
        ["", "", " ", "+", "-"],
        [
            "",
            "0",
            "007",
            "12",
            "1500",
            "9007199254740993",
            str(2**63 - 1),
            str(2**63),
            "1" + "0" * 40,
        ],
        [
            "",
            "",
            ".",
            ".0",
            ".5",
            ".25",
            "." + "0" * 30,
            "." + "0" * 30 + "1",
            "." + "9" * 19,
            "." + "9" * 25,
        ],
        [
            "",
            "",
            "e2",
            "E+1",
            "e-2",
            "e-25",
            "e31",
            "e400",
            "e-400",
            "e",
            "d",
            " ",
            "\n",
        ],
    )
    inputs = {"".join(map(rng.choice, parts)) for _ in range(5000)} | {
        "1,204",
        "１２",
        "0x10",
        "NaN",
        "Infinity",
    }
    assert apply(spark, coerce_int, inputs) == {
        text: parse_exact_int(text) for text in inputs
    }


def test_money_parser_strips_non_numeric_characters(spark):
    amounts = {
        "$1,234.50": "1234.5",
        "-$3": "-3",
        "(5.00)": "5",
        "1e3": "13",
        "1.234,56": "1.2346",
        "5.": "5",
    }
    amounts |= {".15": "0.15", "-0.00005": "-0.0001"}
    unparseable = ["1.2.3", "4-5", "free", "-", "", "1.#IND", "1" + "0" * 14]
    expected = {
        text: Decimal(amount) for text, amount in amounts.items()
    } | dict.fromkeys(unparseable)
    assert apply(spark, Kind.MONEY.parse, expected) == expected


def test_only_exact_missing_markers_become_null(spark):
    non_markers = [" NA", "na", "Null", " ", "0"]
    expected = dict.fromkeys(MISSING_MARKERS) | {text: text for text in non_markers}
    assert apply(spark, null_if_missing, expected) == expected


def test_header_normalization_matches_in_python_and_spark(spark):
    expected = {"Start - Date": "start_date", "A/B__c": "a_b_c", "userId": "userid"}
    expected |= {"\u00a0a.b\tÉ\n": "a.b_é", "-x": "_x"}
    assert {header: normalize_name(header) for header in expected} == expected
    assert apply(spark, normalize_name_value, expected) == expected


@pytest.mark.parametrize(
    "name, kind",
    [
        ("updated_by", "time"),
        ("card_expiry", "time"),
        ("plan_id", "integer"),
        ("cost_amount", "money"),
        ("id", "text"),
    ],
)
def test_kind_is_inferred_from_column_name(name, kind):
    assert Kind.of(name) == kind


def test_csv_lines_are_split_strictly(spark):
    long_field = '",' * 50_000
    expected = {
        "": [""],
        "a,, b\\,": ["a", "", " b\\", ""],
        '"a,""b""","","""",c,"x\r\ny"': ['a,"b"', "", '"', "c", "x\r\ny"],
        '"' + long_field.replace('"', '""') + '"': [long_field],
    }
    expected |= dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', "a\nb", '"a"\n', "a\r"])
    assert (
        apply(
            spark,
            lambda line: transform(split_line(line), lambda field: unescape(field)),
            expected,
        )
        == expected
    )


def test_dates_are_inferred_from_free_form_strings(spark):
    datetimes = [
        datetime(2024, 9, 17, 15, 4),
        datetime(1999, 12, 31, 0, 30),
        datetime(2024, 2, 29, 12, 0),
    ]
    formats = ["%b %d, %Y %H:%M", "%A, %d %B %Y at %I:%M %p", "%Y.%m.%d %H:%M:%S"]
    formats += ["%d/%m/%Y %H:%M", "%m-%d-%y %I:%M%p"]
    expected = {dt.strftime(fmt): (dt, None) for dt in datetimes for fmt in formats}
    expected |= {
        "1st of June 2024": (datetime(2024, 6, 1), None),
        "20241003": (datetime(2024, 10, 3), None),
        "01-25": (datetime(2025, 1, 1), None),
        "Sept. 2026": (datetime(2026, 9, 1), None),
        "03.04.2024": (datetime(2024, 4, 3), datetime(2024, 3, 4)),
    }
    expected |= dict.fromkeys(
        ["pending", "2024-02-30", "Marching 3, 2024", "1.1.2024 25:61"], (None, None)
    )
    skipped_values = ["2024-01-01", "9999-01-01", "NA", None]
    raw_df = spark.createDataFrame(
        [("c", text) for text in [*expected, *skipped_values]],
        ["column_name", "raw_value"],
    )
    assert {
        row.raw_value: (row.guessed, row.alternative)
        for row in infer_dates(raw_df).collect()
    } == expected
