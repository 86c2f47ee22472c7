"""Test helpers for building small source datasets and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SOURCE_COLUMNS = {
    "user_play_session": "play_session_id user_id start_datetime end_datetime channel_code status_code total_score "
    "received_at",
    "user_profile": "user_id ip_address social_media_handle email received_at",
    "user_registration": "user_registration_id user_id username email first_name last_name",
    "user_plan": "user_registration_id payment_detail_id plan_id start_date end_date",
    "user_payment_detail": "payment_detail_id payment_method_code payment_method_value payment_method_expiry",
    "extract_record": "record_id file_name source_name header_line record_line",
    "plan_price": "plan_id payment_frequency_code cost_amount",
    "plan_payment_frequency": "payment_frequency_code english_description french_description",
    "channel_code": "play_session_channel_code english_description french_description",
    "status_code": "play_session_status_code english_description french_description",
}


def make_source_table(name, records):
    """Build an Arrow table with the raw source schema: IDs and `received_at` are typed, other columns are strings."""

    def get_data_type(column):
        return (
            pa.int64()
            if column.endswith("_id")
            else pa.timestamp("us") if column == "received_at" else pa.string()
        )

    schema = pa.schema(
        [(column, get_data_type(column)) for column in SOURCE_COLUMNS[name].split()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )


def write_sources(source_dir, **tables):
    """Write all source tables as Parquet. Omitted tables are written with no rows."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    for name in SOURCE_COLUMNS:
        pq.write_table(
            make_source_table(name, tables.get(name, [])),
            f"{source_dir}/{name}.parquet",
        )
    return str(source_dir)


def run_duckdb(source_dir, query):
    with duckdb.connect() as connection:
        for name in SOURCE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def rows(table):
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples, with nulls last."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""

    def values_match(a, b):
        return a == b or (
            isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        )

    actual, expected = rows(actual), rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first {mismatches[0][0]} instead of {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def apply(spark, column_func, values):
    """Apply a column function to each string and return a mapping from input to result."""
    df = spark.createDataFrame([(value,) for value in values], "text string")
    return dict(df.select("text", column_func(df["text"])).collect())
