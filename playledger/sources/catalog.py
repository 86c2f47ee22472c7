"""Catalog of the nine source tables: their names, expected columns and column types."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger import settings
from playledger.concurrency import run_concurrently
from playledger.functions.kinds import Kind
from playledger.functions.timestamps import timestamp_literal
from playledger.operators.columns import (
    DESCRIPTION_COLUMNS,
    normalize_headers,
    project_available,
    resolve_column_aliases,
    cast_columns,
)
from playledger.sources.csv import read_csv
from playledger.sources.files import Location
from playledger.sources.warehouse import Warehouse

# Ingestion timestamp. Present in sessions and profiles, but omitted from the warehouse tables.
RECEIVED_AT = "received_at"

# Status code of a completed play session.
FINISHED = "FIN"


@dataclass(frozen=True, eq=False)
class SourceSpec:
    """Definition of a source table. The first column is the key that other tables reference."""

    name: str
    columns: tuple[str, ...]
    published_as: str
    """Name of the warehouse table built from this source."""
    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    """Alternative source names for each column, in order of preference."""
    kinds: Mapping[str, Kind] = field(default_factory=dict)
    """Overrides for columns whose kind would be inferred incorrectly from their name."""
    other_names: tuple[str, ...] = ()
    """Alternative names for the source file."""

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> str:
        """DDL schema of the parsed table."""
        return ", ".join(
            f"{name} {self.kind_of(name).data_type}" for name in self.columns
        )

    def names_of(self, name: str) -> tuple[str, ...]:
        """Return a column's canonical name and its aliases, in order of preference."""
        return (name, *self.aliases.get(name, ()))

    def kind_of(self, name: str) -> Kind:
        return self.kinds.get(name) or (
            Kind.TIME if name == RECEIVED_AT else Kind.of(name)
        )

    def rename(self, raw_df: DataFrame) -> DataFrame:
        """Select the expected columns under their canonical names, leaving values unchanged."""
        renamed_df = resolve_column_aliases(normalize_headers(raw_df), self.aliases)
        return project_available(renamed_df, (*self.columns, RECEIVED_AT))

    def parse(self, renamed_df: DataFrame) -> DataFrame:
        """Cast string columns to their target types."""
        return cast_columns(
            renamed_df, {name: self.kind_of(name) for name in renamed_df.columns}
        )

    def conform(self, raw_df: DataFrame) -> DataFrame:
        """Rename and cast the columns of a raw table. Missing columns are not added."""
        return self.parse(self.rename(raw_df))


PROFILE_ATTRIBUTES = ("ip_address", "social_media_handle", "email")

PROFILES = SourceSpec(
    "user_profile",
    ("user_id", *PROFILE_ATTRIBUTES),
    published_as="dim_user",
    other_names=("user",),
)
REGISTRATIONS = SourceSpec(
    "user_registration",
    ("user_registration_id", "user_id", "username", "email", "first_name", "last_name"),
    published_as="dim_user_registration",
)
SUBSCRIPTIONS = SourceSpec(
    "user_plan",
    ("user_registration_id", "payment_detail_id", "plan_id", "start_date", "end_date"),
    published_as="fact_user_plan",
)
PAYMENTS = SourceSpec(
    "user_payment_detail",
    (
        "payment_detail_id",
        "payment_method_code",
        "payment_method_value",
        "payment_method_expiry",
    ),
    published_as="fact_payment_detail",
)
SESSIONS = SourceSpec(
    "user_play_session",
    (
        "play_session_id",
        "user_id",
        "start_datetime",
        "end_datetime",
        "channel_code",
        "status_code",
        "total_score",
    ),
    published_as="fact_play_session",
)
PLANS = SourceSpec(
    "plan_price",
    ("plan_id", "payment_frequency_code", "cost_amount"),
    published_as="dim_plan",
    aliases={
        "payment_frequency_code": (
            "payment_frequency",
            "payment_freq_code",
            "frequency_code",
        )
    },
    other_names=("plan",),
)
FREQUENCIES = SourceSpec(
    "plan_payment_frequency",
    ("payment_frequency_code", *DESCRIPTION_COLUMNS),
    published_as="dim_payment_frequency",
    aliases={"payment_frequency_code": ("frequency_code", "payment_frequency")},
)
CHANNELS = SourceSpec(
    "channel_code",
    ("channel_code", *DESCRIPTION_COLUMNS),
    published_as="dim_channel",
    aliases={"channel_code": ("play_session_channel_code", "code")},
)
STATUSES = SourceSpec(
    "status_code",
    ("status_code", *DESCRIPTION_COLUMNS),
    published_as="dim_status",
    aliases={"status_code": ("play_session_status_code", "code")},
)

SOURCE_SPECS = (
    PROFILES,
    REGISTRATIONS,
    SUBSCRIPTIONS,
    PAYMENTS,
    SESSIONS,
    PLANS,
    FREQUENCIES,
    CHANNELS,
    STATUSES,
)


def read_table(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Read ``<name>.parquet`` or ``<name>.csv`` (file or directory) for the first name that exists."""
    for name in names:
        if Location(spark, f"{folder}/{name}.parquet").exists():
            return spark.read.parquet(f"{folder}/{name}.parquet")
        if Location(spark, f"{folder}/{name}.csv").exists():
            return read_csv(
                spark,
                f"{folder}/{name}.csv",
                multi_line=settings.is_multi_line(spark, names[0]),
            )
    raise FileNotFoundError(f"Source {names[0]} is missing from {folder}")


class Sources:
    """The source tables of one input dataset. ``sources[SESSIONS]`` returns the typed session table.

    Tables are loaded lazily, so a job requires only the sources it uses.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[SourceSpec], DataFrame],
        warehouse: Warehouse | None = None,
    ):
        self._spark = spark
        self._open_table = open_table
        self._warehouse = warehouse
        self._typed: dict[SourceSpec, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Sources":
        """Load sources from a directory of Parquet files or CSV files with headers.

        If the directory is a published warehouse, fall back to its tables where they give equivalent results,
        so reports can skip parsing. There is no fallback for profiles (the warehouse mixes them with stub
        rows), duplicate registrations, raw strings or ingestion timestamps; jobs that need these fail.
        """
        return cls(
            spark, partial(_read_source, spark, folder), Warehouse(spark, folder)
        )

    @classmethod
    def delivered(cls, spark: SparkSession, folder: str) -> "Sources":
        """Like :meth:`at`, but without the warehouse fallback, so a build never reads the tables it overwrites."""
        return cls(spark, partial(_read_source, spark, folder))

    def open_all(self) -> "Sources":
        """Eagerly open all nine tables concurrently. Raises if any is missing."""
        run_concurrently(self._spark, self.__getitem__, SOURCE_SPECS)
        return self

    def raw(self, spec: SourceSpec) -> DataFrame:
        """Return a table with canonical column names and unparsed values."""
        return spec.rename(self._open_table(spec))

    def __getitem__(self, spec: SourceSpec) -> DataFrame:
        return self._typed_or_published(
            spec, may_stand_in=spec not in (PROFILES, REGISTRATIONS)
        )

    def accounts(self) -> DataFrame:
        """Return registrations, allowing the warehouse fallback. For jobs unaffected by duplicate rows."""
        return self._typed_or_published(REGISTRATIONS, may_stand_in=True)

    def _typed_or_published(self, spec: SourceSpec, may_stand_in: bool) -> DataFrame:
        try:
            if spec not in self._typed:
                self._typed[spec] = spec.conform(self._open_table(spec))
            return self._typed[spec]
        except FileNotFoundError:
            if not (
                may_stand_in
                and self._warehouse
                and self._warehouse.has(spec.published_as)
            ):
                raise
            return spec.rename(self._warehouse.read(spec.published_as))


def _read_source(spark: SparkSession, folder: str, spec: SourceSpec) -> DataFrame:
    return read_table(spark, folder, spec.name, *spec.other_names)


def filter_received_between(
    df: DataFrame, since: date | None, until: date | None
) -> DataFrame:
    """Filter to rows received in ``[since, until)``. Bounds are at midnight; None is unbounded."""
    if since:
        df = df.filter(col(RECEIVED_AT) >= timestamp_literal(since))
    if until:
        df = df.filter(col(RECEIVED_AT) < timestamp_literal(until))
    return df
