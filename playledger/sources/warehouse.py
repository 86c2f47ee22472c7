"""The published warehouse: ``<folder>/csv/<table>`` and ``<folder>/parquet/<table>``."""

from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playledger.operators.aggregates import sort_by_key
from playledger.sources.csv import (
    infer_types,
    read_written_csv,
    format_compact_timestamps,
    write_csv,
)
from playledger.sources.files import Location
from playledger.sources.scratch import save

CSV, PARQUET = "csv", "parquet"
FORMATS = (CSV, PARQUET)

_PENDING, _DONE = "pending", "done"


class Warehouse:
    """Publishes and reads tables by name. Every write overwrites the table or raises.

    CSV timestamps have microsecond precision, except in the tables listed in ``short_times``, where each
    column uses the shortest lossless format, such as date only.
    """

    def __init__(
        self, spark: SparkSession, folder: str, short_times: Collection[str] = ()
    ):
        self.spark = spark
        self.folder = str(folder)
        self._short_times = short_times

    def path(self, name: str, file_format: str) -> str:
        return f"{self.folder}/{file_format}/{name}"

    def has(self, name: str, file_format: str = PARQUET) -> bool:
        return Location(self.spark, self.path(name, file_format)).exists()

    def publish(
        self, name: str, df: DataFrame, *, sort_key: str | None = None
    ) -> DataFrame:
        """Write a table in both formats and return the Parquet copy.

        The table is computed and sorted only once. With ``sort_key``, each copy is in ascending key order
        when its files are read in filename order.
        """
        if sort_key:
            # Persist the sorted rows because reading the Parquet copy back would lose the file order.
            df = sort_by_key(df, sort_key).persist(StorageLevel.DISK_ONLY)
        try:
            parquet_df = save(df, self.path(name, PARQUET))
            self.publish_csv(name, df if sort_key else parquet_df)
        finally:
            if sort_key:
                df.unpersist()
        if self._is_pending(name):
            self._rewrite_state(name).write_text(_DONE)
            save(parquet_df.limit(0), self._draft_path(name))
        return parquet_df

    def publish_csv(self, name: str, df: DataFrame) -> None:
        """Write a table as CSV only, preserving row order."""
        write_csv(
            format_compact_timestamps(df) if name in self._short_times else df,
            self.path(name, CSV),
        )

    def rewrite(self, name: str, df: DataFrame, *, sort_key: str | None = None) -> None:
        """Publish a table that is derived from its own published copy.

        The data is staged first, so :meth:`resume_rewrite` can recover from an interrupted write.
        """
        save(df, self._draft_path(name))
        self._rewrite_state(name).write_text(_PENDING)
        self.resume_rewrite(name, sort_key=sort_key)

    def resume_rewrite(self, name: str, *, sort_key: str | None = None) -> None:
        """Publish the staged data of a pending rewrite, unless a later publish has superseded it."""
        if self._is_pending(name):
            self.publish(
                name, self.spark.read.parquet(self._draft_path(name)), sort_key=sort_key
            )

    def read(
        self, name: str, file_format: str = PARQUET, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table in the given format. CSV columns are strings unless a schema is provided."""
        path = self.path(name, file_format)
        if not self.has(name, file_format):
            raise FileNotFoundError(
                f"Table {name} is not published as {file_format} in {self.folder}"
            )
        if file_format == CSV:
            return read_written_csv(self.spark, path, schema)
        return self.spark.read.load(path, format=PARQUET, schema=schema)

    def read_inferred(self, name: str) -> DataFrame:
        """Read the CSV copy of a table, inferring column types from its values."""
        return infer_types(self.read(name, CSV))

    def _draft_path(self, name: str) -> str:
        return f"{self.folder}/drafts/{name}"

    def _rewrite_state(self, name: str) -> Location:
        return Location(self.spark, f"{self._draft_path(name)}.state")

    def _is_pending(self, name: str) -> bool:
        state_file = self._rewrite_state(name)
        return state_file.exists() and state_file.read_text() == _PENDING
