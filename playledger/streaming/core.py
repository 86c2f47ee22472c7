"""Helpers for reading streaming sources and running streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playledger import settings
from playledger.session import copy_session
from playledger.sources import csv
from playledger.sources.catalog import PROFILES, RECEIVED_AT, SESSIONS, SourceSpec
from playledger.sources.files import Location
from playledger.sources.scratch import materialize, scratch_scope
from playledger.sources.stored_table import StoredTable

# Without watermark eviction, state outgrows the heap. RocksDB keeps it on disk and checkpoints only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A directory where each source's files arrive under ``<folder>/<source name>``.

    CSV headers must list the source's canonical column names in order; a mismatch fails the stream.
    Parquet files store IDs and the ingestion timestamp as typed columns and the rest as strings.
    """

    folder: str
    file_format: str = "csv"
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, spec: SourceSpec) -> DataFrame:
        """Read a source as a typed streaming DataFrame."""
        columns = (
            (*spec.columns, RECEIVED_AT)
            if spec in (SESSIONS, PROFILES)
            else spec.columns
        )
        input_dir = Location(spark, f"{self.folder}/{spec.name}")
        input_dir.create_folder()  # A stream may start before its first file arrives.
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        if self.file_format == "csv":
            return spec.parse(
                csv.read_csv_stream(
                    reader,
                    input_dir.uri,
                    columns,
                    settings.is_multi_line(spark, spec.name),
                )
            )
        dtypes = {
            name: spec.kind_of(name).data_type
            for name in columns
            if name.endswith("_id") or name == RECEIVED_AT
        }
        schema = ", ".join(f"{name} {dtypes.get(name, 'string')}" for name in columns)
        return spec.parse(
            reader.load(input_dir.uri, format=self.file_format, schema=schema)
        )


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query. It resumes from the last checkpoint in the same output directory."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    """Reads the job's output table."""

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all currently available files, stop, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Copy the session with RocksDB defaults for stateful streaming. Existing settings take precedence."""
    defaults = {
        f"spark.sql.streaming.stateStore.{key}": value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    # Each partition has its own RocksDB instance, so Spark's default of 200 would overload a small cluster.
    defaults["spark.sql.shuffle.partitions"] = str(
        spark.sparkContext.defaultParallelism
    )
    return copy_session(spark, defaults | spark.conf.getAll)


def append_to_files(stream_df: DataFrame, path: str) -> StreamJob:
    """Append the stream to a Parquet directory with exactly-once semantics."""
    writer = (
        _checkpointed_writer(stream_df, path).format("parquet").option("path", path)
    )
    return StreamJob(
        writer,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def for_each_batch(
    stream_df: DataFrame,
    table: StoredTable,
    write_fn: Callable[[DataFrame, int], None],
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataStreamWriter:
    """Apply ``condense`` to each micro-batch and materialize the result so ``write_fn`` can read it repeatedly."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_fn(materialize(condense(rows)), batch_id)

    return _checkpointed_writer(stream_df, table.path).foreachBatch(process_batch)


def merge_each_batch(
    stream_df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Maintain ``table`` as ``reduce_fn`` applied to the whole stream. ``reduce_fn`` must accept its own output."""
    return for_each_batch(
        stream_df,
        table,
        lambda rows, batch_id: table.merge(rows, keys, reduce_fn, batch_id),
        condense=reduce_fn,
    )


def add_up(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum partial counts into one row per key."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def _checkpointed_writer(stream_df: DataFrame, table_path: str) -> DataStreamWriter:
    """Create a writer with a per-table checkpoint next to the table, so jobs can share an output directory."""
    return stream_df.writeStream.option("checkpointLocation", f"{table_path}_progress")
