"""A partitioned Parquet table with atomic batch merges.

Overwriting partitions in place loses data if the job fails mid-write, so each partition has two directories,
``<path>/data/part=<n>/slot=<0 or 1>``. An update overwrites the inactive slot and then writes a small commit
file listing the active slots. An interrupted update is invisible to readers and safe to retry, and at most
two copies of a partition are stored. Concurrent writers are not supported.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    when,
)
from pyspark.sql.types import StructType

from playledger import settings
from playledger.functions.timestamps import day_bucket
from playledger.operators.aggregates import union_all
from playledger.operators.joins import join_skewed
from playledger.operators.skew import (
    fits_broadcast,
    is_small_lookup,
    estimate_source_bytes,
)
from playledger.sources.files import Location
from playledger.sources.scratch import materialize, scratch_scope

_FINE_ID_RANGES = 1 << 16
_COARSE_ID_BITS = 8
_SMALL_FILE_BYTES = 4 << 20


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme shared by the stored tables in a directory."""

    days: int
    ids: int

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Layout":
        """Load a directory's layout. On first use, it is set permanently from the session config."""
        layout_file = Location(spark, f"{folder}/layout.json")
        if not layout_file.exists():
            layout_file.create_text(
                json.dumps(
                    asdict(
                        cls(
                            settings.partition_days(spark),
                            settings.partition_ids(spark),
                        )
                    )
                )
            )
        return cls(**json.loads(layout_file.read_text()))

    def by_id(self, key: str) -> Column:
        """Range-partition by ID, so that sequential IDs touch few partitions per batch.

        Negative and very large IDs share 256 coarse ranges, which bounds the number of partitions.
        """
        coarse_partition = bitwise_not(shiftrightunsigned(key, 64 - _COARSE_ID_BITS))
        in_fine_range = col(key).between(0, self.ids * _FINE_ID_RANGES)
        return when(in_fine_range, floor(col(key) / self.ids)).otherwise(
            coarse_partition
        )

    def by_day(self, time: Column | str) -> Column:
        """Partition by ranges of calendar days."""
        return day_bucket(time, self.days)


@dataclass
class _Commit:
    number: int = 0
    last_batch: int = -1
    slots: dict[str, int] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A table of distinct rows. ``partition`` must be a non-null integer expression with bounded cardinality."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column,
    ):
        self.path = path
        self._spark = spark
        self._schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._partition = partition

    def partitions(self) -> list[int]:
        """Return the non-empty partitions."""
        return [
            int(part)
            for part, row_count in self._latest().row_counts.items()
            if row_count
        ]

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``."""
        return [row[0] for row in rows.select(self._partition).distinct().collect()]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot of all or selected partitions. It remains valid through the next commit."""
        commit = self._latest()
        requested_parts = commit.slots if partitions is None else map(str, partitions)
        non_empty_parts = (
            part for part in requested_parts if commit.row_counts.get(part)
        )
        paths = [
            f"{self.path}/data/part={part}/slot={commit.slots[part]}"
            for part in non_empty_parts
        ]
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return (
            df if paths else df.limit(0)
        )  # Lets the optimizer eliminate joins against an empty relation.

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
        partitions: Sequence[int] | None = None,
    ) -> None:
        """Replace the stored rows for each incoming key with ``reduce_fn`` applied to the stored and new rows.

        Only ``partitions`` are scanned, defaulting to those of the new rows. Passing a ``batch`` ID
        makes the merge idempotent. Batch IDs must be increasing.
        """
        if batch is not None and batch <= self._latest().last_batch:
            return
        if partitions is None:
            partitions = self.partitions() and self.partitions_of(rows)
        affected_df = self.read(partitions)
        with scratch_scope():
            if set(partitions) & set(self.partitions()):
                affected_df = join_skewed(
                    affected_df,
                    rows.select(*keys).distinct(),
                    keys,
                    "left_semi",
                    null_safe=True,
                )
                if not fits_broadcast(rows):
                    affected_df = materialize(
                        affected_df
                    )  # Used twice; avoid repeating the shuffle.
            self.exchange(affected_df, reduce_fn(affected_df.unionByName(rows)), batch)

    def upsert(
        self,
        rows: DataFrame,
        key: str,
        deduplicate_fn: Callable[[DataFrame, str], DataFrame],
    ) -> None:
        """Like :meth:`merge`, for a table with one row per non-null key.

        ``deduplicate_fn`` selects that row from the stored and new rows. It also receives the name of a boolean
        column that flags stored rows. It must preserve that column and prefer the stored row to an identical
        new one, so changes can be detected without comparing rows. A row's key must determine its partition.
        """
        key_ranges = rows.groupBy(self._partition).agg(F.min(key), F.max(key)).collect()
        if not key_ranges:
            return
        partitions, min_keys, max_keys = zip(*key_ranges)
        stored_df = self.read(partitions).filter(
            col(key).between(min(min_keys), max(max_keys))
        )
        combined_df = stored_df.withColumn("_stored", lit(True)).unionByName(
            rows.withColumn("_stored", lit(False))
        )
        with scratch_scope():
            inserts_df = materialize(
                deduplicate_fn(combined_df, "_stored")
                .filter(~col("_stored"))
                .to(self._schema)
            )
            if count_deltas := self._count_by_partition(inserts_df):
                deletes_df = materialize(
                    stored_df.select(key).join(inserts_df.select(key), key, "left_semi")
                )
                count_deltas.subtract(self._count_by_partition(deletes_df))
                self._replace(deletes_df, inserts_df, col(key), count_deltas)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, batch: int | None = None
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, rewriting only the partitions that differ."""
        columns = self._schema.names
        signed_df = (
            new_df.to(self._schema)
            .withColumn("_sign", lit(1))
            .unionByName(old_df.withColumn("_sign", lit(-1)))
        )
        with scratch_scope():
            changes_df = materialize(
                signed_df.groupBy(*columns)
                .agg(F.sum("_sign").alias("_sign"))
                .filter("_sign != 0")
            )
            if count_deltas := dict(
                changes_df.groupBy(self._partition.cast("string"))
                .sum("_sign")
                .collect()
            ):
                inserts_df, deletes_df = (
                    changes_df.filter(col("_sign") == sign).drop("_sign")
                    for sign in (1, -1)
                )
                if not is_small_lookup(deletes_df):
                    deletes_df = materialize(
                        deletes_df
                    )  # Get a size estimate that excludes the inserts.
                self._replace(
                    deletes_df, inserts_df, struct(*columns), count_deltas, batch
                )

    def _count_by_partition(self, rows: DataFrame) -> Counter[str]:
        return Counter(
            dict(rows.groupBy(self._partition.cast("string")).count().collect())
        )

    def _replace(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        join_key: Column,
        count_deltas: dict[str, int],
        batch: int | None = None,
    ) -> None:
        """Rewrite and commit the partitions in ``count_deltas``. Deleted rows are matched on ``join_key``.

        Rows are shuffled by partition only when needed to avoid writing many small files.
        """
        commit = self._latest()
        stored_df = self.read(count_deltas)
        can_broadcast = is_small_lookup(deletes_df)
        deletes_df = deletes_df.select(join_key.alias("_removed"))
        retained_df = stored_df.join(
            broadcast(deletes_df) if can_broadcast else deletes_df,
            join_key == col("_removed"),
            "left_anti",
        )
        direct_dfs, rebalance_dfs = [], []
        (
            direct_dfs
            if can_broadcast and _has_large_files_after_split(stored_df, 1)
            else rebalance_dfs
        ).append(retained_df)
        (
            direct_dfs
            if can_broadcast
            and _has_large_files_after_split(inserts_df, len(count_deltas))
            else rebalance_dfs
        ).append(inserts_df)
        for part, delta in count_deltas.items():
            commit.slots[part] = 1 - commit.slots.get(part, 1)
            commit.row_counts[part] = commit.row_counts.get(part, 0) + delta
        self._write(
            direct_dfs,
            rebalance_dfs,
            [int(part) for part in count_deltas if commit.slots[part]],
        )
        commit.number += 1
        commit.last_batch = commit.last_batch if batch is None else batch
        self._commit_file(commit.number).write_text(json.dumps(asdict(commit)))

    def _write(
        self,
        direct_dfs: list[DataFrame],
        rebalance_dfs: list[DataFrame],
        slot_one_parts: list[int],
    ) -> None:
        partition_cols = {
            "part": self._partition,
            "slot": self._partition.isin(slot_one_parts).cast("int"),
        }
        output_dfs = [df.withColumns(partition_cols) for df in direct_dfs]
        if rebalance_dfs:
            output_dfs.append(
                union_all(rebalance_dfs)
                .withColumns(partition_cols)
                .hint("rebalance", "part")
            )
        writer = union_all(output_dfs).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            f"{self.path}/data", mode="overwrite", partitionBy=["part", "slot"]
        )

    def _commit_file(self, number: int) -> Location:
        return Location(self._spark, f"{self.path}/commit-{number % 2}.json")

    def _latest(self) -> _Commit:
        """Return the latest valid commit. Two files alternate, so a truncated write leaves the previous one intact."""
        commits = [_Commit()]
        for file in filter(Location.exists, map(self._commit_file, (0, 1))):
            with suppress(json.JSONDecodeError):
                commits.append(_Commit(**json.loads(file.read_text())))
        return max(commits, key=lambda commit: commit.number)


def _has_large_files_after_split(rows: DataFrame, pieces: int) -> bool:
    """Return whether the average input file size divided by ``pieces`` is at least the small-file threshold."""
    return (
        estimate_source_bytes(rows)
        >= len(rows.inputFiles()) * pieces * _SMALL_FILE_BYTES
    )
