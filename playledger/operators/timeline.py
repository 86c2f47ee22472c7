"""Skew-tolerant window functions over the ordered rows of each key.

A window partitioned by key sends all rows of that key to a single task. A :class:`Timeline`
range-partitions the rows of hot keys into consecutive *chunks* and runs the window on each chunk.
A second window runs over one summary row per chunk and propagates its result to the neighbouring
chunks. The result is identical to that of a single window, which all other keys still use.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from playledger.operators.joins import join_lookup
from playledger.operators.skew import shuffle_partitions
from playledger.sources.scratch import materialize

_CHUNK_COLUMN = "_piece"


@dataclass(frozen=True)
class Measure:
    """A window function that can be evaluated in chunks."""

    value: Column | str
    look: Callable[[Column | str, WindowSpec], Column]
    """The window function, applied both to the rows of a chunk and to the chunk summaries."""
    summarize: Callable[[Column | str, Column], Column]
    """Aggregates the values of one chunk, given the sort key of each row."""
    combine: Callable[[Column, Column], Column]
    """Merges the chunk-local result with the carry-over from other chunks."""


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_before(value: Column | str) -> Measure:
    """Build a measure for the last non-null value in the preceding rows."""
    return Measure(
        value,
        look=lambda value, window: last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda value, sort_key: max_by(
            value, when(isnotnull(value), sort_key)
        ),
        combine=coalesce,
    )


def next_value(value: Column | str) -> Measure:
    """Build a measure for the value of the next row. Values must not be null."""
    return Measure(
        value,
        look=lambda value, window: lead(value).over(window),
        summarize=min_by,
        combine=coalesce,
    )


def max_before(value: Column | str) -> Measure:
    """Build a measure for the maximum over the preceding rows; null if there are none."""
    return Measure(
        value,
        look=lambda value, window: F.max(value).over(_preceding_rows(window)),
        summarize=lambda value, _sort_key: F.max(value),
        combine=greatest,
    )


def sum_before(value: Column | str) -> Measure:
    """Build a measure for the sum over the preceding rows; 0 if there are none."""
    return Measure(
        value,
        look=lambda value, window: zeroifnull(
            F.sum(value).over(_preceding_rows(window))
        ),
        summarize=lambda value, _sort_key: F.sum(value),
        combine=lambda local, carry: local + zeroifnull(carry),
    )


def sum_over_key(value: Column | str) -> Measure:
    """Build a measure for the sum over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Measure(
        value,
        look=lambda value, window: F.sum(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarize=lambda value, _sort_key: F.sum(value),
        combine=lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by non-null ``keys`` and sorted ascending by ``order`` within each key."""

    keys: Sequence[str]
    order: Sequence[str]
    _ordinary: DataFrame
    _hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: Column | None,
    ) -> "Timeline":
        """Create a timeline, splitting ``hot`` keys into similarly sized chunks; see ``skew.detect_hot_keys``.

        Rows that tie on ``order`` stay in the same chunk, so aggregate large groups of ties first.
        """
        if hot is None:
            return cls(keys, order, df)
        range_partitioned = df.filter(hot).repartitionByRange(*keys, *order)
        # Spark samples to choose range boundaries, so materialize the chunks to keep them stable across reads.
        chunks = materialize(
            range_partitioned.withColumn(_CHUNK_COLUMN, spark_partition_id())
        )
        return cls(keys, order, df.filter(~hot), chunks)

    @property
    def rows(self) -> DataFrame:
        return (
            self._ordinary
            if self._hot is None
            else self._ordinary.unionByName(self._hot.drop(_CHUNK_COLUMN))
        )

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a transform that filters rows or adds columns between calls to :meth:`measure`."""
        return replace(
            self,
            _ordinary=transform(self._ordinary),
            _hot=None if self._hot is None else transform(self._hot),
        )

    def measure(self, **measures: Measure) -> "Timeline":
        """Add one column for each measure."""
        non_hot_df = self._look(self._ordinary, self.keys, measures)
        if self._hot is None:
            return replace(self, _ordinary=non_hot_df)
        chunk_keys = [*self.keys, _CHUNK_COLUMN]
        combined = {
            name: measure.combine(col(name), col(f"_carried.{name}"))
            for name, measure in measures.items()
        }
        partitioned_by_chunk = self._hot.repartitionById(
            shuffle_partitions(self._hot), _CHUNK_COLUMN
        )
        hot_df = join_lookup(
            self._look(partitioned_by_chunk, chunk_keys, measures),
            self._carried(measures),
            chunk_keys,
        )
        return replace(
            self,
            _ordinary=non_hot_df,
            _hot=hot_df.withColumns(combined).drop("_carried"),
        )

    def _look(
        self, df: DataFrame, partition_cols: Sequence[str], measures: dict[str, Measure]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.withColumns(
            {
                name: measure.look(measure.value, window)
                for name, measure in measures.items()
            }
        )

    def _carried(self, measures: dict[str, Measure]) -> DataFrame:
        """Compute each chunk's carry-over values from the other chunks of the same hot key."""
        sort_key = struct(*self.order)
        summaries = self._hot.groupBy(*self.keys, _CHUNK_COLUMN).agg(
            *(
                measure.summarize(measure.value, sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)
        carry = struct(
            *(
                measure.look(name, summary_window).alias(name)
                for name, measure in measures.items()
            )
        )
        return summaries.select(*self.keys, _CHUNK_COLUMN, carry.alias("_carried"))
