"""Skew-aware window functions.

Regular keys use a standard window, which sorts all rows of a key in one task. Hot-key rows are
range partitioned into consecutive slices instead. The window runs on each slice, and a summary with
one row per slice supplies the values needed from other slices: boundary rows, counts and sums.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.decimals import exact_add
from martwright.operators.joins import join_null_safe
from martwright.operators.skew import find_crowd
from martwright.workspace import materialize

# Slices are hash partitioned across tasks, so using several per task balances the load.
SLICES_PER_TASK = 4
MAX_SLICES = 50_000

Order = Sequence[Column | str]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class WindowFunction(ABC):
    """A window function that can be computed slice by slice."""

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Compute the function within a slice, as if it contained all of the key's rows."""

    @abstractmethod
    def across(self, slice_window: WindowSpec) -> Column:
        """Compute the contribution from other slices, using a window over per-slice aggregates."""

    def combine(self, within: Column, across: Column) -> Column:
        """Combine both partial results into the final value. ``across`` is null if no other slice contributes."""
        return F.coalesce(within + across, within)


@dataclass
class Lag(WindowFunction):
    """The column's value in the key's previous row. The sort order must have no ties."""

    column: str

    # Wrapping the value in a struct distinguishes a null value from a missing adjacent row.
    def within(self, row_window: WindowSpec) -> Column:
        return F.lag(F.struct(self.column)).over(row_window)

    def across(self, slice_window: WindowSpec) -> Column:
        return F.lag(F.max_by(F.struct(self.column), "_position")).over(slice_window)

    def combine(self, within: Column, across: Column) -> Column:
        return F.coalesce(within, across)[self.column]


class Lead(Lag):
    """The column's value in the key's next row. The sort order must have no ties."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.lead(F.struct(self.column)).over(row_window)

    def across(self, slice_window: WindowSpec) -> Column:
        return F.lead(F.min_by(F.struct(self.column), "_position")).over(slice_window)


class Rank(WindowFunction):
    """The row's 1-based rank within its key, with gaps after ties, as a bigint."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.rank().over(row_window).cast("bigint")

    def across(self, slice_window: WindowSpec) -> Column:
        return F.sum(F.count("*")).over(_preceding_frame(slice_window))


@dataclass
class RunningSum(WindowFunction):
    """The cumulative sum of a non-null column per key, including the current row and any rows tied with it."""

    column: str

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.column).over(row_window)

    def across(self, slice_window: WindowSpec) -> Column:
        return F.sum(F.sum(self.column)).over(_preceding_frame(slice_window))


class RunningDecimalSum(RunningSum):
    """A running sum of a decimal(38,9) column that preserves all nine decimal places."""

    def combine(self, within: Column, across: Column) -> Column:
        return F.when(across.isNull(), within).otherwise(exact_add(within, across))


@dataclass
class PartitionSum(WindowFunction):
    """The sum of a column over all of the key's rows."""

    column: str

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.column).over(_unbounded_frame(row_window))

    def across(self, slice_window: WindowSpec) -> Column:
        return F.sum(F.sum(self.column)).over(_unbounded_frame(slice_window))

    def combine(self, within: Column, across: Column) -> Column:
        return F.coalesce(across, within)


@dataclass(frozen=True)
class SkewAwareWindows:
    """Rows partitioned by key for chained per-key transformations, with hot keys handled separately.

    Regular keys are shuffled once, regardless of how many windows and aggregations by key follow.
    """

    keys: Sequence[str]
    ordinary: DataFrame
    crowded: DataFrame | None = None
    slices: int = 1

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Split a DataFrame read directly from storage into regular and hot keys. Scans the keys eagerly."""
        hot_keys = find_crowd(df, keys)
        if not hot_keys:
            return cls(keys, df.repartition(*keys))
        num_tasks = min(
            2 * hot_keys.weight,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        num_slices = min(SLICES_PER_TASK * num_tasks, MAX_SLICES)
        is_hot_key = hot_keys.holds(keys)
        return cls(
            keys,
            df.where(~is_hot_key).repartition(*keys),
            df.where(is_hot_key),
            num_slices,
        )

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation, which must preserve the key columns and process each key independently."""
        return replace(
            self,
            ordinary=step(self.ordinary),
            crowded=None if self.crowded is None else step(self.crowded),
        )

    def where(self, condition: Column | str) -> Self:
        """Filter rows by a condition."""
        return self.transform(lambda df: df.where(condition))

    def select(self, *columns: Column | str) -> Self:
        """Select the keys and ``columns``. Call this before ``with_windows``, which materializes hot-key rows."""
        return self.transform(lambda df: df.select(*self.keys, *columns))

    def with_windows(self, order: Order, **functions: WindowFunction) -> Self:
        """Add a column for each of ``functions``, partitioned by key and sorted by ``order``."""
        key_window = Window.partitionBy(*self.keys).orderBy(*order)
        regular_df = self.ordinary.withColumns(
            {name: func.within(key_window) for name, func in functions.items()}
        )
        final_values = {
            name: func.combine(F.col(name), F.lit(None))
            for name, func in functions.items()
        }
        hot_df = None if self.crowded is None else self._by_slice(order, functions)
        return replace(
            self, ordinary=regular_df.withColumns(final_values), crowded=hot_df
        )

    def rows(self) -> DataFrame:
        """Return the union of the regular and hot-key rows."""
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )

    def _by_slice(
        self, order: Order, functions: Mapping[str, WindowFunction]
    ) -> DataFrame:
        sorted_df = self.crowded.repartitionByRange(
            self.slices, *self.keys, *order
        ).sortWithinPartitions(*order)
        # Range boundaries vary between evaluations, so materialize the slices to keep them stable.
        sliced_df = materialize(
            sorted_df.withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_position": F.monotonically_increasing_id(),
                }
            )
        )
        slice_keys = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        summary_df = sliced_df.groupBy(slice_keys).agg(
            *(
                func.across(slice_window).alias(f"_across_{name}")
                for name, func in functions.items()
            )
        )
        row_window = Window.partitionBy(slice_keys).orderBy(*order)
        # Set the partition count explicitly, or AQE could coalesce highly compressed slices into one partition.
        repartitioned_df = sliced_df.repartition(
            math.ceil(self.slices / SLICES_PER_TASK), *slice_keys
        )
        windowed_df = repartitioned_df.withColumns(
            {name: func.within(row_window) for name, func in functions.items()}
        )
        # The broadcast has one row per hot key plus one per slice boundary: at most MAX_CROWDED_KEYS + MAX_SLICES.
        joined_df = join_null_safe(
            windowed_df, F.broadcast(summary_df), slice_keys, "left"
        )
        final_values = {
            name: func.combine(F.col(name), F.col(f"_across_{name}"))
            for name, func in functions.items()
        }
        return joined_df.withColumns(final_values).select(
            *self.crowded.columns, *functions
        )


def with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    step: Callable[[DataFrame], DataFrame] = lambda df: df,
    from_storage: bool = False,
    **functions: WindowFunction,
) -> DataFrame:
    """Add window function columns to the result of a join or aggregation. Without keys, the window is global.

    The input is materialized eagerly, so select only the columns needed. Set ``from_storage`` to skip this for input
    read directly from storage. ``step`` (see ``SkewAwareWindows.transform``) runs before the windows
    and shares their shuffle.
    """
    if not keys:
        single_key_df = df.withColumn("_all", F.lit(True))
        return with_windows(
            single_key_df, ["_all"], order, step, from_storage, **functions
        ).drop("_all")
    materialized_df = df if from_storage else materialize(df)
    return (
        SkewAwareWindows.of(materialized_df, keys)
        .transform(step)
        .with_windows(order, **functions)
        .rows()
    )
