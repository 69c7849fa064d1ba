"""Window functions over window partitions that are too large for one task.

A Spark window sorts all rows of a key in one task. Here a large window partition is range-partitioned
into consecutive slices. Each slice evaluates the window locally, and the result is then combined with
a carry value computed from the other slices, using one summary row per slice.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from beatbook.operators.skew import Lookup, Transform, find_heavy_keys
from beatbook.sources.workspace import checkpoint_and_measure


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function over one SQL expression that can be computed per slice and then merged."""

    value: str

    @abstractmethod
    def over(self, value: str, window: WindowSpec) -> Column:
        """Build the window expression, used both within a slice and across the slices of a key."""

    @abstractmethod
    def summary(self, sort_key: str) -> str:
        """Return the SQL aggregate that summarises a slice."""

    def combine(self, local: Column, carry_col: str) -> Column:
        """Combine a row's slice-local result with the value carried across slices."""
        return coalesce(local, carry_col)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class SumBefore(WindowMeasure):
    """The sum over all preceding rows, or 0 for the first row."""

    def over(self, value: str, window: WindowSpec) -> Column:
        return coalesce(expr(f"sum({value})").over(_preceding_rows(window)), lit(0))

    def summary(self, sort_key: str) -> str:
        return f"sum({self.value})"

    def combine(self, local: Column, carry_col: str) -> Column:
        return local + col(carry_col)


class Total(WindowMeasure):
    """The sum over the entire window partition."""

    def over(self, value: str, window: WindowSpec) -> Column:
        return expr(f"sum({value})").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def summary(self, sort_key: str) -> str:
        return f"sum({self.value})"

    def combine(self, local: Column, carry_col: str) -> Column:
        return col(carry_col)


class MaxBefore(WindowMeasure):
    """The maximum over all preceding rows."""

    def over(self, value: str, window: WindowSpec) -> Column:
        return expr(f"max({value})").over(_preceding_rows(window))

    def summary(self, sort_key: str) -> str:
        return f"max({self.value})"

    def combine(self, local: Column, carry_col: str) -> Column:
        return greatest(local, carry_col)


class MinBefore(WindowMeasure):
    """The minimum over all preceding rows."""

    def over(self, value: str, window: WindowSpec) -> Column:
        return expr(f"min({value})").over(_preceding_rows(window))

    def summary(self, sort_key: str) -> str:
        return f"min({self.value})"

    def combine(self, local: Column, carry_col: str) -> Column:
        return least(local, carry_col)


class Previous(WindowMeasure):
    """The previous non-null value. Wrap the value in a struct to preserve nulls."""

    def over(self, value: str, window: WindowSpec) -> Column:
        return expr(f"lag({value}) IGNORE NULLS").over(window)

    def summary(self, sort_key: str) -> str:
        return (
            f"max_by({self.value}, {sort_key}) FILTER (WHERE {self.value} IS NOT NULL)"
        )


class Next(WindowMeasure):
    """The next non-null value. Wrap the value in a struct to preserve nulls."""

    def over(self, value: str, window: WindowSpec) -> Column:
        return expr(f"lead({value}) IGNORE NULLS").over(window)

    def summary(self, sort_key: str) -> str:
        return (
            f"min_by({self.value}, {sort_key}) FILTER (WHERE {self.value} IS NOT NULL)"
        )


@dataclass(frozen=True)
class OrderedWindow:
    """A window partitioned by `keys` and sorted ascending by `order`. Distinct rows of a key must not tie."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def globally(cls, df: DataFrame, order: Sequence[str]) -> Self:
        """Create a global window over all rows."""
        return cls._slicing([], order, None, df)

    @classmethod
    def per_key(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prepare: Transform | None = None,
        copies_harmless: bool = False,
    ) -> Self:
        """Create a window over each key's distinct rows, after applying the optional row-wise transform `prepare`.

        Only heavy keys are sliced. The others are shuffled once for both deduplication and sorting, and
        skip deduplication if `copies_harmless` is set.
        """
        heavy_keys = find_heavy_keys(df, keys, prepare)
        df = prepare(df) if prepare else df
        unskewed = df if heavy_keys is None else heavy_keys.without(df)
        # Each unskewed key is a single slice. Using its hash as the slice ID lets the sort compare integers, not strings.
        partitioned = unskewed.withColumn("_slice", xxhash64(*keys)).repartition(
            "_slice"
        )
        whole = partitioned if copies_harmless else partitioned.distinct()
        if heavy_keys is None:
            return cls(keys, order, whole, None)
        return cls._slicing(keys, order, whole, heavy_keys.only(df).distinct())

    @classmethod
    def _slicing(
        cls,
        keys: Sequence[str],
        order: Sequence[str],
        whole: DataFrame | None,
        to_slice: DataFrame,
    ) -> Self:
        # Range bounds are sampled, so checkpoint to ensure that every consumer sees the same slices.
        partitioned = to_slice.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
        sliced, is_split = checkpoint_and_measure(
            partitioned, "min(_slice) < max(_slice)"
        )
        return (
            cls(keys, order, whole, sliced)
            if is_split or whole is not None
            else cls(keys, order, sliced, None)
        )

    def add(self, **measures: WindowMeasure) -> Self:
        """Append a column for each measure."""
        slice_window = Window.partitionBy("_slice", *self.keys).orderBy(*self.order)
        local_cols = {
            name: measure.over(measure.value, slice_window)
            for name, measure in measures.items()
        }
        whole = None if self.whole is None else self.whole.withColumns(local_cols)
        sliced = (
            None
            if self.sliced is None
            else self._add_across_slices(measures, local_cols)
        )
        return replace(self, whole=whole, sliced=sliced)

    def add_recent_count(self, name: str, lookback: int) -> Self:
        """Add a rolling count of the key's rows whose first order column (an integer, e.g. a day) is 1 to `lookback` lower."""
        time_col = self.order[0]
        whole, sliced = self.whole, self.sliced
        if whole is not None:
            whole = whole.withColumn(
                name, _trailing_sum("1", ["_slice", *self.keys], time_col, lookback)
            )
        if sliced is not None:
            counts = sliced.groupBy(self._key(), time_col).count()
            counts = counts.withColumn(
                name, _trailing_sum("count", ["_key"], time_col, lookback)
            )
            rolling_counts = Lookup(counts.drop("count"), ["_key", time_col])
            sliced = rolling_counts.join(sliced.select("*", self._key()), "inner").drop(
                "_key"
            )
        return replace(self, whole=whole, sliced=sliced)

    def where(self, condition: Column | str) -> Self:
        """Filter the rows; measures added afterwards see only the remaining rows."""
        whole, sliced = (
            None if df is None else df.where(condition)
            for df in (self.whole, self.sliced)
        )
        return replace(self, whole=whole, sliced=sliced)

    def rows(self) -> DataFrame:
        """Return the rows with their measure columns."""
        first, *rest = (
            df.drop("_slice") for df in (self.whole, self.sliced) if df is not None
        )
        return first.unionByName(rest[0]) if rest else first

    def _key(self) -> Column:
        """Pack the key columns into a struct for null-safe equality."""
        return expr(f"struct({', '.join(self.keys) or 0}) AS _key")

    def _add_across_slices(
        self, measures: dict[str, WindowMeasure], local_cols: dict[str, Column]
    ) -> DataFrame:
        keyed = self.sliced.select("*", self._key())
        sort_key = f"struct({', '.join(self.order)})"
        carry_measures = {
            f"_carried_{name}": measure for name, measure in measures.items()
        }
        cross_slice_window = Window.partitionBy("_key").orderBy("_slice")
        carry_df = (
            keyed.groupBy("_key", "_slice")
            .agg(
                *(
                    expr(f"{measure.summary(sort_key)} AS {name}")
                    for name, measure in carry_measures.items()
                )
            )
            .withColumns(
                {
                    name: measure.over(name, cross_slice_window)
                    for name, measure in carry_measures.items()
                }
            )
        )
        # A slice boundary splits at most one key, so `carry_df` has at most (slices + heavy keys) rows to broadcast.
        return (
            keyed.join(broadcast(carry_df), ["_key", "_slice"])
            .withColumns(
                {
                    name: measure.combine(local_cols[name], f"_carried_{name}")
                    for name, measure in measures.items()
                }
            )
            .drop("_key", *carry_measures)
        )


def _trailing_sum(
    value: str, keys: Sequence[str], time_col: str, lookback: int
) -> Column:
    # Spark recomputes a sliding frame every time it moves; subtracting two running sums takes one pass.
    window = Window.partitionBy(*keys).orderBy(time_col)
    sum_before_current, sum_before_lookback = (
        coalesce(
            expr(f"sum({value})").over(
                window.rangeBetween(Window.unboundedPreceding, -offset)
            ),
            lit(0),
        )
        for offset in (1, lookback + 1)
    )
    return sum_before_current - sum_before_lookback


def rank_all(counts: DataFrame, key: str, ascending: bool = False) -> DataFrame:
    """Rank a table of counts of any size by ``n``, descending by default; ties go to the smaller key.

    Adds a 1-based ``rank`` and ``n_through``, the cumulative sum of ``n`` up to and including that rank.
    """
    window = OrderedWindow.globally(
        counts.withColumn("_size", expr("n" if ascending else "-n")), ["_size", key]
    )
    ranked = window.add(_ahead=SumBefore("1"), _n_ahead=SumBefore("n")).rows()
    return ranked.selectExpr(
        "_ahead + 1 AS rank", *counts.columns, "_n_ahead + n AS n_through"
    )
