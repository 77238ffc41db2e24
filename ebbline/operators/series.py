"""Skew-tolerant window operations on ordered series of any length.

A window partitioned by symbol puts a whole series into one task, and one intraday series can hold
a third of a table. `build_series` therefore splits long series into chunks. Windows run within a chunk,
and context is passed across chunk boundaries: overlap rows for lags and rolling frames, and one
summary row per chunk for running totals. Results match those of a plain window. If no series
is skewed, the plan is also that of a plain window: one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbline.operators.chunks import (
    CHUNK_COL,
    IS_OWN_COL,
    find_skewed_series,
    plan_chunk_boundaries,
    spread,
)
from ebbline.sources.folders import checkpoint

_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT = (Window.unboundedPreceding, -1)
_FRAME_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)

_MergeFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class BoundedWindowExpr:
    """A window expression over a fixed number of rows before and after each row."""

    over: Callable[[WindowSpec], Column]
    before: int = 0
    after: int = 0


def lag(value: Column | str, offset: int = 1) -> BoundedWindowExpr:
    """Return the value `offset` rows before the current row."""
    return BoundedWindowExpr(F.lag(value, offset).over, before=offset)


def lead(value: Column | str, offset: int = 1) -> BoundedWindowExpr:
    """Return the value `offset` rows after the current row."""
    return BoundedWindowExpr(F.lead(value, offset).over, after=offset)


def rolling_min(value: str, length: int) -> BoundedWindowExpr:
    """Return the minimum of the last `length` finite values, including the current row, or null if any is missing."""
    null_sentinel = F.lit(float("-inf"))

    def apply_window(window: WindowSpec) -> Column:
        minimum = F.min(F.coalesce(value, null_sentinel)).over(
            window.rowsBetween(1 - length, Window.currentRow)
        )
        return F.when(
            F.lag(value, length - 1).over(window).isNotNull(),
            F.nullif(minimum, null_sentinel),
        )

    return BoundedWindowExpr(apply_window, before=length - 1)


def rolling_any(condition: str, length: int) -> BoundedWindowExpr:
    """Return whether a condition holds on any of the last `length` rows, including the current row."""

    def apply_window(window: WindowSpec) -> Column:
        return F.max(F.expr(condition)).over(
            window.rowsBetween(1 - length, Window.currentRow)
        )

    return BoundedWindowExpr(apply_window, before=length - 1)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that ignores nulls and whose partial results for consecutive chunks can be merged.

    Attributes:
        value: The expression to aggregate.
        reduce: The aggregate, as a window function.
        combine: Merges two non-null partial results, the earlier one first.
        is_last: Whether the aggregate takes the last value, and so depends on row order.
    """

    value: Column
    reduce: Callable[[Column], Column]
    combine: _MergeFunction
    is_last: bool = False

    def of_chunk(self, order_col: str) -> Column:
        """Aggregate a whole chunk, whose rows need not be sorted."""
        if self.is_last:
            return F.max_by(
                self.value, F.when(self.value.isNotNull(), F.col(order_col))
            )
        return self.reduce(self.value)


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def total(value: Column | str) -> MergeableAggregate:
    """Build a sum aggregate."""
    return MergeableAggregate(
        _to_column(value), F.sum, lambda left, right: left + right
    )


def count(condition: str = "true") -> MergeableAggregate:
    """Build an aggregate that counts the rows matching a condition."""
    return total(f"if({condition}, 1L, 0L)")


def product(value: Column | str) -> MergeableAggregate:
    """Build a product aggregate."""
    return MergeableAggregate(
        _to_column(value), F.product, lambda left, right: left * right
    )


def highest(value: Column | str) -> MergeableAggregate:
    """Build a maximum aggregate."""
    return MergeableAggregate(_to_column(value), F.max, F.greatest)


def lowest(value: Column | str) -> MergeableAggregate:
    """Build a minimum aggregate."""
    return MergeableAggregate(_to_column(value), F.min, F.least)


def latest(value: Column | str) -> MergeableAggregate:
    """Build an aggregate that takes the last non-null value."""
    return MergeableAggregate(
        _to_column(value),
        lambda column: F.last(column, True),
        lambda _, right: right,
        is_last=True,
    )


@dataclass(frozen=True)
class Series:
    """Rows ordered within each key. Create one with `build_series`.

    Attributes:
        is_long: A predicate matching the series that are chunked, if any. When set, `rows` has a chunk column.
        n_rows: An upper bound on the total row count, or 0 if the rows were not counted.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    is_long: Column | None = None
    n_rows: int = 0

    @property
    def is_cut(self) -> bool:
        """Whether any series is split into chunks."""
        return self.is_long is not None

    def with_columns(self, **columns: Column) -> Series:
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def transform(self, func: Callable[..., DataFrame], *args: object) -> Series:
        """Apply a transformation that preserves all rows and columns, such as a lookup or a checkpoint."""
        return replace(self, rows=func(self.rows, *args))

    def running(self, **aggregates: MergeableAggregate) -> Series:
        """Add aggregates of the rows up to and including each row."""
        return self._fold(
            aggregates, F.asc, _FRAME_THROUGH_CURRENT, _FRAME_BEFORE_CURRENT
        )

    def before(self, **aggregates: MergeableAggregate) -> Series:
        """Add aggregates of the rows strictly before each row."""
        return self._fold(
            aggregates, F.asc, _FRAME_BEFORE_CURRENT, _FRAME_BEFORE_CURRENT
        )

    def after(self, **aggregates: MergeableAggregate) -> Series:
        """Add aggregates of the rows strictly after each row.

        The series is sorted descending, because Spark recomputes an unbounded following frame for every row.
        """
        if any(agg.is_last for agg in aggregates.values()):
            raise ValueError("use `upcoming` to find the next value")
        return self._fold(
            aggregates, F.desc, _FRAME_BEFORE_CURRENT, _FRAME_BEFORE_CURRENT
        )

    def overall(self, **aggregates: MergeableAggregate) -> Series:
        """Add aggregates of the whole series to each of its rows."""
        return self._fold(aggregates, F.asc, _FRAME_ALL_ROWS, _FRAME_ALL_ROWS)

    def upcoming(self, **values: Column) -> Series:
        """Add the first non-null value strictly after each row, in one forward pass."""

        def with_next_non_null(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {
                    name: F.expr(f"lead({name}) IGNORE NULLS").over(window)
                    for name in values
                }
            )

        values_df = self.rows.withColumns(values)
        local_df = with_next_non_null(
            values_df, Window.partitionBy(*self._chunk_key).orderBy(self.order)
        )
        if not self.is_cut:
            return replace(self, rows=local_df)
        first_values = {
            name: F.expr(f"min_by({name}, if({name} IS NULL, NULL, {self.order}))")
            for name in values
        }
        carry_df = with_next_non_null(
            self._per_chunk(values_df, first_values),
            Window.partitionBy(*self.keys).orderBy(CHUNK_COL),
        )
        return self._receive(local_df, carry_df, dict.fromkeys(values, F.coalesce))

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return a running window partitioned by chunk and `extra_keys`. Use `carry` to pass state between chunks."""
        return (
            Window.partitionBy(*self._chunk_key, *extra_keys)
            .orderBy(self.order)
            .rowsBetween(*_FRAME_THROUGH_CURRENT)
        )

    def carry(
        self,
        aggregates: Mapping[str, Column],
        update_state: Callable[[Series], Series],
        **initial_state: Column,
    ) -> Series:
        """Add the state carried over from preceding chunks, in one pass regardless of the number of aggregates.

        Args:
            aggregates: Aggregate expressions that summarize a chunk.
            update_state: Takes the chunk summaries as a series and adds the state at the end of each chunk.
            initial_state: The state columns and their values at the start of a series.
        """
        if not self.is_cut:
            return self.with_columns(**initial_state)
        states = update_state(
            Series(self._per_chunk(self.rows, aggregates), self.keys, CHUNK_COL)
        )
        carry_window = Window.partitionBy(*self.keys).orderBy(CHUNK_COL)
        carry_df = states.rows.select(
            *self._chunk_key,
            *(F.lag(name).over(carry_window).alias(name) for name in initial_state),
        )
        merge_fns = dict.fromkeys(
            initial_state, lambda initial, carried: F.coalesce(carried, initial)
        )
        return self._receive(
            self.rows.withColumns(initial_state), checkpoint(carry_df), merge_fns
        )

    def derive(self, df: DataFrame, keys: Sequence[str], order_col: str) -> Series:
        """Build a `Series` from rows derived from this one. The derived series must be no longer than the source."""
        return (
            build_series(checkpoint(df), keys, order_col)
            if self.is_cut
            else Series(df, tuple(keys), order_col)
        )

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition derived rows into tasks of bounded size. `df` must have no more rows than this series."""
        return spread(df, self.n_rows, *keys)

    def per_period(
        self, name: str, period: Column, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Aggregate to one row per series and period, partitioned so that windows by series need no further shuffle.

        Chunks are pre-aggregated locally, and only the partial results are shuffled. All results for a series
        end up in one task, so the periods must have low cardinality, such as days.
        """
        by_chunk = self.rows.groupBy(*self._chunk_key, period.alias(name))
        partials_df = by_chunk.agg(
            *(
                agg.of_chunk(self.order).alias(column)
                for column, agg in aggregates.items()
            )
        )
        if not self.is_cut:
            return partials_df
        final_aggs = (
            replace(agg, value=F.col(column)).of_chunk(CHUNK_COL).alias(column)
            for column, agg in aggregates.items()
        )
        return (
            self.spread(partials_df, *self.keys)
            .groupBy(*self.keys, name)
            .agg(*final_aggs)
        )

    @property
    def _chunk_key(self) -> list[str]:
        return [*self.keys, CHUNK_COL] if self.is_cut else list(self.keys)

    def _per_chunk(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        by_chunk = df.filter(self.is_long).groupBy(*self._chunk_key)
        return by_chunk.agg(*(agg.alias(name) for name, agg in aggregates.items()))

    def _fold(
        self,
        aggregates: Mapping[str, MergeableAggregate],
        direction: Callable[[str], Column],
        local_frame: tuple[int, int],
        carry_frame: tuple[int, int],
    ) -> Series:
        local_window = (
            Window.partitionBy(*self._chunk_key)
            .orderBy(direction(self.order))
            .rowsBetween(*local_frame)
        )
        local_df = self.rows.withColumns(
            {
                name: agg.reduce(agg.value).over(local_window)
                for name, agg in aggregates.items()
            }
        )
        if not self.is_cut:
            return replace(self, rows=local_df)

        def build_merge_fn(agg: MergeableAggregate) -> _MergeFunction:
            if carry_frame == _FRAME_ALL_ROWS:
                return lambda local, carried: F.coalesce(carried, local)
            return lambda local, carried: F.coalesce(
                agg.combine(carried, local), local, carried
            )

        carry_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(CHUNK_COL))
            .rowsBetween(*carry_frame)
        )
        partials_df = self._per_chunk(
            self.rows,
            {name: agg.of_chunk(self.order) for name, agg in aggregates.items()},
        )
        carry_df = partials_df.withColumns(
            {
                name: agg.reduce(F.col(name)).over(carry_window)
                for name, agg in aggregates.items()
            }
        )
        # Aggregations are often chained, and without a checkpoint each one would double the query plan.
        return self._receive(
            local_df,
            checkpoint(carry_df),
            {name: build_merge_fn(agg) for name, agg in aggregates.items()},
        )

    def _receive(
        self,
        local_df: DataFrame,
        carry_df: DataFrame,
        merge_fns: Mapping[str, _MergeFunction],
    ) -> Series:
        """Merge the values carried from other chunks, one row per chunk, into the chunk-local results."""
        carry_df = carry_df.withColumnsRenamed(
            {name: f"_handed_{name}" for name in merge_fns}
        )
        merged_df = (
            local_df.join(F.broadcast(carry_df), self._chunk_key, "left")
            .withColumns(
                {
                    name: merge(F.col(name), F.col(f"_handed_{name}"))
                    for name, merge in merge_fns.items()
                }
            )
            .drop(*(f"_handed_{name}" for name in merge_fns))
        )
        return replace(self, rows=merged_df)

    def _arranged(
        self,
        version: str | None,
        gap: str | None,
        index: str | None,
        nearby: Mapping[str, BoundedWindowExpr],
    ) -> Series:
        """Deduplicate by version, add the `nearby` columns and drop overlap rows, all in one shuffle and one sort."""
        chunk_partition = Window.partitionBy(*self._chunk_key)
        window = chunk_partition.orderBy(self.order)
        df = self.spread(self.rows, *self._chunk_key)
        if version:
            next_position = F.lead(self.order).over(
                chunk_partition.orderBy(self.order, version)
            )
            df = (
                df.withColumn("_next", next_position)
                .filter(f"NOT _next <=> {self.order}")
                .drop("_next")
            )
        if gap:
            df = _drop_gap_rows(
                df.withColumn("_after_gap", F.lag(gap, 1, False).over(window)), gap
            )
            df = df.drop(gap).withColumnRenamed("_after_gap", gap)
        df = df.select(
            "*", *(expr.over(window).alias(name) for name, expr in nearby.items())
        )
        if self.is_cut:
            df = df.filter(IS_OWN_COL).drop(IS_OWN_COL)
        if index:
            df = df.withColumn(index, F.row_number().over(window).cast("long") - 1)
        if not (index and self.is_cut):
            return replace(self, rows=df)
        chunk_sizes = self._per_chunk(
            _drop_gap_rows(self.rows, gap).filter(IS_OWN_COL),
            {index: F.count_distinct(self.order)},
        )
        offset = F.sum(index).over(
            Window.partitionBy(*self.keys)
            .orderBy(CHUNK_COL)
            .rowsBetween(*_FRAME_BEFORE_CURRENT)
        )
        return self._receive(
            df,
            chunk_sizes.withColumn(index, offset),
            {index: lambda local, n: local + F.zeroifnull(n)},
        )


def _drop_gap_rows(df: DataFrame, gap: str | None) -> DataFrame:
    return df.filter(f"NOT {gap}") if gap else df


def newest(df: DataFrame, keys: Sequence[str], version: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version`. Duplicates are combined before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    if not value_columns:
        return df.distinct()
    return df.groupBy(*keys).agg(
        *(F.max_by(name, version).alias(name) for name in value_columns)
    )


def build_series(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    version: str | None = None,
    gap: str | None = None,
    index: str | None = None,
    nearby: Mapping[str, BoundedWindowExpr] | None = None,
    sized_by: DataFrame | None = None,
) -> Series:
    """Build one ordered series per key, splitting skewed series into chunks.

    Args:
        keys: Non-null columns that identify a series.
        order_col: A non-null timestamp or integer column to sort by.
        version: The column used to deduplicate rows at the same position; the highest value is kept.
            For exact duplicates, `order_col` itself can be used. None if positions are unique.
        gap: A non-null boolean column that flags placeholders for removed rows. Requires unique positions.
            The placeholders are dropped, and the column then flags each row that follows one.
        index: The name of a column to add with the zero-based row index within each series.
        nearby: Bounded window expressions to add, by output column name.
        sized_by: A DataFrame that is cheaper to count than `df` and has at least as many rows per key.
    """
    keys, nearby = tuple(keys), nearby or {}
    skewed, n_rows = find_skewed_series(df if sized_by is None else sized_by, keys)
    if skewed is None:
        return Series(df, keys, order_col, n_rows=n_rows)._arranged(
            version, gap, index, nearby
        )
    lookback = max((expr.before for expr in nearby.values()), default=0)
    lookahead = max((expr.after for expr in nearby.values()), default=0)
    boundaries = plan_chunk_boundaries(
        _drop_gap_rows(df, gap), keys, order_col, skewed, lookback, lookahead
    )
    if version and boundaries.is_crowded:
        deduplicated_df = checkpoint(
            newest(df.filter(skewed.condition), [*keys, order_col], version)
        )
        df = df.filter(~skewed.condition).unionByName(deduplicated_df)
    return Series(
        boundaries.deal(df), keys, order_col, skewed.condition, n_rows
    )._arranged(version, gap, index, nearby)
