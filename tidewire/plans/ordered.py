"""Skew-resistant running minima, maxima and sums per key.

A window function sorts all rows of a key in one task, which doesn't scale when one channel holds a
third of the feed. Here the rows of a hot key are range-partitioned into slices of equal size. The
window runs within each slice, and its result is combined with the aggregates of the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewire.plans.sizing import find_hot_keys, shuffle_tasks
from tidewire.session import checkpoint_dataframe

_SLICE_COLUMN = "_slice"

# Functions that merge a slice's partial aggregate with that of other slices. Either may be null.
_COMBINERS = {
    F.min: F.least,
    F.max: F.greatest,
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
}


class RunningAggregate(NamedTuple):
    """``F.min``, ``F.max`` or ``F.sum`` of a value per key, over the window frame named by ``reach``."""

    function: Callable[[Column], Column]
    value: Column
    reach: str


def agg_preceding(
    agg_func: Callable[[Column], Column], value: Column
) -> RunningAggregate:
    """Aggregate the preceding rows. The result is null if they have no non-null value."""
    return RunningAggregate(agg_func, value, "before")


def after(agg_func: Callable[[Column], Column], value: Column) -> RunningAggregate:
    """Aggregate the following rows. The result is null if they have no non-null value."""
    return RunningAggregate(agg_func, value, "after")


def agg_overall(
    agg_func: Callable[[Column], Column], value: Column
) -> RunningAggregate:
    """Aggregate all rows of the key."""
    return RunningAggregate(agg_func, value, "overall")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``, to which running aggregates can be added.

    ``order`` should be unique within a key: tied rows are ordered arbitrarily and stay in one slice.
    To emulate ``lag`` or ``lead``, aggregate a struct that starts with the ``order`` columns.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        source: DataFrame | None = None,
    ) -> OrderedGroups:
        """Create ordered groups from ``df``, range-partitioning any hot keys into slices.

        If ``df`` is an aggregate or a subset, pass its ``source``, which is cheaper to scan for hot keys.
        """
        hot_keys = find_hot_keys(df if source is None else source, keys)
        if hot_keys:
            # Range bounds are sampled, so checkpoint the slices to keep them stable across evaluations.
            sliced_df = checkpoint_dataframe(
                df.where(hot_keys.matches)
                .repartitionByRange(shuffle_tasks(df.sparkSession), *keys, *order)
                .withColumn(_SLICE_COLUMN, F.spark_partition_id())
            )
            df = df.where(~hot_keys.matches).unionByName(
                sliced_df, allowMissingColumns=True
            )
        return cls(df, tuple(keys), tuple(order), hot_keys is not None)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._rows.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent aggregates use only the rows that match."""
        return replace(self, _rows=self._rows.where(condition))

    def add(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column for each aggregate. Subsequent calls can reference these columns."""
        partition_cols = (*self._keys, _SLICE_COLUMN) if self._sliced else self._keys
        df = self._rows.withColumns(
            {
                name: agg_func(value).over(_window(partition_cols, self._order, frame))
                for name, (agg_func, value, frame) in aggregates.items()
            }
        )
        if self._sliced:
            df = self._add_other_slices(df, aggregates)
        return replace(self, _rows=df)

    def _add_other_slices(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        slice_totals = (
            self._rows.where(F.col(_SLICE_COLUMN).isNotNull())
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(
                *(
                    agg_func(value).alias(name)
                    for name, (agg_func, value, _) in aggregates.items()
                )
            )
        )
        join_keys = (*self._keys, _SLICE_COLUMN)
        # With fewer hot keys than tasks and one slice per task, this has fewer than two rows per task.
        carry_df = slice_totals.select(
            *(F.col(name).alias(f"_carried_{name}") for name in join_keys),
            *(
                agg_func(name)
                .over(_window(self._keys, [_SLICE_COLUMN], frame))
                .alias(f"_carried_{name}")
                for name, (agg_func, _, frame) in aggregates.items()
            ),
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in join_keys
        ]
        merged_cols = {
            name: (F.coalesce if frame == "overall" else _COMBINERS[agg_func])(
                F.col(f"_carried_{name}"), F.col(name)
            )
            for name, (agg_func, _, frame) in aggregates.items()
        }
        return (
            df.join(F.broadcast(carry_df), join_condition, "left")
            .withColumns(merged_cols)
            .drop(*carry_df.columns)
        )


def _window(
    partition_cols: Sequence[str], order: Sequence[str], frame: str
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols)
    if frame == "overall":
        return window
    # Spark recomputes an unbounded following frame for every row, but not an unbounded preceding one.
    direction = F.asc if frame == "before" else F.desc
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
