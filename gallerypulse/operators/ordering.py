"""Skew-resistant running aggregates that spread a hot key over many tasks.

A window partitioned by kiosk or exhibition sorts the hottest key in a single task. Here the rows
are range-partitioned by (key, order) into slices of similar size, which may split a key. The
window runs within each slice and is then merged with the partial aggregates of earlier slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators.frames import join_on_key
from gallerypulse.operators.slicing import RangeSlicer


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over the preceding rows, or all rows, of the same key."""

    function: Literal["sum", "min", "max"]
    value: str
    whole_key: bool = False

    def over(
        self, value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        """Return the window expression that applies this aggregate to `value`."""
        window_spec = f"PARTITION BY {', '.join(partition_by)}"
        if not self.whole_key:
            window_spec += f" ORDER BY {', '.join(order_by)}"
            window_spec += " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.function}({value}) OVER ({window_spec})"

    def combined(self, local: str, carry_in: str) -> str:
        """Return SQL that merges the slice-local aggregate with the carry-in from other slices."""
        if self.whole_key:
            return f"coalesce({carry_in}, {local})"
        if self.function == "sum":
            return f"coalesce({local}, 0) + coalesce({carry_in}, 0)"
        return (
            f"{'least' if self.function == 'min' else 'greatest'}({local}, {carry_in})"
        )


def with_running(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Add one column per aggregate. A sum over no rows is 0; a minimum or maximum is null.

    The input is shuffled once but read several times, so it should come from a plain scan,
    a cache or a checkpoint.
    """
    slicer = RangeSlicer.of(df, key_columns, order_by)
    segment_key = [*key_columns, "slice"]
    local_exprs = {
        name: agg.over(agg.value, segment_key, order_by)
        for name, agg in aggregates.items()
    }
    windowed = slicer.assign(df).select("*", *aliased_columns(**local_exprs))
    carry_in_exprs = dict.fromkeys(aggregates, "NULL")
    if slicer.cuts:
        carry_in_exprs = {name: f"carried_{name}" for name in aggregates}
        carry_ins = _compute_carry_ins(
            slicer.assign(df.filter(slicer.is_cut_key)), key_columns, aggregates
        )
        windowed = join_on_key(windowed, broadcast(carry_ins), segment_key, "left")
    final_exprs = [
        f"{agg.combined(name, carry_in_exprs[name])} AS {name}"
        for name, agg in aggregates.items()
    ]
    return windowed.selectExpr(*df.columns, *final_exprs)


def _compute_carry_ins(
    sliced: DataFrame,
    key_columns: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the carry-in for each (key, slice) segment of a key that spans several slices.

    The result has at most two rows per slice boundary.
    """
    partial_exprs = {
        name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()
    }
    carry_in_exprs = {
        f"carried_{name}": agg.over(name, key_columns, ["slice"])
        for name, agg in aggregates.items()
    }
    return (
        sliced.groupBy(*key_columns, "slice")
        .agg(*aliased_columns(**partial_exprs))
        .select(*key_columns, "slice", *aliased_columns(**carry_in_exprs))
    )


def aggregate_preceding_events(
    probes: DataFrame,
    events: DataFrame,
    key_columns: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """For each probe row, aggregate the events with the same key and a strictly lower `position`.

    This replaces an as-of or range join with a single sort. The aggregated columns must exist
    only in `events`. If many rows can share a position, pass `tie_breakers` so that they can be
    split across slices.
    """
    combined = probes.selectExpr("*", "false AS is_event").unionByName(
        events.selectExpr("*", "true AS is_event"), allowMissingColumns=True
    )
    aggregated = with_running(
        combined, key_columns, ["position", "is_event", *tie_breakers], aggregates
    )
    return aggregated.filter("NOT is_event").selectExpr(*probes.columns, *aggregates)
