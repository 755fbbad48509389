"""Debounce events: keep one only if a fixed interval has passed since the last kept event.

An event that follows an idle period is always kept and starts a burst. Window functions resolve
the bursts that end within their first event's debounce interval, which covers nearly all of them.

In a longer burst each decision depends on the previous one, which a window cannot express. To
still spread a hot key over many tasks, its events are range-partitioned into slices. Each slice is
summarized by a few state transitions that map the ready time on entry to the ready time on exit.
Transitions follow the same rule as events, so debouncing them recursively yields the initial state
of each slice.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators.slicing import RangeSlicer
from gallerypulse.runtime import checkpoint
from gallerypulse.settings import SLICE_ROWS

_ALWAYS_READY = -(2**63)

# Pickle the two Arrow UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_kept_until(events: DataFrame) -> DataFrame:
    """Add `kept_until`: an event's own `busy_until` if kept, otherwise the suppressing event's.

    The input requirements are those of `with_ready_time`, which is applied only to long bursts and
    to bursts at a slice boundary.
    """
    slicer = RangeSlicer.of(events, ["key"], ["at"])
    window_spec = "PARTITION BY key, slice"
    burst_marker = (
        f"IF(at < lag(busy_until) OVER ({window_spec} ORDER BY at), NULL, busy_until)"
    )
    is_long_burst = f"max(at) OVER ({window_spec}, kept_until) >= kept_until"
    is_at_boundary = f"kept_until IN (min(kept_until) OVER ({window_spec}), max(kept_until) OVER ({window_spec}))"
    bursts = checkpoint(
        slicer.assign(events)
        .selectExpr("*", f"{burst_marker} AS opening")
        .selectExpr("*", f"max(opening) OVER ({window_spec} ORDER BY at) AS kept_until")
        .selectExpr(
            *events.columns,
            "kept_until",
            f"{is_long_burst} OR {slicer.is_cut_key} AND {is_at_boundary} AS is_unsettled",
        )
    )
    resolved = with_ready_time(
        bursts.filter("is_unsettled").select(*events.columns)
    ).selectExpr(*events.columns, "IF(at >= ready, busy_until, ready) AS kept_until")
    return bursts.filter("NOT is_unsettled").drop("is_unsettled").unionByName(resolved)


def with_ready_time(events: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Add `ready`: the `busy_until` of the previous kept event with the same `key`.

    An event is kept if `at >= ready`. Times must be integers that are unique within a key, and
    `busy_until` must be non-decreasing in `at`. The input is scanned several times.
    """
    slice_rows = slice_rows or SLICE_ROWS.of(events.sparkSession)
    slicer = RangeSlicer.of(events, ["key"], ["at"], slice_rows)
    sliced = slicer.assign(events)
    initial_ready = f"{_ALWAYS_READY}L"
    if slicer.cuts:
        transitions = checkpoint(
            _build_state_transitions(slicer.assign(events.filter(slicer.is_cut_key)))
        )
        # Double the slice size per level so the recursion ends even if the row count does not drop.
        transitions = with_ready_time(transitions, 2 * slice_rows)
        initial_states = transitions.groupBy(
            "key", *aliased_columns(slice="summed_slice")
        ).agg(*aliased_columns(entry="min(ready)"))
        sliced = sliced.join(broadcast(initial_states), ["key", "slice"], "left")
        initial_ready = f"coalesce(entry, {initial_ready})"
    sorted_events = (
        sliced.repartition("key", "slice")
        .sortWithinPartitions("key", "at")
        .selectExpr(*events.columns, f"{initial_ready} AS ready")
    )
    return sorted_events.mapInArrow(_propagate_ready_time, sorted_events.schema)


def _build_state_transitions(sliced: DataFrame) -> DataFrame:
    """Build the state transitions of each (key, slice) segment, for keys spanning several slices.

    There are at most two such segments per slice boundary.
    """
    segments = (
        sliced.groupBy("key", "slice")
        .agg(*aliased_columns(last="max(busy_until)"))
        .selectExpr(
            "key",
            "slice",
            f"lag(last, 1, {_ALWAYS_READY}L) OVER (PARTITION BY key ORDER BY slice) AS latest_entry",
            "count(*) OVER (PARTITION BY key) AS pieces",
        )
        .filter("pieces > 1")
    )
    return (
        sliced.join(broadcast(segments), ["key", "slice"])
        .selectExpr("key", "slice AS summed_slice", "at", "busy_until", "latest_entry")
        .groupBy("key", "summed_slice")
        .applyInArrow(
            _summarize_segment,
            "key STRING, summed_slice INT, at BIGINT, busy_until BIGINT",
        )
    )


def _summarize_segment(piece: pa.Table) -> pa.Table:
    """Compute a segment's transitions by finding the last kept event for each possible first."""
    piece = piece.sort_by("at")
    at = piece["at"].to_numpy()
    busy_until = piece["busy_until"].to_numpy()
    next_kept = np.searchsorted(at, busy_until)
    last_kept = np.where(next_kept < len(at), next_kept, np.arange(len(at)))
    while not np.array_equal(successors := last_kept[last_kept], last_kept):
        last_kept = successors
    candidate_count = np.searchsorted(at, piece["latest_entry"][0].as_py()) + 1
    exit_states = busy_until[last_kept[:candidate_count]]
    run_ends = np.flatnonzero(np.append(exit_states[:-1] != exit_states[1:], True))
    transitions = piece.select(["key", "summed_slice", "at"]).take(run_ends)
    return transitions.append_column("busy_until", pa.array(exit_states[run_ends]))


def _propagate_ready_time(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan sorted events, replacing the slice's initial state in `ready` with per-event values."""
    current_key, ready = None, _ALWAYS_READY
    for batch in batches:
        columns = (
            batch[name].to_numpy(False) for name in ("key", "at", "busy_until", "ready")
        )
        ready_times = []
        for key, at, busy_until, initial_ready in zip(
            *(column.tolist() for column in columns)
        ):
            ready = max(ready, initial_ready) if key == current_key else initial_ready
            current_key = key
            ready_times.append(ready)
            if at >= ready:
                ready = busy_until
        yield batch.drop_columns("ready").append_column(
            "ready", pa.array(ready_times, pa.int64())
        )
