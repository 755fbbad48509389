"""Deduplicate a batch against a much larger history table."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators.frames import join_on_key
from gallerypulse.settings import BROADCAST_KEYS

_MIN_RANGES = 8
_MAX_RANGES = 256
_GAPS_PER_DAY = 16
_TIME_BUCKET_WIDTH = timedelta(minutes=10)


@dataclass(frozen=True)
class TimeCoverage:
    """The time ranges covered by a batch, in days and microseconds since the epoch.

    `span` holds the minimum and maximum timestamps. `gaps` holds pairs of timestamps with no rows
    between them, widest first.
    """

    rows_by_day: Mapping[int, int]
    span: Sequence[int] = ()
    gaps: Sequence[Sequence[int]] = ()

    @property
    def rows(self) -> int:
        return sum(self.rows_by_day.values())

    @property
    def days(self) -> frozenset[int]:
        return frozenset(self.rows_by_day)

    def days_within(self, margin: timedelta) -> frozenset[int]:
        """Return the days that may contain a timestamp within `margin` of one in the batch."""
        margin_days = math.ceil(margin / timedelta(days=1))
        return frozenset(
            day + offset
            for day in self.days
            for offset in range(-margin_days, margin_days + 1)
        )

    def restrict(self, history: DataFrame) -> DataFrame:
        """Filter a scan by `covers`. Each range adds planning time, so small scans use fewer."""
        partition_count = history.rdd.getNumPartitions()
        return history.filter(
            self.covers(min(max(partition_count, _MIN_RANGES), _MAX_RANGES))
        )

    def covers(self, max_ranges: int = _MAX_RANGES) -> str:
        """Return a SQL predicate that matches every `time_at` in the batch.

        It covers the span minus its widest gaps, so a scan can skip the history between the bulk
        of the batch and its late-arriving presses.
        """
        bounds = sorted(chain(self.span, *self.gaps[: max_ranges - 1]))
        return _build_range_predicate(list(batched(bounds, 2))) if bounds else "false"


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a balanced comparison tree that is cheap per row and can be pushed down to Parquet."""
    if len(ranges) == 1:
        start, end = ranges[0]
        return f"(time_at >= timestamp_micros({start}) AND time_at <= timestamp_micros({end}))"
    left = ranges[: len(ranges) // 2]
    right = ranges[len(ranges) // 2 :]
    pivot = f"timestamp_micros({right[0][0]})"
    before = f"time_at < {pivot}"
    after = f"time_at >= {pivot}"
    return f"({before} AND {_build_range_predicate(left)} OR {after} AND {_build_range_predicate(right)})"


def compute_time_coverage(presses: DataFrame) -> TimeCoverage:
    """Compute the time coverage of the rows with a non-null `time_at`.

    The size of the result is bounded by the number of days rather than the number of rows.
    """
    time_bounds = aliased_columns(
        first="unix_micros(min(time_at))", last="unix_micros(max(time_at))"
    )
    buckets = (
        presses.filter("time_at IS NOT NULL")
        .groupBy(
            *aliased_columns(
                day=utc.time_bucket_index("time_at", utc.DAY),
                cell=utc.time_bucket_index("time_at", _TIME_BUCKET_WIDTH),
            )
        )
        .agg(*aliased_columns(n="count(*)"), *time_bounds)
    )
    bucket_gaps = """zip_with(slice(cells, 1, size(cells) - 1), slice(cells, 2, size(cells)),
        (one, next) -> array(next.first - one.last, one.last, next.first))"""
    daily_stats = sorted(
        buckets.groupBy("day")
        .agg(
            *aliased_columns(
                n="sum(n)", cells="sort_array(collect_list(struct(first, last)))"
            )
        )
        .selectExpr(
            "day",
            "n",
            "cells[0].first AS first",
            "element_at(cells, -1).last AS last",
            f"slice(sort_array({bucket_gaps}, false), 1, {_GAPS_PER_DAY}) AS gaps",
        )
        .collect()
    )
    if not daily_stats:
        return TimeCoverage({})
    gaps = [gap for day in daily_stats for gap in day.gaps]
    gaps += [
        [next_day.first - day.last, day.last, next_day.first]
        for day, next_day in pairwise(daily_stats)
    ]
    widest_gaps = [
        bounds
        for width, *bounds in sorted(gaps, reverse=True)
        if width > utc.to_micros(_TIME_BUCKET_WIDTH)
    ]
    return TimeCoverage(
        {row.day: row.n for row in daily_stats},
        (daily_stats[0].first, daily_stats[-1].last),
        widest_gaps,
    )


def anti_join_history(
    batch: DataFrame, history: DataFrame, key_columns: Sequence[str], row_count: int
) -> DataFrame:
    """Return the batch rows whose key is not in the history, using null-safe equality.

    An anti-join cannot broadcast its left side, so it would shuffle the history. For a small
    batch, its keys are broadcast instead to filter the history on the map side.
    """
    history_keys = history.selectExpr(*key_columns)
    if row_count > BROADCAST_KEYS.of(batch.sparkSession):
        # A single struct key hashes the same for the distinct and the join, so they share a shuffle.
        key_struct = f"struct({', '.join(key_columns)})"
        distinct_keys = history_keys.selectExpr(f"{key_struct} AS known_key").distinct()
        return batch.join(distinct_keys, expr(f"{key_struct} = known_key"), "left_anti")
    matched_keys = join_on_key(
        history_keys,
        broadcast(batch.selectExpr(*key_columns)),
        key_columns,
        "left_semi",
    ).distinct()
    return join_on_key(batch, broadcast(matched_keys), key_columns, "left_anti")
