"""Sessionize events: a new session starts when the inactivity gap exceeds a maximum.

Events are first pre-aggregated into time buckets as wide as the maximum gap. A bucket cannot
contain a longer gap, so it always belongs to one session. This aggregation combines on the map
side and leaves at most one row per key and bucket, regardless of event volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import aliased_columns


def aggregate_bucket_spans(
    events: DataFrame, key_columns: Sequence[str], max_gap: timedelta, **measures: str
) -> DataFrame:
    """Aggregate events by key and `time_at` bucket into `started_at`, `ended_at` and `measures`."""
    return (
        events.groupBy(
            *key_columns,
            *aliased_columns(cell=utc.time_bucket_index("time_at", max_gap)),
        )
        .agg(
            *aliased_columns(
                started_at="min(time_at)", ended_at="max(time_at)", **measures
            )
        )
        .drop("cell")
    )


def with_session_start(
    spans: DataFrame,
    key_columns: Sequence[str],
    max_gap: timedelta,
    output_column: str = "session_start",
) -> DataFrame:
    """Add the start time of each span's session. A gap of exactly `max_gap` continues a session."""
    window_spec = f"PARTITION BY {', '.join(key_columns)} ORDER BY started_at"
    previous_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    continues_session = f"started_at <= {utc.add_interval(previous_end, max_gap)}"
    return spans.selectExpr(
        "*", f"IF({continues_session}, NULL, started_at) AS opening"
    ).selectExpr(
        "* EXCEPT (opening)", f"max(opening) OVER ({window_spec}) AS {output_column}"
    )


def merge_spans(
    spans: DataFrame, key_columns: Sequence[str], max_gap: timedelta, **measures: str
) -> DataFrame:
    """Merge spans into one row per key and session: `started_at`, `ended_at` and `measures`."""
    return (
        with_session_start(spans, key_columns, max_gap)
        .groupBy(*key_columns, "session_start")
        .agg(*aliased_columns(ended_at="max(ended_at)", **measures))
        .withColumnRenamed("session_start", "started_at")
    )
