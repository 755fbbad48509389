"""Correlate stored presses that are close in time, without pairwise self-joins."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators import lookups
from gallerypulse.operators.components import connected_components
from gallerypulse.operators.frames import join_on_key
from gallerypulse.operators.ordering import (
    RunningAggregate,
    aggregate_preceding_events,
    with_running,
)
from gallerypulse.operators.slicing import salted_join
from gallerypulse.operators.spans import (
    aggregate_bucket_spans,
    merge_spans,
    with_session_start,
)
from gallerypulse.runtime import checkpoint
from gallerypulse.schema import EXHIBITIONS, REQUEST
from gallerypulse.settings import HIGHEST_LOW_SCORE
from gallerypulse.sources.tables import Source, open_tables

_POSITION = "unix_micros(time_at) AS position"


def request_incidents(
    spark: SparkSession, source: Source, gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sessionize each exhibition's help requests into incidents."""
    requests = lookups.get_help_requests(open_tables(spark, source)).filter(
        "time_at IS NOT NULL"
    )
    buckets = aggregate_bucket_spans(
        requests,
        ["exhibition_id"],
        gap,
        first_call="min(struct(time_at, exhibition_request_id))",
        assistance="count_if(NOT is_emergency)",
        emergencies="count_if(is_emergency)",
    )
    return merge_spans(
        buckets,
        ["exhibition_id"],
        gap,
        first_request_id="min_by(first_call.exhibition_request_id, started_at)",
        assistance="sum(assistance)",
        emergencies="sum(emergencies)",
    )


def emergency_prior_assistance(spark: SparkSession, source: Source) -> DataFrame:
    """For each emergency, find the latest preceding assistance request at the same exhibition."""
    requests = lookups.get_help_requests(open_tables(spark, source)).selectExpr(
        "exhibition_request_id AS row_id",
        "exhibition_id",
        "time_at",
        _POSITION,
        "is_emergency",
    )
    assistance = requests.filter("NOT is_emergency AND time_at IS NOT NULL").selectExpr(
        "*", "struct(time_at, row_id) AS call"
    )
    # An emergency with a null timestamp sorts before every request, so it has no match.
    running_aggs = {"prior": RunningAggregate("max", "call")}
    emergencies = requests.filter("is_emergency")
    matched = aggregate_preceding_events(
        emergencies, assistance, ["exhibition_id"], running_aggs, ["row_id"]
    )
    return matched.selectExpr(
        "row_id AS exhibition_request_id",
        "exhibition_id",
        "time_at",
        "prior.row_id AS assistance_id",
        "prior.time_at AS assistance_at",
        f"{utc.micros_between('prior.time_at', 'time_at')} AS gap_us",
    )


def ratings_around_requests(
    spark: SparkSession, source: Source, reach: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compare an exhibition's ratings shortly before and after each request.

    For each request, look up the running rating totals at the four boundaries of its two windows.
    """
    tables = open_tables(spark, source)
    window_us = utc.to_micros(reach)
    half_open_ranges = {"before": (-window_us, 0), "after": (1, window_us + 1)}
    offsets = ", ".join(
        f"{bound}L" for bounds in half_open_ranges.values() for bound in bounds
    )
    probes = (
        tables.read(REQUEST.stored)
        .filter("time_at IS NOT NULL")
        .selectExpr("*", f"explode(array({offsets})) AS shift")
        .selectExpr(
            "exhibition_request_id AS row_id",
            "exhibition_id",
            "shift",
            "unix_micros(time_at) + shift AS position",
        )
    )
    ratings = lookups.get_scored_ratings(tables).selectExpr(
        "exhibition_rating_id AS row_id", "exhibition_id", _POSITION, "score"
    )
    running_aggs = {
        "ratings": RunningAggregate("sum", "int(score IS NOT NULL)"),
        "points": RunningAggregate("sum", "score"),
    }
    metrics = {}
    for side, (start, end) in half_open_ranges.items():
        sign = f"CASE shift WHEN {end} THEN 1 WHEN {start} THEN -1 ELSE 0 END"
        metrics[f"ratings_{side}"] = f"sum({sign} * ratings)"
        metrics[f"mean_{side}"] = (
            f"try_divide(sum({sign} * points), sum({sign} * ratings))"
        )
    return (
        aggregate_preceding_events(
            probes, ratings, ["exhibition_id"], running_aggs, ["row_id"]
        )
        .groupBy(*aliased_columns(exhibition_request_id="row_id"), "exhibition_id")
        .agg(*aliased_columns(**metrics))
    )


def low_rating_streaks(
    spark: SparkSession, source: Source, shortest: int = 3
) -> DataFrame:
    """Find streaks of consecutive low ratings at each exhibition."""
    order_by = ["time_at", "exhibition_rating_id"]
    ratings = lookups.get_scored_ratings(open_tables(spark, source)).selectExpr(
        "exhibition_id", *order_by, f"score <= {HIGHEST_LOW_SCORE} AS is_low"
    )
    # Gaps and islands: ratings in one streak have the same number of preceding non-low ratings.
    running_aggs = {
        "streak": RunningAggregate("sum", "int(NOT is_low)"),
        "place": RunningAggregate("sum", "1"),
    }
    metrics = aliased_columns(
        first_rating_id="min_by(exhibition_rating_id, place)",
        started_at="min(time_at)",
        ended_at="max(time_at)",
        ratings="count(*)",
    )
    return (
        with_running(ratings, ["exhibition_id"], order_by, running_aggs)
        .filter("is_low")
        .groupBy("exhibition_id", "streak")
        .agg(*metrics)
        .filter(f"ratings >= {shortest}")
        .selectExpr(
            "first_rating_id", "exhibition_id", "started_at", "ended_at", "ratings"
        )
    )


def linked_emergencies(
    spark: SparkSession, source: Source, gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Group emergencies that are close in time and share a floor or department into incidents.

    Emergencies are sessionized by floor and, separately, by department. Incidents are the
    connected components of the small graph in which department sessions link floor sessions.
    """
    tables = open_tables(spark, source)
    emergencies = (
        lookups.get_help_requests(tables)
        .filter("is_emergency AND time_at IS NOT NULL")
        .join(tables.read(EXHIBITIONS), "exhibition_id")
        .selectExpr("exhibition_request_id", "time_at", "floor_id", "department_id")
    )
    buckets = checkpoint(_build_buckets_with_run_ids(emergencies, gap))
    min_linked_run = "min(run) OVER (PARTITION BY department_id, department_start)"
    edges = buckets.filter("department_id IS NOT NULL").selectExpr(
        "run AS a", f"{min_linked_run} AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "run")
    labelled = buckets.join(components, "run", "left").selectExpr(
        "*", "coalesce(component, run) AS incident_id"
    )

    metrics = aliased_columns(
        incident_size="sum(emergencies)",
        incident_floors="count(DISTINCT floor_id)",
        started_at="min(started_at)",
    )
    incidents = labelled.groupBy("incident_id").agg(*metrics)
    location_keys = ["floor_id", "department_id"]
    bucket_to_incident = labelled.selectExpr(
        *location_keys,
        f"{utc.time_bucket_index('started_at', gap)} AS cell",
        "incident_id",
    )
    incident_lookup = join_on_key(
        bucket_to_incident, incidents, ["incident_id"], "inner"
    )
    bucketed_emergencies = emergencies.selectExpr(
        "*", f"{utc.time_bucket_index('time_at', gap)} AS cell"
    )
    joined = salted_join(
        bucketed_emergencies, incident_lookup, [*location_keys, "cell"], "inner"
    )
    return joined.selectExpr("exhibition_request_id", *incidents.columns)


def _build_buckets_with_run_ids(emergencies: DataFrame, gap: timedelta) -> DataFrame:
    """Bucket by floor, department and time; `run` is the floor session's minimum request id."""
    buckets = aggregate_bucket_spans(
        emergencies,
        ["floor_id", "department_id"],
        gap,
        first_id="min(exhibition_request_id)",
        emergencies="count(*)",
    )
    floor_sessions = with_session_start(
        buckets, ["floor_id"], gap, "floor_start"
    ).selectExpr("*", "min(first_id) OVER (PARTITION BY floor_id, floor_start) AS run")
    return with_session_start(
        floor_sessions, ["department_id"], gap, "department_start"
    )
