"""Forecast hourly rating counts for each exhibition.

Hours are indexed from the start of the forecast, so training hours are negative.
"""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from itertools import accumulate
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import double_array, aliased_columns, total
from gallerypulse.runtime import checkpoint
from gallerypulse.schema import EXHIBITIONS, RATING
from gallerypulse.settings import EXTRACT_HOLDOUT_START, VISITOR_ZONE
from gallerypulse.sources.tables import Source, open_tables

_HOURS_PER_WEEK = 168
_BASELINE_HOURS = 4 * _HOURS_PER_WEEK
# Exponential decay factor applied to training weights per week of age.
_WEEKLY_DECAY = 0.92
# Prior strength: at this many ratings, an exhibition's hourly profile and the global one weigh equally.
_PRIOR_RATINGS = 25


def forecast_hourly_ratings(
    spark: SparkSession,
    source: Source,
    train_before: datetime = EXTRACT_HOLDOUT_START,
    hours: int = 2 * _HOURS_PER_WEEK,
    zone: ZoneInfo = VISITOR_ZONE,
    hour_ceiling: float | None = 25,
) -> DataFrame:
    """Forecast hourly ratings per exhibition from `train_before` onwards, using earlier ratings.

    The forecast is a typical week's total times the exhibition's share, the weekday's share and
    the exhibition's own share for the local hour. For comparison, `actual` is the observed count
    and `baseline` is the hourly mean of the four weeks before the forecast.

    All history is used, with exponentially decaying weights. To limit the impact of a stuck button,
    each hourly training count is capped at `hour_ceiling` times the exhibition's median. Pass None
    to disable the cap.
    """
    tables = open_tables(spark, source)
    start = utc.timestamp_literal(train_before)
    since_start = f"timestamp_micros({utc.micros_between(start, 'time_at')})"
    counts_df = checkpoint(
        tables.read(RATING.stored)
        .groupBy(
            "exhibition_id",
            *aliased_columns(hour_no=utc.time_bucket_index(since_start, utc.HOUR)),
        )
        .agg(*aliased_columns(n="count(*)"))
    )
    hour_start = (
        f"timestamp_micros(unix_micros({start}) + hour_no * {utc.to_micros(utc.HOUR)})"
    )
    local_time = utc.to_local_time(hour_start, zone)
    time_cols = aliased_columns(
        weekday=f"weekday({utc.date(local_time)})",
        hour_of_day=utc.hour_of_day(local_time),
    )
    training_df = _prepare_training_hours(counts_df, hour_ceiling).select(
        "*", *time_cols
    )
    forecast_cols = aliased_columns(
        hour_start=hour_start,
        actual="coalesce(n, 0)",
        baseline=f"coalesce(recent, 0) / {_BASELINE_HOURS}",
        predicted=f"coalesce({_fit_forecast(training_df)}, 0)",
    )
    return (
        tables.read(EXHIBITIONS)
        .selectExpr("exhibition_id", f"explode(sequence(0L, {hours - 1}L)) AS hour_no")
        .select("*", *time_cols)
        .join(_build_exhibition_profiles(training_df), "exhibition_id", "left")
        .join(counts_df.filter("hour_no >= 0"), ["exhibition_id", "hour_no"], "left")
        .select("exhibition_id", *forecast_cols)
    )


def _prepare_training_hours(
    counts_df: DataFrame, hour_ceiling: float | None
) -> DataFrame:
    """Select training hours, adding a capped count (`believed`) and a recency-decayed `weight`.

    Decay is relative to the latest week that has data.
    """
    weeks_ago = f"(-hour_no - 1) DIV {_HOURS_PER_WEEK}"
    history_df = counts_df.filter("hour_no < 0").selectExpr(
        "*", f"{weeks_ago} AS weeks_ago"
    )
    min_weeks_ago = history_df.selectExpr("coalesce(min(weeks_ago), 0)").first()[0]
    capped_count = "n"
    if hour_ceiling is not None:
        capped_count = (
            f"least(n, {hour_ceiling} * median(n) OVER (PARTITION BY exhibition_id))"
        )
    return history_df.selectExpr("*", f"{capped_count} AS believed").selectExpr(
        "*", f"believed * pow({_WEEKLY_DECAY}, weeks_ago - {min_weeks_ago}) AS weight"
    )


def _build_exhibition_profiles(training_df: DataFrame) -> DataFrame:
    """Aggregate each exhibition's total `weight`, `by_hour` weights and `recent` rating count."""
    hourly_weights = ", ".join(
        total("weight", f"hour_of_day = {hour}") for hour in range(24)
    )
    profile_aggs = aliased_columns(
        weight="sum(weight)",
        by_hour=f"array({hourly_weights})",
        recent=total("n", f"hour_no >= -{_BASELINE_HOURS}"),
    )
    return training_df.groupBy("exhibition_id").agg(*profile_aggs)


def _fit_forecast(training_df: DataFrame) -> str:
    """Fit global level and seasonality, and return forecast SQL for a profile, weekday and hour.

    Collects one row per training week, per weekday and per hour of day to the driver.
    """
    aggs = aliased_columns(believed="sum(believed)", weight="sum(weight)")
    weekly_totals = Counter()
    weekday_weights = Counter()
    hourly_weights = Counter()
    period_cols = ("weeks_ago", "weekday", "hour_of_day")
    for row in (
        training_df.groupingSets([[name] for name in period_cols], *period_cols)
        .agg(*aggs)
        .collect()
    ):
        if row.weeks_ago is not None:
            weekly_totals[row.weeks_ago] = row.believed
        elif row.weekday is not None:
            weekday_weights[row.weekday] = row.weight
        else:
            hourly_weights[row.hour_of_day] = row.weight
    total_weight = hourly_weights.total() or 1.0
    weekday_shares = double_array(
        weekday_weights[day] / total_weight for day in range(7)
    )
    prior = double_array(
        _PRIOR_RATINGS * hourly_weights[hour] / total_weight for hour in range(24)
    )
    return f"""{_weighted_median(weekly_totals.values()) / total_weight}D * weight * {weekday_shares}[weekday]
        * (by_hour[hour_of_day] + {prior}[hour_of_day]) / (weight + {_PRIOR_RATINGS})"""


def _weighted_median(weekly_totals: Iterable[float]) -> float:
    """Return the volume-weighted median weekly total, robust to holidays and near-empty weeks."""
    totals = sorted(weekly_totals)
    totals_with_cumsum = zip(totals, accumulate(totals))
    return next(
        (value for value, cumsum in totals_with_cumsum if 2 * cumsum >= sum(totals)),
        0.0,
    )
