"""Reports on the fact tables.

Each report first aggregates the facts by exhibition and period. That step uses map-side partial
aggregation, and bounds the input to later joins and windows by exhibitions times calendar periods.
"""

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import (
    first_matching_label,
    aliased_columns,
    total,
)
from gallerypulse.operators import lookups
from gallerypulse.schema import EXHIBITIONS, RATING, REQUEST
from gallerypulse.settings import ASSISTANCE, EMERGENCY, HIGHEST_LOW_SCORE
from gallerypulse.sources.tables import Source, TableSource, open_tables

# Aggregate expressions over the output of `_count_button_presses`.
_IS_RATING = f"fact = '{RATING.name}'"
_RATING_COUNT = total("n", _IS_RATING)
_MEAN_SCORE = f"try_divide({total('n * kind_value', _IS_RATING)}, {_RATING_COUNT})"
_ASSISTANCE_COUNT = total("n", f"fact = '{REQUEST.name}' AND kind_value = {ASSISTANCE}")
_EMERGENCY_COUNT = total("n", f"fact = '{REQUEST.name}' AND kind_value = {EMERGENCY}")


def _count_button_presses(tables: TableSource) -> DataFrame:
    """Return the press count `n` for each exhibition and known button."""
    grouped = tables.stored_presses().groupBy("fact", "exhibition_id", "kind_id")
    return grouped.agg(*aliased_columns(n="count(*)")).join(
        lookups.kinds(tables), ["fact", "kind_id"]
    )


def exhibition_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize ratings and requests per exhibition, deriving the median from a histogram."""
    tables = open_tables(spark, source)
    partition_clause = "PARTITION BY exhibition_id, fact"
    cumulative_count = f"sum(n) OVER ({partition_clause} ORDER BY kind_value)"
    upper_half_expr = (
        f"2 * {cumulative_count} >= sum(n) OVER ({partition_clause}) AS upper_half"
    )
    histogram_df = _count_button_presses(tables).selectExpr("*", upper_half_expr)
    low_score_count = total("n", f"{_IS_RATING} AND kind_value <= {HIGHEST_LOW_SCORE}")
    measures = aliased_columns(
        ratings=_RATING_COUNT,
        mean_score=_MEAN_SCORE,
        median_score=f"min(kind_value) FILTER (WHERE {_IS_RATING} AND upper_half)",
        low_share=f"try_divide({low_score_count}, {_RATING_COUNT})",
        assistance=_ASSISTANCE_COUNT,
        emergencies=_EMERGENCY_COUNT,
        requests_per_100_ratings=f"try_divide(100 * ({_ASSISTANCE_COUNT} + {_EMERGENCY_COUNT}), {_RATING_COUNT})",
    )
    joined_df = tables.read(EXHIBITIONS).join(histogram_df, "exhibition_id", "left")
    return joined_df.groupBy("exhibition_id", "exhibition_name").agg(*measures)


def floor_department_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ratings and requests by floor, by department, by both and overall."""
    tables = open_tables(spark, source)
    grouping_levels = {
        "floor_department": "grouping_id() = 0",
        "floor": "grouping(floor_name) = 0",
        "department": "grouping(department_name) = 0",
    }
    measures = aliased_columns(
        group_level=first_matching_label(grouping_levels, otherwise="total"),
        ratings=_RATING_COUNT,
        mean_score=_MEAN_SCORE,
        assistance=_ASSISTANCE_COUNT,
        emergencies=_EMERGENCY_COUNT,
        active_exhibitions="count(DISTINCT exhibition_id)",
    )
    return (
        _count_button_presses(tables)
        .join(lookups.places(tables), "exhibition_id")
        .cube("floor_name", "department_name")
        .agg(*measures)
        .selectExpr("group_level", "* EXCEPT (group_level)")
    )


def _build_rolling_sum_expr(
    value_expr: str, start_days_ago: int, end_days_ago: int
) -> str:
    """Build a rolling sum per exhibition over an inclusive range of calendar days."""
    window_frame = f"ORDER BY unix_date(event_date) RANGE BETWEEN {start_days_ago} PRECEDING AND {end_days_ago} PRECEDING"
    return f"sum({value_expr}) OVER (PARTITION BY exhibition_id {window_frame})"


def daily_rating_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily mean scores per exhibition, with current and previous 7-day rolling means."""
    daily_df = (
        lookups.get_scored_ratings(open_tables(spark, source))
        .groupBy("exhibition_id", *aliased_columns(event_date=utc.date("time_at")))
        .agg(*aliased_columns(ratings="count(*)", points="sum(score)"))
    )
    trend_columns = aliased_columns(
        mean_score="points / ratings",
        ratings_7d=_build_rolling_sum_expr("ratings", 6, 0),
        mean_7d=f"{_build_rolling_sum_expr('points', 6, 0)} / {_build_rolling_sum_expr('ratings', 6, 0)}",
        previous_mean_7d=f"{_build_rolling_sum_expr('points', 13, 7)} / {_build_rolling_sum_expr('ratings', 13, 7)}",
    )
    return daily_df.select("exhibition_id", "event_date", "ratings", *trend_columns)


def weekday_hour_load(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate help requests by floor, weekday and hour to show staffing demand."""
    tables = open_tables(spark, source)
    period_columns = aliased_columns(
        event_date=utc.date("time_at"), hour_of_day=utc.hour_of_day("time_at")
    )
    hourly_df = (
        lookups.get_help_requests(tables)
        .filter("time_at IS NOT NULL")
        .join(tables.read(EXHIBITIONS), "exhibition_id")
        .groupBy("floor_id", *period_columns)
        .agg(*aliased_columns(requests="count(*)", urgent="count_if(is_emergency)"))
    )
    measures = aliased_columns(
        assistance="sum(requests - urgent)",
        emergencies="sum(urgent)",
        busiest_day_requests="max(requests)",
        floor_share="sum(requests) / sum(sum(requests)) OVER (PARTITION BY floor_id)",
    )
    weekday = aliased_columns(iso_weekday="weekday(event_date) + 1")
    return hourly_df.groupBy("floor_id", *weekday, "hour_of_day").agg(*measures)


def weekly_top_exhibitions(
    spark: SparkSession, source: Source, places: int = 3, fewest_ratings: int = 5
) -> DataFrame:
    """Rank the top-rated exhibitions per department and week."""
    tables = open_tables(spark, source)
    rank_expr = """row_number() OVER (PARTITION BY week_start, department_id
        ORDER BY mean_score DESC, ratings DESC, exhibition_id) AS place"""
    return (
        lookups.get_scored_ratings(tables)
        .groupBy(
            "exhibition_id", *aliased_columns(week_start=utc.week_start("time_at"))
        )
        .agg(*aliased_columns(ratings="count(*)", mean_score="sum(score) / count(*)"))
        .filter(f"ratings >= {fewest_ratings}")
        .join(tables.read(EXHIBITIONS), "exhibition_id")
        .selectExpr(
            "week_start",
            "department_id",
            rank_expr,
            "exhibition_id",
            "ratings",
            "mean_score",
        )
        .filter(f"place <= {places}")
    )


def request_spike_days(
    spark: SparkSession,
    source: Source,
    baseline_days: int = 28,
    fewest_requests: int = 3,
    z_above: int = 3,
) -> DataFrame:
    """Detect spikes in an exhibition's daily requests by z-score against a rolling baseline.

    With n baseline days, `excess` is n times the deviation from the mean and `spread` is n^2 times
    the variance. Both are integers, so the threshold comparison has no rounding error.
    """
    request_count = "CAST(requests AS DECIMAL(14, 0))"
    baseline_columns = aliased_columns(
        baseline_sum=_build_rolling_sum_expr(request_count, baseline_days, 1),
        baseline_squares=_build_rolling_sum_expr(
            f"{request_count} * {request_count}", baseline_days, 1
        ),
    )
    scaled_columns = aliased_columns(
        excess=f"{baseline_days} * requests - baseline_sum",
        spread=f"{baseline_days} * baseline_squares - baseline_sum * baseline_sum",
    )
    score_columns = aliased_columns(
        baseline_mean=f"double(baseline_sum) / {baseline_days}",
        baseline_sd=f"sqrt(spread) / {baseline_days}",
        z_score="double(excess) / sqrt(spread)",
    )
    return (
        open_tables(spark, source)
        .read(REQUEST.stored)
        .filter("time_at IS NOT NULL")
        .groupBy("exhibition_id", *aliased_columns(event_date=utc.date("time_at")))
        .agg(*aliased_columns(requests="count(*)"))
        .select("*", *baseline_columns)
        .select("*", *scaled_columns)
        .filter(f"requests >= {fewest_requests} AND spread > 0 AND excess > 0")
        .filter(f"excess * excess > {z_above**2} * spread")
        .select("exhibition_id", "event_date", "requests", *score_columns)
    )
