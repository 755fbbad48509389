"""Streaming aggregations of visitor activity: hourly ratings per site and sessions per kiosk."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import total
from gallerypulse.operators.novelty import TimeCoverage
from gallerypulse.operators.spans import aggregate_bucket_spans, with_session_start
from gallerypulse.operators.validation import EVENT_KEY, filter_valid
from gallerypulse.settings import EXTRACT_RULES, HIGHEST_LOW_SCORE, REQUEST_VAL, Rules
from gallerypulse.sources.feed import Feed
from gallerypulse.sources.parquet import UpsertTable
from gallerypulse.streaming.press_log import PressSummary

_IS_RATING = f"val > {REQUEST_VAL}"


class HourlyRatings(PressSummary):
    """Incrementally aggregates ratings by site and event-time hour."""

    press_columns = ("time_at", "site", "val")

    def __init__(self, feed: Feed, work_dir: str, rules: Rules) -> None:
        super().__init__(feed, work_dir, rules)
        self.table = UpsertTable(
            self.spark,
            f"{work_dir}/hourly_ratings",
            "site BIGINT, hour_start TIMESTAMP, ratings BIGINT, points BIGINT, low_ratings BIGINT",
            key=["site", "hour_start"],
            dated_by="hour_start",
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return (
            self.judged(records_df).filter(_IS_RATING).selectExpr(*self.press_columns)
        )

    def update(
        self, new_presses_df: DataFrame, coverage: TimeCoverage, batch_no: int
    ) -> None:
        increments_df = new_presses_df.selectExpr(
            "site",
            f"{utc.time_bucket_start('time_at', utc.HOUR)} AS hour_start",
            "1 AS ratings",
            "val AS points",
            f"int(val <= {HIGHEST_LOW_SCORE}) AS low_ratings",
        )
        self.table.increment(increments_df, batch_no, coverage.days)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "site",
            "hour_start",
            "ratings",
            "points / ratings AS mean_score",
            "low_ratings",
        )


class KioskVisits(PressSummary):
    """Sessionizes each kiosk's presses. A late-arriving press can extend or merge sessions.

    A session (visit) has one row for each day it spans, so a batch finds adjacent sessions by
    reading only the days around its presses. A session that has been merged into another is
    tombstoned with a null `ended_at`.
    """

    press_columns = ("kiosk_key", *EVENT_KEY)
    _COUNTS = ("ratings", "requests", "points")

    def __init__(
        self,
        feed: Feed,
        work_dir: str,
        rules: Rules,
        gap: timedelta = timedelta(minutes=2),
    ) -> None:
        super().__init__(feed, work_dir, rules)
        self.gap = gap
        self.table = UpsertTable(
            self.spark,
            f"{work_dir}/visits",
            """kiosk_key STRING, started_at TIMESTAMP, ended_at TIMESTAMP,
               ratings BIGINT, requests BIGINT, points BIGINT, filed_under TIMESTAMP""",
            key=["kiosk_key", "started_at", "filed_under"],
            dated_by="filed_under",
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        validated_df = self.judged(records_df.filter("kiosk_key IS NOT NULL"))
        return filter_valid(validated_df).selectExpr(*self.press_columns)

    def update(
        self, new_presses_df: DataFrame, coverage: TimeCoverage, batch_no: int
    ) -> None:
        new_spans_df = aggregate_bucket_spans(
            new_presses_df,
            ["kiosk_key"],
            self.gap,
            ratings=f"count_if({_IS_RATING})",
            requests=f"count_if(NOT {_IS_RATING})",
            points=total("val", _IS_RATING),
            is_new="true",
        )
        existing_sessions_df = (
            self.table.read_before(batch_no, coverage.days_within(self.gap))
            .join(
                new_presses_df.select("kiosk_key").distinct(), "kiosk_key", "left_semi"
            )
            .filter("ended_at IS NOT NULL")
            .selectExpr("* EXCEPT (filed_under)", "false AS is_new")
            .distinct()
        )
        self.table.upsert(
            self._changes(new_spans_df.unionByName(existing_sessions_df)), batch_no
        )

    def _changes(self, spans_df: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for the sessions merged into them."""
        over_session = "OVER (PARTITION BY kiosk_key, session_start)"
        merged_df = with_session_start(spans_df, ["kiosk_key"], self.gap).selectExpr(
            "kiosk_key",
            "started_at",
            "is_new",
            "started_at = session_start AS leads",
            f"IF(started_at = session_start, max(ended_at) {over_session}, ended_at) AS reaches",
            f"max(is_new) {over_session} AS has_changed",
            *(f"sum({name}) {over_session} AS {name}" for name in self._COUNTS),
        )
        days_expr = f"sequence({utc.time_bucket_index('started_at', utc.DAY)}, {utc.time_bucket_index('reaches', utc.DAY)})"
        return (
            merged_df.filter("has_changed AND (leads OR NOT is_new)")
            .selectExpr("*", f"explode({days_expr}) AS day")
            .selectExpr(
                "kiosk_key",
                "started_at",
                "IF(leads, reaches, NULL) AS ended_at",
                *self._COUNTS,
                f"timestamp_micros(day * {utc.to_micros(utc.DAY)}) AS filed_under",
            )
        )

    def result(self) -> DataFrame:
        is_start_day = f"filed_under = {utc.time_bucket_start('started_at', utc.DAY)}"
        sessions_df = self.table.read().filter(
            f"ended_at IS NOT NULL AND {is_start_day}"
        )
        mean_score = "try_divide(points, ratings) AS mean_score"
        return sessions_df.selectExpr("* EXCEPT (points, filed_under)", mean_score)


def stream_hourly_ratings(
    spark: SparkSession, source: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Stream a data folder's feed into hourly rating counts and mean scores per site."""
    return HourlyRatings.drained(spark, source, rules).result()


def stream_kiosk_sessions(
    spark: SparkSession, source: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Stream a data folder's feed into per-kiosk sessions with a two-minute inactivity gap."""
    return KioskVisits.drained(spark, source, rules).result()
