"""Streaming jobs that report emergency alerts, request surges and escalations to staff."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators import lookups
from gallerypulse.operators.frames import join_on_key
from gallerypulse.operators.novelty import TimeCoverage
from gallerypulse.operators.ordering import RunningAggregate, aggregate_preceding_events
from gallerypulse.operators.validation import filter_request_candidates
from gallerypulse.runtime import cached
from gallerypulse.schema import EXHIBITIONS
from gallerypulse.settings import (
    ASSISTANCE,
    EMERGENCY,
    EXTRACT_RULES,
    REQUEST_VAL,
    Rules,
)
from gallerypulse.sources.feed import Feed
from gallerypulse.sources.parquet import UpsertTable
from gallerypulse.sources.tables import DataFolder, TableSource
from gallerypulse.streaming.job import FeedJob
from gallerypulse.streaming.press_log import PressLog, PressSummary

_IS_EMERGENCY = f"request_type = {EMERGENCY}"


class EmergencyAlerts(FeedJob):
    """Appends one alert per emergency press, in the micro-batch where it first arrives."""

    _ALERT = ("site", "time_at")
    _PLACE = ("exhibition_name", "floor_name", "department_name")

    def __init__(
        self, feed: Feed, work_dir: str, rules: Rules, dimensions: TableSource
    ) -> None:
        super().__init__(feed, work_dir, rules)
        locations_df = lookups.places(dimensions).selectExpr(
            "exhibition_id AS site", *self._PLACE
        )
        self.places = lookups.snapshot(locations_df)
        self.alerts = PressLog(
            self.spark, f"{work_dir}/alerts", self._ALERT, self._PLACE
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        emergencies_df = self.judged(filter_request_candidates(records_df)).filter(
            _IS_EMERGENCY
        )
        return emergencies_df.selectExpr(*self._ALERT).join(self.places, "site", "left")

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self.alerts.add(batch_df, batch_no)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def compact(self) -> None:
        self.alerts.compact()


class _RequestSummary(PressSummary):
    press_columns = ("time_at", "site", "request_type")

    def prepare(self, records_df: DataFrame) -> DataFrame:
        requests_df = self.judged(filter_request_candidates(records_df)).filter(
            f"val = {REQUEST_VAL}"
        )
        return requests_df.selectExpr(*self.press_columns)


class RequestSurges(_RequestSummary):
    """Detects floors with a high request count in a sliding window.

    Counts are stored per site and window, so they can be updated incrementally while still
    providing the number of distinct sites.
    """

    def __init__(
        self,
        feed: Feed,
        work_dir: str,
        rules: Rules,
        dimensions: TableSource,
        window: timedelta = timedelta(minutes=15),
        slide: timedelta = timedelta(minutes=5),
    ) -> None:
        super().__init__(feed, work_dir, rules)
        self.window, self.slide = window, slide
        floors_df = dimensions.read(EXHIBITIONS).selectExpr(
            "exhibition_id AS site", "floor_id"
        )
        self.floors = lookups.snapshot(floors_df)
        self.table = UpsertTable(
            self.spark,
            f"{work_dir}/window_counts",
            """floor_id BIGINT, site BIGINT, window_start TIMESTAMP,
               requests BIGINT, emergencies BIGINT""",
            key=["floor_id", "site", "window_start"],
            dated_by="window_start",
        )

    def update(
        self, new_presses_df: DataFrame, coverage: TimeCoverage, batch_no: int
    ) -> None:
        durations = (
            f"{utc.to_micros(delta)} microseconds"
            for delta in (self.window, self.slide)
        )
        increments_df = (
            new_presses_df.join(self.floors, "site")
            .withColumn("window", F.window("time_at", *durations))
            .selectExpr(
                "floor_id",
                "site",
                "window.start AS window_start",
                "1 AS requests",
                f"int({_IS_EMERGENCY}) AS emergencies",
            )
        )
        self.table.increment(increments_df, batch_no, coverage.days_within(self.window))

    def result(self, min_requests: int = 3) -> DataFrame:
        """Return the floors and windows with at least `min_requests` requests so far."""
        window_end = aliased_columns(
            window_end=utc.add_interval("window_start", self.window)
        )
        agg_exprs = aliased_columns(
            requests="sum(requests)", emergencies="sum(emergencies)", sites="count(*)"
        )
        floor_counts_df = (
            self.table.read()
            .groupBy("floor_id", "window_start", *window_end)
            .agg(*agg_exprs)
        )
        return floor_counts_df.filter(f"requests >= {min_requests}")


class Escalations(_RequestSummary):
    """Detects assistance requests followed by an emergency at the same site, in any arrival order.

    Event time is split into buckets of width `lookahead`. Each batch recomputes the assistance
    requests in the buckets it affects, using running totals rather than a pairwise join.
    """

    def __init__(
        self,
        feed: Feed,
        work_dir: str,
        rules: Rules,
        lookahead: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(feed, work_dir, rules)
        self.reach = lookahead
        self.table = UpsertTable(
            self.spark,
            f"{work_dir}/escalations",
            """site BIGINT, assistance_at TIMESTAMP,
               first_emergency_at TIMESTAMP, emergencies BIGINT""",
            key=["site", "assistance_at"],
        )

    def update(
        self, new_presses_df: DataFrame, coverage: TimeCoverage, batch_no: int
    ) -> None:
        bucket_expr = f"{utc.time_bucket_index('time_at', self.reach)} AS cell"
        # An assistance request affects its own bucket; an emergency also affects the previous one.
        # The next bucket is read only to find the emergencies that follow those requests.
        adjacent_buckets_expr = (
            f"explode(sequence(cell - int({_IS_EMERGENCY}), cell + 1)) AS near"
        )
        buckets_df = (
            new_presses_df.selectExpr("*", bucket_expr)
            .selectExpr("site", "cell", adjacent_buckets_expr)
            .groupBy("site", "near")
            .agg(*aliased_columns(is_affected="max(near <= cell)"))
            .withColumnRenamed("near", "cell")
        )
        history_df = self.seen.read_days(
            coverage.days_within(2 * self.reach)
        ).selectExpr("*", bucket_expr)
        with cached(
            join_on_key(history_df, buckets_df, ["site", "cell"], "inner")
        ) as requests_df:
            assistance_df = requests_df.filter(
                f"is_affected AND request_type = {ASSISTANCE}"
            )
            self.table.upsert(
                self._match(assistance_df, requests_df.filter(_IS_EMERGENCY)), batch_no
            )

    def _match(self, assistance_df: DataFrame, emergencies_df: DataFrame) -> DataFrame:
        """Match assistance requests to the emergencies within their lookahead window.

        Positions are negated timestamps, so events that sort before a probe occur after it.
        """
        position_expr = "-unix_micros(time_at)"
        probes_df = assistance_df.selectExpr(
            "*", f"explode(array(0L, {utc.to_micros(self.reach)}L)) AS shift"
        )
        probes_df = probes_df.selectExpr(
            "site",
            "time_at AS assistance_at",
            "shift",
            f"{position_expr} - shift AS position",
        )
        events_df = emergencies_df.selectExpr(
            "site", "time_at", f"{position_expr} AS position"
        )
        running_aggs = {
            "later": RunningAggregate("sum", "int(time_at IS NOT NULL)"),
            "earliest": RunningAggregate("min", "time_at"),
        }
        agg_exprs = aliased_columns(
            first_emergency_at="min(earliest)",
            emergencies="sum(IF(shift = 0, later, -later))",
        )
        grouped = aggregate_preceding_events(
            probes_df, events_df, ["site"], running_aggs
        ).groupBy("site", "assistance_at")
        return grouped.agg(*agg_exprs).filter("emergencies > 0")

    def result(self) -> DataFrame:
        return self.table.read()


def stream_emergency_alerts(
    spark: SparkSession, source: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Stream a data folder's feed into one alert per emergency, enriched with its location."""
    dimensions = DataFolder(spark, source)
    return EmergencyAlerts.drained(spark, source, rules, dimensions=dimensions).result()


def stream_request_surges(
    spark: SparkSession, source: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Stream a data folder's feed and return floors with three or more requests in 15 minutes."""
    dimensions = DataFolder(spark, source)
    return RequestSurges.drained(spark, source, rules, dimensions=dimensions).result()


def stream_escalations(
    spark: SparkSession, source: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Stream the feed to find assistance requests followed by an emergency within ten minutes."""
    return Escalations.drained(spark, source, rules).result()
