"""Streaming jobs that monitor feed health.

Running totals use Spark's built-in stateful aggregations. State holds one row per hour, kiosk
or site, so no watermark is needed and late-arriving records are always counted.
"""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators.lookups import DimensionLookups
from gallerypulse.operators.transform import IS_MATCHED, route_presses
from gallerypulse.operators.validation import (
    filter_valid,
    validate_records,
    drop_broker_errors,
)
from gallerypulse.settings import EXTRACT_RULES, Batching, Rules
from gallerypulse.sources.feed import Feed
from gallerypulse.sources.parquet import UpsertTable
from gallerypulse.sources.tables import TableSource
from gallerypulse.streaming.job import FeedJob


class Monitor(FeedJob):
    """Base job that upserts each micro-batch's changed rows into the `summary` table."""

    output_mode = "update"
    columns: ClassVar[str]
    key: ClassVar[tuple[str, ...]]

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.work_dir}/summary", self.columns, self.key
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self.table.upsert(batch_df, batch_no)

    def result(self) -> DataFrame:
        return self.table.read()

    def compact(self) -> None:
        self.table.compact()


class QualityCounters(Monitor):
    """Counts records by arrival hour and outcome: valid, broker error or rejection reason."""

    columns = (
        "hour_start TIMESTAMP, outcome STRING, messages BIGINT, last_message_id BIGINT"
    )
    key = ("hour_start", "outcome")

    def prepare(self, records_df: DataFrame) -> DataFrame:
        group_columns = aliased_columns(
            hour_start=utc.time_bucket_start("received_at", utc.HOUR),
            outcome="coalesce(reject_reason, 'valid')",
        )
        agg_exprs = aliased_columns(
            messages="count(*)", last_message_id="max(message_id)"
        )
        return (
            validate_records(records_df, self.rules)
            .groupBy(*group_columns)
            .agg(*agg_exprs)
        )


class KioskStatus(Monitor):
    """Tracks each kiosk's last-seen time, latest validation result and latest valid press."""

    columns = """kiosk_key STRING, last_message_id BIGINT, last_reject_reason STRING,
        last_heard_at TIMESTAMP, last_press_at TIMESTAMP, last_site BIGINT, last_val INT"""
    key = ("kiosk_key",)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        # Rejected messages have a null `time_at`, so `max` prefers any valid message.
        agg_exprs = aliased_columns(
            message="max(struct(message_id, reject_reason))",
            last_heard_at="max(received_at)",
            press="max(struct(time_at, message_id, site, val))",
        )
        validated_df = self.judged(records_df.filter("kiosk_key IS NOT NULL"))
        return (
            validated_df.groupBy("kiosk_key")
            .agg(*agg_exprs)
            .selectExpr(
                "kiosk_key",
                "message.message_id AS last_message_id",
                "message.reject_reason AS last_reject_reason",
                "last_heard_at",
                "press.time_at AS last_press_at",
                "press.site AS last_site",
                "press.val AS last_val",
            )
        )


class SiteCoverage(Monitor):
    """Counts valid messages per site, and how many match a snapshot of the dimension lookups."""

    columns = "site BIGINT, exhibition_name STRING, messages BIGINT, matched BIGINT"
    key = ("site",)

    def __init__(
        self, feed: Feed, work_dir: str, rules: Rules, dimensions: TableSource
    ) -> None:
        super().__init__(feed, work_dir, rules)
        self.lookups = DimensionLookups.of(dimensions).snapshot()

    def prepare(self, records_df: DataFrame) -> DataFrame:
        classified_df = route_presses(
            filter_valid(self.judged(records_df)), self.lookups
        )
        agg_exprs = aliased_columns(
            messages="count(*)", matched=f"count_if({IS_MATCHED})"
        )
        return classified_df.groupBy("site").agg(*agg_exprs)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        exhibitions_df = self.lookups.exhibitions.withColumnRenamed(
            "exhibition_id", "site"
        )
        super().process(batch_df.join(exhibitions_df, "site", "left"), batch_no)


class ReleasedBatches(Monitor):
    """Records each micro-batch's size and whether it reached the configured batch size."""

    output_mode = "append"
    columns = """batch_id BIGINT, messages BIGINT, reached_size BOOLEAN,
        first_message_id BIGINT, last_message_id BIGINT"""
    key = ("batch_id",)

    def __init__(
        self, feed: Feed, work_dir: str, rules: Rules, batching: Batching = Batching()
    ) -> None:
        super().__init__(feed, work_dir, rules, batching)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return drop_broker_errors(records_df).select("message_id")

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        agg_exprs = aliased_columns(
            batch_id=f"{batch_no}L",
            messages="count(*)",
            reached_size=f"count(*) >= {self.batching.size}",
            first_message_id="min(message_id)",
            last_message_id="max(message_id)",
        )
        super().process(batch_df.agg(*agg_exprs), batch_no)


def stream_quality_counters(
    spark: SparkSession, source: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Stream a data folder's feed into hourly record counts by validation outcome."""
    return QualityCounters.drained(spark, source, rules).result()


def stream_kiosk_status(
    spark: SparkSession, source: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Stream a data folder's feed into one status row per kiosk."""
    return KioskStatus.drained(spark, source, rules).result()


def stream_micro_batches(
    spark: SparkSession, source: str, batching: Batching = Batching()
) -> DataFrame:
    """Stream a data folder's feed into per-batch metrics. The whole backlog forms one batch."""
    return ReleasedBatches.drained(
        spark, source, EXTRACT_RULES, batching=batching
    ).result()
