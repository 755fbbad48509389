"""Deduplicate streaming presses against their full history.

A watermark would drop late-arriving presses, and `dropDuplicates` without one would grow executor
state without bound. Deduplication state is instead stored in a time-partitioned table, from which
each micro-batch reads only the days it covers.
"""

from abc import abstractmethod
from collections.abc import Collection, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.operators.novelty import (
    TimeCoverage,
    anti_join_history,
    compute_time_coverage,
)
from gallerypulse.operators.validation import EVENT_KEY, filter_valid
from gallerypulse.runtime import cached, create_scratch_folder
from gallerypulse.settings import EXTRACT_RULES, Rules
from gallerypulse.sources.feed import Feed
from gallerypulse.sources.parquet import WeekPartitionedTable, UpsertTable
from gallerypulse.streaming.job import FeedJob

_PRESS_TYPES = {
    "kiosk_key": "STRING",
    "time_at": "TIMESTAMP",
    "site": "BIGINT",
    "val": "INT",
    "request_type": "INT",
}


class PressLog:
    """An append-only table with one row per key, partitioned by the week of `time_at`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        labels: Sequence[str] = (),
    ) -> None:
        """`key` lists the message columns to deduplicate on; `labels` are extra string columns."""
        columns = [f"{name} {_PRESS_TYPES[name]}" for name in key]
        columns += [*(f"{name} STRING" for name in labels), "batch_no BIGINT"]
        self._table = WeekPartitionedTable(spark, root, ", ".join(columns), "time_at")
        self._key = key

    def add(self, presses_df: DataFrame, batch_no: int) -> TimeCoverage:
        """Append presses not already in the log, and return the whole batch's time coverage."""
        with cached(presses_df.distinct()) as batch_df:
            coverage = compute_time_coverage(batch_df)
            if coverage.rows:
                history_df = coverage.restrict(self.read_days(coverage.days))
                new_presses_df = anti_join_history(
                    batch_df, history_df, self._key, coverage.rows
                )
                self._table.append(
                    new_presses_df.selectExpr("*", f"{batch_no}L AS batch_no")
                )
        return coverage

    def first_seen_in(self, batch_no: int, days: Collection[int]) -> DataFrame:
        """Return the presses first seen in this batch, even if the batch is being retried."""
        return (
            self._table.read_days(days)
            .filter(f"batch_no = {batch_no}")
            .drop("batch_no")
        )

    def read_days(self, days: Collection[int]) -> DataFrame:
        return self._table.read_days(days).drop("batch_no")

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_no")

    def compact(self) -> None:
        self._table.compact()


class PressArchive(FeedJob):
    """Archives deduplicated valid presses. Jobs with separate checkpoints can share an archive."""

    def __init__(
        self, feed: Feed, work_dir: str, rules: Rules, archive: str | None = None
    ) -> None:
        super().__init__(feed, work_dir, rules)
        self.log = PressLog(self.spark, archive or f"{work_dir}/presses", EVENT_KEY)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return filter_valid(self.judged(records_df)).selectExpr(*EVENT_KEY)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self.log.add(batch_df, batch_no)

    def result(self) -> DataFrame:
        return self.log.read()

    def compact(self) -> None:
        self.log.compact()


class PressSummary(FeedJob):
    """Base job that incrementally updates a summary `table` from deduplicated presses."""

    press_columns: ClassVar[Sequence[str]]
    table: UpsertTable

    def __init__(self, feed: Feed, work_dir: str, rules: Rules) -> None:
        super().__init__(feed, work_dir, rules)
        self.seen = PressLog(self.spark, f"{work_dir}/seen", self.press_columns)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        coverage = self.seen.add(batch_df, batch_no)
        if coverage.rows:
            self.update(
                self.seen.first_seen_in(batch_no, coverage.days), coverage, batch_no
            )

    @abstractmethod
    def update(
        self, new_presses_df: DataFrame, coverage: TimeCoverage, batch_no: int
    ) -> None:
        """Update the table with presses not seen in any earlier batch."""

    def compact(self) -> None:
        self.seen.compact()
        self.table.compact()


def stream_dedup(
    spark: SparkSession, source: str, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Archive a data folder's presses, then replay the whole feed into the same archive."""
    archive_dir = create_scratch_folder(spark, "archive")
    PressArchive.drained(spark, source, rules, archive=archive_dir)
    return PressArchive.drained(spark, source, rules, archive=archive_dir).result()
