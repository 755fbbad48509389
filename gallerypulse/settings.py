"""Business rules and tuning parameters for the jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from gallerypulse.functions import utc

# Button payload values: `val` is a score, or a sentinel for a request whose kind is in `type`.
REQUEST_VAL = -1
ASSISTANCE = 0
EMERGENCY = 1
HIGHEST_LOW_SCORE = 1


@dataclass(frozen=True)
class Rules:
    """Press validation rules. Without `now`, timestamps are checked against the current time."""

    now: datetime | None = None
    clock_tolerance: timedelta = timedelta(minutes=5)
    opens: time = time(8, 45)
    closes: time = time(18, 15)
    lowest_site: int = 0
    highest_site: int = 5
    highest_score: int = 4

    def __post_init__(self) -> None:
        if self.now is not None and self.now.utcoffset() is None:
            raise ValueError("now needs a time zone")
        if self.opens > self.closes:
            raise ValueError("the opening time lies after the closing time")
        if self.lowest_site > self.highest_site:
            raise ValueError("the site range is empty")

    def with_fixed_clock(self) -> Rules:
        """Return these rules with `now` fixed, so all steps of a job share one reference time."""
        return self if self.now else replace(self, now=datetime.now(UTC))

    @property
    def now_sql(self) -> str:
        """The current time as an SQL expression."""
        return utc.timestamp_literal(self.now) if self.now else "current_timestamp()"

    @property
    def latest_sql(self) -> str:
        """The latest valid timestamp, allowing for clock skew, as an SQL expression."""
        return utc.add_interval(self.now_sql, self.clock_tolerance)


# Validate the stored extract as of its extraction time, so results are reproducible.
# This is the default for the built-in jobs; pass different rules for other datasets.
EXTRACT_RULES = Rules(now=datetime(2025, 5, 4, 17, tzinfo=UTC))
# Models train on ratings before this cutoff and are evaluated on the extract's last two weeks.
EXTRACT_HOLDOUT_START = datetime(2025, 4, 21, tzinfo=UTC)
# Visitor behavior follows local time, including daylight saving changes, rather than UTC.
VISITOR_ZONE = ZoneInfo("Europe/London")


@dataclass(frozen=True)
class Batching:
    """Trigger settings: a batch starts at `size` pending messages or after `max_wait_seconds`.

    The size is a threshold, not a cap: the batch includes all pending messages. Kafka sources
    apply both settings; file sources use only `max_wait_seconds`.
    """

    size: int = 100
    max_wait_seconds: int = 5

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"the batch size must be at least 1, not {self.size}")
        if self.max_wait_seconds < 1:
            raise ValueError(
                f"the maximum wait must be at least 1, not {self.max_wait_seconds}"
            )


@dataclass(frozen=True)
class Threshold:
    """A size at which an operator switches execution strategy. It never affects results."""

    conf_key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.conf_key, str(self.default)))


SLICE_ROWS = Threshold("spark.gallerypulse.sliceRows", 250_000)
BROADCAST_KEYS = Threshold("spark.gallerypulse.broadcastKeys", 500_000)
DIRECT_SOLVE_UNKNOWNS = Threshold("spark.gallerypulse.directSolveUnknowns", 1_000)
