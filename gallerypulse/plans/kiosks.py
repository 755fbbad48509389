"""Kiosk health reports: rejects, delivery delays, clock faults, inactivity and debouncing."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import (
    first_matching_label,
    aliased_columns,
    struct,
)
from gallerypulse.operators.debounce import with_kept_until
from gallerypulse.operators.decoding import with_pushdown_barrier, decode_payloads
from gallerypulse.operators.ordering import RunningAggregate, with_running
from gallerypulse.operators.spans import aggregate_bucket_spans
from gallerypulse.operators.validation import (
    REJECT_REASONS,
    reject_reason,
    drop_broker_errors,
)
from gallerypulse.plans.messages import (
    read_validated_messages,
    read_messages,
    valid_events,
)
from gallerypulse.runtime import checkpoint
from gallerypulse.schema import KIOSK_MESSAGES
from gallerypulse.settings import EXTRACT_RULES, Rules
from gallerypulse.sources.tables import Source, open_tables

# How long a press took to reach the broker; negative if the kiosk's clock runs ahead.
DELAY_US = utc.micros_between("time_at", "received_at")


def read_message_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Read messages with a known kiosk and arrival time, without scanning their payloads."""
    messages = drop_broker_errors(open_tables(spark, source).read(KIOSK_MESSAGES))
    return messages.selectExpr("message_id", "kiosk_key", "received_at").filter(
        "kiosk_key IS NOT NULL AND received_at IS NOT NULL"
    )


def kiosk_reject_profile(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Report each kiosk's reject rate, top reason and longest reject streak to find faulty ones."""
    validated = checkpoint(
        read_validated_messages(spark, source, rules)
        .filter("kiosk_key IS NOT NULL")
        .selectExpr("kiosk_key", "message_id", "reject_reason")
        .distinct()
    )
    running_aggs = {
        "valid_before": RunningAggregate("sum", "int(reject_reason IS NULL)")
    }
    # Gaps and islands: consecutive rejects have the same number of preceding valid messages.
    run_key = aliased_columns(run="IF(reject_reason IS NULL, NULL, valid_before)")
    reason_counts = {
        reason: f"count_if(reject_reason = '{reason}')" for reason in REJECT_REASONS
    }
    runs = (
        with_running(validated, ["kiosk_key"], ["message_id"], running_aggs)
        .groupBy("kiosk_key", *run_key)
        .agg(
            *aliased_columns(
                messages="count(*)", rejected="count(reject_reason)", **reason_counts
            )
        )
    )
    reason_ranks = ", ".join(
        struct(rank=f"-sum({reason})", name=f"'{reason}'") for reason in reason_counts
    )
    metrics = aliased_columns(
        messages="sum(messages)",
        rejected="sum(rejected)",
        reject_rate="sum(rejected) / sum(messages)",
        top_reason=f"IF(sum(rejected) > 0, least({reason_ranks}).name, NULL)",
        longest_run="max(rejected)",
    )
    return runs.groupBy("kiosk_key").agg(*metrics)


def kiosk_delivery_delay(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Compute exact delay quantiles per kiosk to detect offline kiosks and clock skew."""

    def build_percentile_expr(percent: int) -> str:
        return (
            f"max(delay_us) FILTER (WHERE smaller + 1 = ({percent} * n + 99) DIV 100)"
        )

    delays = checkpoint(
        valid_events(spark, source, rules)
        .filter("kiosk_key IS NOT NULL AND received_at IS NOT NULL")
        .selectExpr("kiosk_key", "message_id", f"{DELAY_US} AS delay_us")
        .distinct()
    )
    rank_aggs = {
        "smaller": RunningAggregate("sum", "1"),
        "n": RunningAggregate("sum", "1", whole_key=True),
    }
    metrics = aliased_columns(
        messages="count(*)",
        min_delay_us="min(delay_us)",
        median_delay_us=build_percentile_expr(50),
        p95_delay_us=build_percentile_expr(95),
        max_delay_us="max(delay_us)",
        ahead=f"count_if(delay_us < -{utc.to_micros(rules.clock_tolerance)})",
    )
    ranked = with_running(delays, ["kiosk_key"], ["delay_us", "message_id"], rank_aggs)
    return ranked.groupBy("kiosk_key").agg(*metrics)


def kiosk_clock_faults(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRACT_RULES,
    reset_beyond: timedelta = timedelta(days=365),
    jump: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Find the periods in which a kiosk's clock ran ahead or was reset, and estimate the skew.

    All parseable timestamps are used, even from rejected messages. A period ends when a message
    arrives on time or the skew changes by more than `jump`. Messages that are merely late are
    ignored, as they are no evidence of skew. The minimum delay is the best estimate of the skew;
    add `correction_us` to correct it. `valid_messages` counts the messages that were accepted
    and therefore stored with an incorrect timestamp.
    """
    tolerance_us = utc.to_micros(rules.clock_tolerance)
    fault_conditions = {
        "ahead": f"delay_us < -{tolerance_us}",
        "reset": f"delay_us > {utc.to_micros(reset_beyond)}",
    }
    decoded = decode_payloads(
        read_messages(spark, source).filter("kiosk_key IS NOT NULL")
    )
    partition_by = ["kiosk_key"]
    order_by = ["received_at", "message_id"]
    readings = checkpoint(
        with_pushdown_barrier(
            decoded, delay_us=DELAY_US, is_valid=f"{reject_reason(rules)} IS NULL"
        )
        .selectExpr(
            *partition_by,
            *order_by,
            "delay_us",
            "is_valid",
            f"{first_matching_label(fault_conditions)} AS fault",
        )
        .filter(f"fault IS NOT NULL OR delay_us <= {tolerance_us}")
        .distinct()
    )
    running_aggs = {
        "previous": RunningAggregate(
            "max", f"struct({', '.join(order_by)}, delay_us, fault)"
        )
    }
    is_skew_stable = f"abs(delay_us - previous.delay_us) <= {utc.to_micros(jump)}"
    is_same_period = f"previous.fault = fault AND {is_skew_stable}"
    faulty_readings = checkpoint(
        with_running(readings, partition_by, order_by, running_aggs)
        .filter("fault IS NOT NULL")
        .selectExpr(*readings.columns, f"IF({is_same_period}, 0, 1) AS opens_spell")
    )
    metrics = aliased_columns(
        started_at="min(received_at)",
        ended_at="max(received_at)",
        messages="count(*)",
        valid_messages="count_if(is_valid)",
        correction_us="min(delay_us)",
    )
    return (
        with_running(
            faulty_readings,
            partition_by,
            order_by,
            {"opened_before": RunningAggregate("sum", "opens_spell")},
        )
        .groupBy(
            *partition_by,
            "fault",
            *aliased_columns(spell="opened_before + opens_spell"),
        )
        .agg(*metrics)
        .drop("spell")
    )


def kiosk_silences(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRACT_RULES,
    longer_than: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Find long periods in which a kiosk sent no messages, including ongoing ones."""
    arrivals = read_message_arrivals(spark, source).selectExpr(
        "kiosk_key", "received_at AS time_at"
    )
    next_arrival = "lead(started_at) OVER (PARTITION BY kiosk_key ORDER BY started_at)"
    gap_end = f"coalesce(silent_to, {rules.now_sql})"
    return (
        aggregate_bucket_spans(arrivals, ["kiosk_key"], longer_than)
        .selectExpr(
            "kiosk_key", "ended_at AS silent_from", f"{next_arrival} AS silent_to"
        )
        .filter(f"{gap_end} > {utc.add_interval('silent_from', longer_than)}")
        .selectExpr(
            "*", f"{utc.seconds_between('silent_from', gap_end)} AS silent_seconds"
        )
    )


def debounce_presses(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRACT_RULES,
    pause: timedelta = timedelta(seconds=3),
) -> DataFrame:
    """Debounce presses per kiosk, suppressing those within `pause` of the last retained press."""
    button_columns = ("site", "val", "request_type")
    presses_by_time = checkpoint(
        valid_events(spark, source, rules)
        .filter("kiosk_key IS NOT NULL")
        .groupBy(*aliased_columns(key="kiosk_key", at="unix_micros(time_at)"))
        .agg(
            *aliased_columns(
                buttons=f"collect_set(struct({', '.join(button_columns)}))"
            )
        )
        .selectExpr(
            "key",
            "at",
            f"at + {utc.to_micros(pause)} AS busy_until",
            "size(buttons) AS presses",
            "inline(array(array_min(buttons)))",
        )
    )
    retained_at = f"timestamp_micros(kept_until - {utc.to_micros(pause)})"
    button_aggs = {
        name: f"max({name}) FILTER (WHERE busy_until = kept_until)"
        for name in button_columns
    }
    return (
        with_kept_until(presses_by_time)
        .groupBy(*aliased_columns(kiosk_key="key", time_at=retained_at))
        .agg(*aliased_columns(**button_aggs, suppressed="sum(presses) - 1"))
    )
