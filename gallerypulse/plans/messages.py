"""Decode and validate the raw feed, and quarantine, reprocess and sample rejected messages."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import strict_json, utc
from gallerypulse.functions.expressions import (
    floor_div,
    let,
    aliased_columns,
    struct,
    total,
)
from gallerypulse.operators import decoding, validation
from gallerypulse.operators.validation import EVENT_KEY
from gallerypulse.runtime import checkpoint, create_scratch_folder
from gallerypulse.schema import KIOSK_MESSAGES
from gallerypulse.settings import EXTRACT_RULES, Batching, Rules
from gallerypulse.sources.parquet import WeekPartitionedTable
from gallerypulse.sources.tables import Source, read_for_decoding

# For reporting, a stored feed is split into batches of `Batching.size` consecutive message ids.
FEED_BATCH_ID = floor_div("message_id", Batching.size)


def read_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feed, excluding broker error records."""
    return validation.drop_broker_errors(
        read_for_decoding(spark, source, KIOSK_MESSAGES)
    )


def read_validated_messages(
    spark: SparkSession, source: Source, rules: Rules
) -> DataFrame:
    """Read every message with its validation result and, if valid, its event fields."""
    return validation.validate(read_messages(spark, source), rules)


def decode_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each payload strictly as a UTF-8 JSON object, and report each field's JSON type."""
    kind_columns = [f"{field}_kind" for field in decoding.FIELDS]
    decoded = decoding.decode_payloads(read_messages(spark, source))
    return decoded.selectExpr(
        "message_id", f"{decoding.decode_error()} AS decode_error", *kind_columns
    )


def validate_messages(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Report whether each message is valid and, if not, the first rule it fails."""
    validated = read_validated_messages(spark, source, rules)
    return validated.selectExpr(
        "message_id", "reject_reason IS NULL AS is_valid", "reject_reason"
    )


def check_message_fields(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Validate each JSON object's time, button and site separately, so no error masks another."""
    error_exprs = validation.build_field_error_exprs(rules)
    decoded = decoding.decode_payloads(read_messages(spark, source))
    validated = decoding.with_pushdown_barrier(
        decoded, is_object="object_error IS NULL", **error_exprs
    )
    error_count = " + ".join(f"int({name} IS NOT NULL)" for name in error_exprs)
    objects = validated.filter("is_object")
    return objects.selectExpr("message_id", *error_exprs, f"{error_count} AS n_errors")


def valid_events(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Return valid messages as typed columns, without deduplication or dimension lookups."""
    valid = validation.filter_valid(read_validated_messages(spark, source, rules))
    return valid.selectExpr(
        "message_id", "kiosk_key", "received_at", "at_text", *EVENT_KEY
    )


def validation_loss(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Count the messages accepted and rejected by validation in each batch."""
    accepted = "count_if(reject_reason IS NULL)"
    counts = aliased_columns(
        messages="count(*)",
        accepted=accepted,
        rejected="count(reject_reason)",
        nothing_valid=f"{accepted} = 0",
    )
    validated = read_validated_messages(spark, source, rules)
    return validated.groupBy(*aliased_columns(batch_id=FEED_BATCH_ID)).agg(*counts)


def open_quarantine_table(spark: SparkSession, work_dir: str) -> WeekPartitionedTable:
    """Open the table that holds raw rejected messages and their `reject_reason`."""
    ddl = f"{KIOSK_MESSAGES.ddl}, reject_reason STRING"
    return WeekPartitionedTable(spark, f"{work_dir}/quarantine", ddl, "received_at")


def quarantine_rejects(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRACT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Quarantine rejected messages with their reason and raw payload, and return daily counts.

    Overwrites the quarantine table in `work_dir` (see `open_quarantine_table`).
    """
    quarantine = open_quarantine_table(
        spark, work_dir or create_scratch_folder(spark, "quarantine")
    )
    rejects = read_validated_messages(spark, source, rules).filter(
        "reject_reason IS NOT NULL"
    )
    quarantine.replace(rejects.selectExpr(*KIOSK_MESSAGES.columns, "reject_reason"))
    counts = aliased_columns(
        messages="count(*)",
        kiosks="count(DISTINCT kiosk_key)",
        payload_bytes=total("octet_length(payload)"),
        first_message_id="min(message_id)",
    )
    received_date = aliased_columns(received_date=utc.date("received_at"))
    return quarantine.read().groupBy(*received_date, "reject_reason").agg(*counts)


def reprocess_rejects(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRACT_RULES,
    later_by: timedelta = utc.WEEK,
    highest_site: int = 99,
) -> DataFrame:
    """Revalidate rejects with a later reference time and a wider site range to recover some."""
    rules = rules.with_fixed_clock()
    relaxed_rules = replace(rules, now=rules.now + later_by, highest_site=highest_site)
    decoded = decoding.decode_payloads(read_messages(spark, source))
    validated = decoding.with_pushdown_barrier(
        decoded, old_reason=validation.reject_reason(rules)
    )
    rejects = validated.filter("old_reason IS NOT NULL")
    revalidated = validation.validate_fields(
        rejects, relaxed_rules, ["message_id", "old_reason"]
    )
    return revalidated.withColumnRenamed("reject_reason", "new_reason").distinct()


def sample_rejects(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRACT_RULES,
    per_reason: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a deterministic uniform sample of rejected messages per reason, for inspection.

    The ids with the lowest hashes are selected. Each task keeps only its local top N before the
    shuffle, so no single task has to process all messages for a reason.
    """
    rejects = checkpoint(
        read_validated_messages(spark, source, rules)
        .filter("reject_reason IS NOT NULL")
        .selectExpr("message_id", "kiosk_key", "reject_reason")
        .distinct()
    )
    window_spec = (
        f"PARTITION BY reject_reason ORDER BY xxhash64(message_id, {seed}), message_id"
    )
    ranked = rejects.selectExpr("*", f"row_number() OVER ({window_spec}) AS draw")
    reason_counts = rejects.groupBy("reject_reason").agg(
        *aliased_columns(reason_messages="count(*)")
    )
    return (
        ranked.filter(f"draw <= {per_reason}")
        .join(reason_counts, "reject_reason")
        .selectExpr("message_id", "kiosk_key", "reject_reason", "reason_messages")
    )


def payload_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile top-level payload keys, their JSON types and when they appear, to spot schema drift.

    Messages are pre-aggregated by kiosk and payload template, so only the few templates are parsed.
    """
    indexed_member = struct(name="member.name", place="place", token="member.token")
    last_member_per_name = let(
        "by_name",
        f"sort_array(transform(members, (member, place) -> {indexed_member}))",
        "filter(by_name, (one, rank) -> one.name IS DISTINCT FROM get(by_name, rank + 1).name)",
    )
    template_metrics = aliased_columns(
        n="count(*)", first_seen="min(received_at)", last_seen="max(received_at)"
    )
    field_metrics = aliased_columns(
        messages="sum(n)",
        kiosks="count(DISTINCT kiosk_key)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    )
    template_expr = f"{decoding.payload_template('payload')} AS outline"
    templates = (
        read_messages(spark, source)
        .selectExpr("message_id", "kiosk_key", "received_at", template_expr)
        .distinct()
        .groupBy("kiosk_key", "outline")
        .agg(*template_metrics)
    )
    return (
        decoding.with_pushdown_barrier(
            templates, members=strict_json.extract_members("outline")
        )
        .selectExpr("*", f"inline({last_member_per_name})")
        .groupBy(
            *aliased_columns(
                field_name="name", field_kind=strict_json.token_kind("token")
            )
        )
        .agg(*field_metrics)
    )
