"""Audit the feed against the store to find the actual or expected outcome of every message."""

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import (
    first_matching_label,
    aliased_columns,
    total,
)
from gallerypulse.operators import transform
from gallerypulse.operators.lookups import DimensionLookups
from gallerypulse.operators.novelty import compute_time_coverage
from gallerypulse.operators.slicing import salted_join
from gallerypulse.operators.transform import IS_MATCHED
from gallerypulse.operators.validation import EVENT_KEY, filter_valid, validate
from gallerypulse.plans.messages import FEED_BATCH_ID, read_validated_messages
from gallerypulse.runtime import checkpoint
from gallerypulse.schema import KIOSK_MESSAGES, PRESS_KEY
from gallerypulse.settings import EXTRACT_RULES, Rules
from gallerypulse.sources.tables import (
    Source,
    TableSource,
    open_tables,
    read_for_decoding,
)


def _read_stored_in_range(
    presses: DataFrame, tables: TableSource, rules: Rules
) -> DataFrame:
    """Read the stored presses, pruning the scan to the feed's site and time ranges."""
    site_filter = f"exhibition_id >= {rules.lowest_site} AND exhibition_id <= {rules.highest_site}"
    return compute_time_coverage(presses).restrict(
        tables.stored_presses().filter(site_filter)
    )


def _reconcile_with_store(
    presses: DataFrame, stored: DataFrame, origin_column: str
) -> DataFrame:
    """Return one row per press in feed or store, with its minimum `first_origin` and `stored_id`.

    A union and an aggregation replace a full outer join. This needs only one shuffle, and
    duplicate presses are combined map-side before it.
    """
    return (
        presses.unionByName(
            stored.filter("time_at IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy(*PRESS_KEY)
        .agg(
            *aliased_columns(
                first_origin=f"min({origin_column})", stored_id="min(fact_id)"
            )
        )
    )


def message_lineage(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Report why each message would or would not become a fact row."""
    tables = open_tables(spark, source)
    validated = validate(read_for_decoding(spark, tables, KIOSK_MESSAGES), rules)
    classified = transform.classify_messages(validated, DimensionLookups.of(tables))
    drop_conditions = {
        "broker_error": "broker_error IS NOT NULL",
        "rejected": "route = 'rejected'",
        "unknown_site": "route = 'unknown_site'",
        "unknown_button": f"NOT {IS_MATCHED}",
    }
    messages = checkpoint(
        classified.selectExpr(
            "message_id",
            f"{first_matching_label(drop_conditions)} AS outcome",
            "IF(broker_error IS NULL, reject_reason, NULL) AS reject_reason",
            "route AS fact",
            *PRESS_KEY[1:],
        ).distinct()
    )
    matched = messages.filter("outcome IS NULL").selectExpr("message_id", *PRESS_KEY)
    stored = _read_stored_in_range(matched, tables, rules)
    presses = _reconcile_with_store(matched, stored, "message_id").filter(
        "first_origin IS NOT NULL"
    )
    duplicate_conditions = {
        "already_stored": "stored_id IS NOT NULL",
        "duplicate": "first_origin < message_id",
    }
    matched_outcomes = salted_join(matched, presses, PRESS_KEY, "inner").selectExpr(
        "message_id",
        f"{first_matching_label(duplicate_conditions, otherwise='inserted')} AS outcome",
        "stored_id",
        "IF(stored_id IS NULL, first_origin, NULL) AS first_message_id",
    )
    dropped_outcomes = messages.filter("outcome IS NOT NULL").drop(*PRESS_KEY)
    return dropped_outcomes.unionByName(matched_outcomes, allowMissingColumns=True)


def feed_batch_ledger(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Count message outcomes per batch, as if the batches were loaded in ascending order."""
    tables = open_tables(spark, source)
    validated = read_validated_messages(spark, tables, rules).selectExpr(
        "*", f"{FEED_BATCH_ID} AS batch_id"
    )
    classified = transform.classify_messages(validated, DimensionLookups.of(tables))
    tally = checkpoint(transform.tally(classified, ["batch_id"]))
    presses = transform.select_matched_presses(tally, "batch_id")
    insertions = (
        _reconcile_with_store(
            presses, _read_stored_in_range(presses, tables, rules), "batch_id"
        )
        .filter("stored_id IS NULL")
        .selectExpr("first_origin AS batch_id", "true AS is_insertion")
    )
    counts = aliased_columns(
        messages=total("copies"),
        rejected=total("copies", "route = 'rejected'"),
        unmatched=total("copies", f"route != 'rejected' AND NOT {IS_MATCHED}"),
        duplicates=total("copies - 1", IS_MATCHED),
        already_stored=f"count_if({IS_MATCHED}) - count(is_insertion)",
        inserted="count(is_insertion)",
        severity=transform.build_loss_metric_exprs()["severity"],
    )
    return (
        tally.unionByName(insertions, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(*counts)
    )


def reconcile_feed_with_store(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Count the presses per day that are only in the feed, only in the store, or in both."""
    tables = open_tables(spark, source)
    classified = transform.classify_messages(
        read_validated_messages(spark, tables, rules), DimensionLookups.of(tables)
    )
    feed_presses = transform.select_matched_presses(classified, "message_id")
    presses = _reconcile_with_store(feed_presses, tables.stored_presses(), "message_id")
    counts = aliased_columns(
        in_both="count_if(first_origin IS NOT NULL AND stored_id IS NOT NULL)",
        feed_only="count_if(stored_id IS NULL)",
        store_only="count_if(first_origin IS NULL)",
    )
    event_date = aliased_columns(event_date=utc.date("time_at"))
    return presses.groupBy("fact", "exhibition_id", *event_date).agg(*counts)


def resent_presses(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """List presses received more than once, distinguishing redeliveries from resent messages.

    Payloads are compared by SHA-256 hash to avoid shuffling large values.
    """
    payload_hash = aliased_columns(spelling="unhex(sha2(payload, 256))")
    per_message = (
        filter_valid(read_validated_messages(spark, source, rules))
        .groupBy("message_id", "received_at", *EVENT_KEY, *payload_hash)
        .agg(*aliased_columns(deliveries="count(*)"))
    )
    metrics = aliased_columns(
        deliveries="sum(deliveries)",
        messages="count(*)",
        spellings="count(DISTINCT spelling)",
        first_message_id="min(message_id)",
        first_received="min(received_at)",
        last_received="max(received_at)",
    )
    return per_message.groupBy(*EVENT_KEY).agg(*metrics).filter("deliveries > 1")
