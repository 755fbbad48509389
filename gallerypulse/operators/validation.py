"""Validation rules for kiosk messages. The first rule a message fails is its reject reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gallerypulse.functions import iso_time
from gallerypulse.functions.expressions import first_matching_label
from gallerypulse.operators.decoding import (
    decode_error,
    with_pushdown_barrier,
    decode_payloads,
)
from gallerypulse.settings import ASSISTANCE, EMERGENCY, REQUEST_VAL, Rules

# Listed in rule evaluation order.
REJECT_REASONS = (
    "null_message",
    "undecodable",
    "not_object",
    "missing_field",
    "bad_timestamp",
    "future",
    "outside_hours",
    "bad_val",
    "bad_type",
    "site_bool",
    "site_not_numeric",
    "site_bad_type",
    "site_out_of_range",
)

# Reject reason for a record that is a broker error rather than a message.
BROKER_ERROR = "broker_error"

# Event fields of a valid message. Messages with equal values represent the same press.
EVENT_KEY = ("time_at", "site", "val", "request_type")

_SITE_NUMBER = "try_cast(site_digits AS BIGINT)"


def drop_broker_errors(records: DataFrame) -> DataFrame:
    """Filter out broker error records, leaving only messages."""
    return records.filter("broker_error IS NULL")


def filter_request_candidates(records: DataFrame) -> DataFrame:
    """Drop most non-requests with a cheap prefilter; JSON has only one way to write -1."""
    return records.filter(rf"string(payload) RLIKE r':\s*{REQUEST_VAL}'")


def is_future(rules: Rules) -> str:
    """Build a predicate for `time_at` being in the future beyond the allowed clock skew."""
    return f"(time_at > {rules.latest_sql})"


def in_opening_hours(rules: Rules) -> str:
    """Build a predicate for the local time being within opening hours, ignoring its UTC offset."""
    opens, closes = map(iso_time.clock_literal, (rules.opens, rules.closes))
    return f"(reading.clock >= {opens} AND reading.clock <= {closes})"


def _is_out_of_range(value: str, min_value: int, max_value: int) -> str:
    return f"({value} >= {min_value} AND {value} <= {max_value}) IS NOT TRUE"


def build_field_error_exprs(rules: Rules) -> dict[str, str]:
    """Build first-error expressions for time, button and site over `decode_payloads` output."""
    at_errors = {
        "missing_field": "at_kind = 'absent'",
        "bad_timestamp": "time_at IS NULL",
        "future": is_future(rules),
        "outside_hours": f"NOT {in_opening_hours(rules)}",
    }
    is_known_type = f"(type_number = {ASSISTANCE} OR type_number = {EMERGENCY})"
    val_errors = {
        "missing_field": "val_kind = 'absent'",
        "bad_val": _is_out_of_range("val_number", REQUEST_VAL, rules.highest_score),
        "bad_type": f"val_number = {REQUEST_VAL} AND {is_known_type} IS NOT TRUE",
    }
    site_errors = {
        "missing_field": "site_kind = 'absent'",
        "site_bool": "site_kind = 'boolean'",
        "site_not_numeric": "site_digits IS NULL AND site_kind = 'string'",
        "site_bad_type": "site_digits IS NULL",
        "site_out_of_range": _is_out_of_range(
            _SITE_NUMBER, rules.lowest_site, rules.highest_site
        ),
    }
    return {
        "at_error": first_matching_label(at_errors),
        "val_error": first_matching_label(val_errors),
        "site_error": first_matching_label(site_errors),
    }


def reject_reason(rules: Rules) -> str:
    """Build an expression for the first rule a `decode_payloads` row fails; null if valid."""
    return f"coalesce({decode_error()}, {', '.join(build_field_error_exprs(rules).values())})"


def validate_fields(
    decoded: DataFrame, rules: Rules, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return `passthrough_columns`, `reject_reason` and `EVENT_KEY` for `decode_payloads` rows.

    The `EVENT_KEY` columns are null for rejected rows.
    """
    validated = with_pushdown_barrier(
        decoded,
        reject_reason=reject_reason(rules),
        site=_SITE_NUMBER,
        val="val_number",
        request_type=f"IF(val_number = {REQUEST_VAL}, try_cast(type_number AS INT), NULL)",
    )
    event_exprs = [
        f"IF(reject_reason IS NULL, {name}, NULL) AS {name}" for name in EVENT_KEY
    ]
    return validated.selectExpr(*passthrough_columns, "reject_reason", *event_exprs)


def validate(messages: DataFrame, rules: Rules) -> DataFrame:
    """Add `at_text`, `reject_reason` and, for valid messages, the `EVENT_KEY` columns.

    This is a stateless row-level transformation, so it works for both batch and streaming input.
    """
    return validate_fields(
        decode_payloads(messages), rules, [*messages.columns, "at_text"]
    )


def validate_records(records: DataFrame, rules: Rules) -> DataFrame:
    """Like `validate`, for an unfiltered feed; broker errors are rejected as `BROKER_ERROR`."""
    reason_expr = (
        f"IF(broker_error IS NULL, reject_reason, '{BROKER_ERROR}') AS reject_reason"
    )
    return validate(records, rules).selectExpr("* EXCEPT (reject_reason)", reason_expr)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed `validate`."""
    return validated.filter("reject_reason IS NULL")
