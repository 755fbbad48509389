"""Transform decoded presses into fact rows and track the rows dropped at each stage.

Lookups are left joins that label each row with a `route` instead of dropping it. A single
aggregation, `tally`, then deduplicates the rows and provides both fact rows and loss metrics.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gallerypulse.functions.expressions import (
    first_matching_label,
    aliased_columns,
    total,
)
from gallerypulse.operators.decoding import with_pushdown_barrier, with_press_time
from gallerypulse.operators.lookups import DimensionLookups
from gallerypulse.schema import PRESS_KEY, RATING, REQUEST, Fact
from gallerypulse.settings import REQUEST_VAL

IS_MATCHED = f"route IN ('{RATING.name}', '{REQUEST.name}')"

# A batch gets the first severity whose threshold its percentage of lost rows exceeds.
SEVERITY_PERCENTAGES = {"CRITICAL": 50, "ERROR": 20, "WARNING": 0}

_ROUTES = {
    "no_button": "val IS NULL",
    "unknown_site": "exhibition_id IS NULL",
    "unknown_button": f"val < {REQUEST_VAL}",
    "unknown_rating": f"kind_id IS NULL AND val > {REQUEST_VAL}",
    "unknown_request": "kind_id IS NULL",
    RATING.name: f"val > {REQUEST_VAL}",
}


def route_presses(presses: DataFrame, lookups: DimensionLookups) -> DataFrame:
    """Add `exhibition_id`, `kind_id` and `route` (the press's fact type or drop reason)."""
    return _join_lookups_and_classify(presses, lookups, _ROUTES)


def classify_messages(validated: DataFrame, lookups: DimensionLookups) -> DataFrame:
    """Like `route_presses`, for validated messages; invalid ones get the route `rejected`."""
    return _join_lookups_and_classify(
        validated, lookups, {"rejected": "reject_reason IS NOT NULL", **_ROUTES}
    )


def _join_lookups_and_classify(
    df: DataFrame, lookups: DimensionLookups, routes: dict[str, str]
) -> DataFrame:
    fact_conditions = {
        RATING.name: f"val > {REQUEST_VAL}",
        REQUEST.name: f"val = {REQUEST_VAL}",
    }
    button_join_condition = f"""fact = {first_matching_label(fact_conditions)}
        AND kind_value = IF(val = {REQUEST_VAL}, request_type, val)"""
    route_expr = first_matching_label(routes, otherwise=REQUEST.name)
    return (
        df.join(lookups.exhibitions, expr("site = exhibition_id"), "left")
        .join(lookups.buttons, expr(button_join_condition), "left")
        .selectExpr(
            *df.columns,
            "exhibition_id",
            f"{route_expr} AS route",
            _null_unless_matched("kind_id"),
        )
    )


def _null_unless_matched(column: str) -> str:
    return f"IF(exhibition_id IS NOT NULL AND kind_id IS NOT NULL, {column}, NULL) AS {column}"


def tally(classified: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count `copies` per group, with one row per matched press and one per drop reason."""
    press_exprs = [
        _null_unless_matched(column) for column in ("time_at", "exhibition_id")
    ]
    keyed = classified.selectExpr(*group_columns, "route", *press_exprs, "kind_id")
    return keyed.groupBy(*keyed.columns).agg(*aliased_columns(copies="count(*)"))


def select_matched_presses(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns` and `PRESS_KEY` from classified or tallied rows that matched."""
    return df.filter(IS_MATCHED).selectExpr(
        *passthrough_columns, "route AS fact", *PRESS_KEY[1:]
    )


def build_stage_count_exprs(weight: str) -> dict[str, str]:
    """Build aggregates that sum `weight` over the rows passing each filter and lookup."""
    stages = {
        "rows_in": "route != 'rejected'",
        "with_val": "route NOT IN ('rejected', 'no_button')",
        "with_exhibition": "route NOT IN ('rejected', 'no_button', 'unknown_site')",
        "ratings_in": f"route IN ('{RATING.name}', 'unknown_rating')",
        "ratings_matched": f"route = '{RATING.name}'",
        "requests_in": f"route IN ('{REQUEST.name}', 'unknown_request')",
        "requests_matched": f"route = '{REQUEST.name}'",
    }
    return {name: total(weight, where=condition) for name, condition in stages.items()}


def build_severity_expr(rows_lost: str, rows_in: str) -> str:
    """Build the loss severity expression with exact integer arithmetic; null for empty input."""
    conditions = {
        severity: f"100 * ({rows_lost}) > {percentage} * ({rows_in})"
        for severity, percentage in SEVERITY_PERCENTAGES.items()
    }
    return (
        f"IF({rows_in} > 0, {first_matching_label(conditions, otherwise='INFO')}, NULL)"
    )


def build_loss_metric_exprs() -> dict[str, str]:
    """Build input, output and loss aggregates over `tally` output. Duplicates count as lost."""
    rows_in = build_stage_count_exprs("copies")["rows_in"]
    rows_lost = f"{rows_in} - count_if({IS_MATCHED})"
    return {
        "rows_in": rows_in,
        "ratings_out": f"count_if(route = '{RATING.name}')",
        "requests_out": f"count_if(route = '{REQUEST.name}')",
        "rows_lost": rows_lost,
        "severity": build_severity_expr(rows_lost, rows_in),
    }


@dataclass(frozen=True)
class TransformResult:
    """The outputs of `transform`, each of which can be used independently."""

    tally: DataFrame

    def presses(self) -> DataFrame:
        """Return each batch's distinct presses, both ratings and requests."""
        return select_matched_presses(self.tally, "batch_id")

    def fact_rows(self, fact: Fact) -> DataFrame:
        """Return each batch's distinct rows for `fact`, in its staging table's schema."""
        df = self.tally.filter(f"route = '{fact.name}'")
        return df.withColumnRenamed("kind_id", fact.kind_column).select(
            *fact.staging.columns
        )

    def losses(self) -> DataFrame:
        """Return one row per batch with the metrics from `build_loss_metric_exprs`."""
        return self.tally.groupBy("batch_id").agg(
            *aliased_columns(**build_loss_metric_exprs())
        )


def transform(presses: DataFrame, lookups: DimensionLookups) -> TransformResult:
    """Transform batches of unvalidated presses, keeping unparseable timestamps as nulls."""
    timestamped = with_press_time(presses).withColumnRenamed("time_at", "instant")
    with_barrier = with_pushdown_barrier(timestamped, time_at="instant")
    return TransformResult(tally(route_presses(with_barrier, lookups), ["batch_id"]))
