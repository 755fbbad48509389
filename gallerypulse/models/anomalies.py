"""Detect anomalies in daily kiosk activity that suggest faults or tampering."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import aliased_columns, total
from gallerypulse.operators.numbering import with_sequential_ids
from gallerypulse.operators.validation import EVENT_KEY
from gallerypulse.plans.kiosks import DELAY_US
from gallerypulse.plans.messages import read_validated_messages
from gallerypulse.runtime import checkpoint
from gallerypulse.settings import EMERGENCY, EXTRACT_RULES, REQUEST_VAL, Rules
from gallerypulse.sources.tables import Source

_LATENESS_THRESHOLD = timedelta(minutes=10)
# The 90th percentile of the standard normal distribution.
_NORMAL_P90 = 1.2816

# Maps each signal's count column to its denominator. Their ratio is expected to be constant.
SIGNALS = {
    "messages": "usual_messages",
    "rejected": "messages",
    "repeats": "accepted",
    "late": "accepted",
    "ahead": "accepted",
    "requests": "presses",
    "emergencies": "presses",
    "lowest_scores": "presses",
    "highest_scores": "presses",
}


def _aggregate_kiosk_days(validated_df: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate the `SIGNALS` counts by kiosk and UTC arrival date."""
    event_aggs = aliased_columns(
        copies="count(*)",
        late=f"count_if({DELAY_US} > {utc.to_micros(_LATENESS_THRESHOLD)})",
        ahead=f"count_if({DELAY_US} < -{utc.to_micros(rules.clock_tolerance)})",
    )
    daily_aggs = aliased_columns(
        messages="sum(copies)",
        rejected=total("copies", "time_at IS NULL"),
        accepted=total("copies", "time_at IS NOT NULL"),
        repeats=total("copies - 1", "time_at IS NOT NULL"),
        late="sum(late)",
        ahead="sum(ahead)",
        presses="count(time_at)",
        requests=f"count_if(val = {REQUEST_VAL})",
        emergencies=f"count_if(request_type = {EMERGENCY})",
        lowest_scores="count_if(val = 0)",
        highest_scores=f"count_if(val = {rules.highest_score})",
    )
    return (
        validated_df.filter("kiosk_key IS NOT NULL AND received_at IS NOT NULL")
        .groupBy(
            "kiosk_key",
            *aliased_columns(received_date=utc.date("received_at")),
            *EVENT_KEY,
        )
        .agg(*event_aggs)
        .groupBy("kiosk_key", "received_date")
        .agg(*daily_aggs)
        .selectExpr(
            "*", "median(messages) OVER (PARTITION BY kiosk_key) AS usual_messages"
        )
    )


def _deviance_residual(observed: str, expected: str) -> str:
    """Return SQL for the Poisson deviance residual (comparable to a z-score), floored at 0."""
    deviance = (
        f"2 * ({observed} * ln({observed} / ({expected})) - {observed} + {expected})"
    )
    return f"IF({observed} > {expected}, sqrt(greatest({deviance}, 0)), 0)"


def _fit_anomaly_scores(daily_df: DataFrame) -> dict[str, str]:
    """Estimate each signal's baseline rate and scale, and return SQL for its standardised residual.

    Kiosk days are weighted equally so that a volume spike cannot dominate the baseline.
    Overdispersed signals are scaled down.
    """
    rates = daily_df.selectExpr(
        *(
            f"coalesce(avg(try_divide({name}, {denominator})), 0)"
            for name, denominator in SIGNALS.items()
        )
    ).first()
    residuals = [
        _deviance_residual(name, f"{rate}D * {SIGNALS[name]}")
        for name, rate in zip(SIGNALS, rates)
    ]
    scales = daily_df.selectExpr(
        *(
            f"greatest(percentile_approx({expr}, 0.9) / {_NORMAL_P90}, 1D)"
            for expr in residuals
        )
    ).first()
    return {
        name: f"{expr} / {scale}D"
        for name, expr, scale in zip(SIGNALS, residuals, scales)
    }


def kiosk_anomaly_scores(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Rank kiosk days by anomalies in volume, rejections, delays, duplicates and button usage.

    `anomaly_score` is the L2 norm of the standardised residuals; values above about 4 merit review.
    `main_signal` names the signal with the largest residual.
    """
    daily_df = checkpoint(
        _aggregate_kiosk_days(read_validated_messages(spark, source, rules), rules)
    )
    residuals = {
        f"{name}_surprise": expr for name, expr in _fit_anomaly_scores(daily_df).items()
    }
    score_expr = f"sqrt({' + '.join(f'pow({name}, 2)' for name in residuals)})"
    signal_structs = ", ".join(
        f"struct({name}_surprise AS size, '{name}' AS name)" for name in SIGNALS
    )
    scored_df = daily_df.select("*", *aliased_columns(**residuals)).selectExpr(
        "kiosk_key",
        "received_date",
        *SIGNALS,
        f"IF({score_expr} > 0, greatest({signal_structs}).name, NULL) AS main_signal",
        f"{score_expr} AS anomaly_score",
        f"-{score_expr} AS calmness",
    )
    sort_cols = ["calmness", "kiosk_key", "received_date"]
    return with_sequential_ids(scored_df, sort_cols, "anomaly_rank").drop("calmness")
