"""Regression models of visitor rating scores."""

import math
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import aliased_columns, total
from gallerypulse.operators.lookups import get_scored_ratings
from gallerypulse.operators.ridge import fit_effects
from gallerypulse.runtime import checkpoint, materialize_to_parquet
from gallerypulse.settings import EXTRACT_HOLDOUT_START, HIGHEST_LOW_SCORE, VISITOR_ZONE
from gallerypulse.sources.tables import Source, open_tables

# The precision of the normal prior on each factor's effects, in log odds.
_PRIOR_PRECISIONS = {"hour_of_day": 8.0, "weekday": 16.0, "exhibition_id": 0.7}
_MAX_LOG_ODDS = 15
# Stop once the Newton step is this small; the remaining error is roughly its square.
_CONVERGENCE_TOLERANCE = 1e-3


def adjusted_exhibition_scores(
    spark: SparkSession, source: Source, penalty: float = 10.0
) -> DataFrame:
    """Estimate each exhibition's score, controlling for the hour and date of its ratings.

    A score is modelled as the overall mean plus ridge-penalised effects of exhibition, UTC hour
    and date. The adjusted score is the mean plus the exhibition's effect.
    """
    time_cols = aliased_columns(
        hour_of_day=utc.hour_of_day("time_at"),
        day=utc.time_bucket_index("time_at", utc.DAY),
    )
    cells_df = checkpoint(
        get_scored_ratings(open_tables(spark, source))
        .groupBy("exhibition_id", *time_cols)
        .agg(*aliased_columns(n="count(*)", points="sum(score)"))
    )
    global_mean = cells_df.selectExpr("coalesce(sum(points) / sum(n), 0)").first()[0]
    centred_df = cells_df.selectExpr("*", f"points - n * {global_mean}D AS target")
    adjusted_df = (
        fit_effects(centred_df, ["exhibition_id", "hour_of_day", "day"], penalty)
        .filter("factor = 'exhibition_id'")
        .selectExpr(
            "level AS exhibition_id", f"{global_mean}D + effect AS adjusted_score"
        )
    )
    unadjusted_aggs = aliased_columns(
        ratings="sum(n)", mean_score="sum(points) / sum(n)"
    )
    return (
        cells_df.groupBy("exhibition_id")
        .agg(*unadjusted_aggs)
        .join(adjusted_df, "exhibition_id")
    )


def predict_low_rating(
    spark: SparkSession,
    source: Source,
    train_before: datetime = EXTRACT_HOLDOUT_START,
    zone: ZoneInfo = VISITOR_ZONE,
    cell_ceiling: float | None = 10,
) -> DataFrame:
    """Train on ratings before `train_before` and predict the probability that each later one is low.

    The model is a logistic regression on exhibition, local hour and weekday. Levels unseen in
    training have no effect. To limit the impact of a stuck button, each hour-of-week count is
    capped at `cell_ceiling` times the exhibition's median. Pass None to disable the cap.
    """
    local_time = utc.to_local_time("time_at", zone)
    ratings_df = get_scored_ratings(open_tables(spark, source)).selectExpr(
        "*",
        f"score <= {HIGHEST_LOW_SCORE} AS is_low",
        f"{utc.hour_of_day(local_time)} AS hour_of_day",
        f"weekday({utc.date(local_time)}) AS weekday",
    )
    is_training = f"time_at < {utc.timestamp_literal(train_before)}"
    count_aggs = aliased_columns(n="count(*)", lows="count_if(is_low)")
    counts_df = (
        ratings_df.filter(is_training).groupBy(*_PRIOR_PRECISIONS).agg(*count_aggs)
    )
    cells_df = materialize_to_parquet(
        counts_df
        if cell_ceiling is None
        else _downweight_outlier_cells(counts_df, cell_ceiling)
    )
    total_count, low_count = cells_df.selectExpr(total("n"), total("lows")).first()
    base_rate = (low_count + 1) / (total_count + 2)
    fitted_df = _with_log_odds_effects(cells_df, base_rate)

    holdout_df = ratings_df.filter(f"NOT {is_training}")
    for factor in _PRIOR_PRECISIONS:
        effect_col = f"{factor}_effect"
        effects_df = fitted_df.groupBy(factor).agg(F.max(effect_col).alias(effect_col))
        holdout_df = holdout_df.join(effects_df, factor, "left")
    return holdout_df.selectExpr(
        "exhibition_rating_id", "is_low", f"{_probability(base_rate)} AS p_low"
    )


def _downweight_outlier_cells(cells_df: DataFrame, cell_ceiling: float) -> DataFrame:
    """Downweight cells whose count exceeds `cell_ceiling` times their exhibition's median."""
    max_count = f"{cell_ceiling} * median(n) OVER (PARTITION BY exhibition_id)"
    weighted_df = cells_df.selectExpr("*", f"least(1, {max_count} / n) AS weight")
    return weighted_df.selectExpr(
        *_PRIOR_PRECISIONS, "n * weight AS n", "lows * weight AS lows"
    )


def _log_odds(probability: float) -> str:
    return f"({math.log(probability / (1 - probability))}D)"


def _probability(base_rate: float) -> str:
    effects_sum = " + ".join(
        f"coalesce({factor}_effect, 0)" for factor in _PRIOR_PRECISIONS
    )
    return f"(1 / (1 + exp(-{_clip(f'{_log_odds(base_rate)} + {effects_sum}', _MAX_LOG_ODDS)})))"


def _clip(expr: str, limit: int) -> str:
    return f"greatest(least({expr}, {limit}), -{limit})"


def _with_log_odds_effects(cells_df: DataFrame, base_rate: float) -> DataFrame:
    """Add MAP estimates of the effects using Newton's method, with a weighted ridge fit per step."""
    factors = list(_PRIOR_PRECISIONS)
    p = _probability(base_rate)
    effect_cols = [f"{factor}_effect" for factor in factors]
    weight = f"n * {p} * (1 - {p})"
    linearised_cols = aliased_columns(
        n=weight, target=f"{weight} * ({' + '.join(effect_cols)}) + lows - n * {p}"
    )
    step_norm_expr = " + ".join(f"abs(next_{name} - {name})" for name in effect_cols)
    fitted_df = cells_df.selectExpr("*", *(f"0D AS {name}" for name in effect_cols))
    step_norm = math.inf
    while step_norm > _CONVERGENCE_TOLERANCE:
        solution_df = fit_effects(
            fitted_df.select(*factors, *linearised_cols), factors, _PRIOR_PRECISIONS
        )
        for factor, effect_col in zip(factors, effect_cols):
            effects_df = solution_df.filter(f"factor = '{factor}'").select(
                "level", "effect"
            )
            fitted_df = fitted_df.join(
                effects_df.toDF(factor, f"next_{effect_col}"), factor
            )
        fitted_df = materialize_to_parquet(fitted_df)
        step_norm = fitted_df.selectExpr(f"coalesce(max({step_norm_expr}), 0)").first()[
            0
        ]
        # This damping factor guarantees that each step decreases the logistic loss.
        damping = math.log1p(step_norm) / step_norm if step_norm else 1.0
        update_exprs = (
            f"{name} + {damping}D * (next_{name} - {name}) AS {name}"
            for name in effect_cols
        )
        fitted_df = fitted_df.selectExpr(*cells_df.columns, *update_exprs)
    return fitted_df
