"""Ridge regression on categorical factors, pre-aggregated to one row per combination of levels."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from gallerypulse.functions.expressions import aliased_columns, total
from gallerypulse.operators.frames import create_literal_df
from gallerypulse.runtime import checkpoint, materialize_to_parquet
from gallerypulse.settings import DIRECT_SOLVE_UNKNOWNS

_COEFFICIENT_KEY = ["factor", "level"]
_OTHER_COEFFICIENT_KEY = ["other_factor", "other_level"]
_ON_DIAGONAL = "factor = other_factor"
_RELATIVE_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1_000


def fit_effects(
    cells: DataFrame, factors: Sequence[str], penalty: float | Mapping[str, float]
) -> DataFrame:
    """Fit an `effect` for each `factor` and `level`, minimizing squared error plus an L2 penalty.

    Each row of `cells` has an integer level per factor, the observation count `n` and the sum of
    the observations, `target`. The penalty may differ by factor. Small models are solved directly
    on the driver, larger ones iteratively on the cluster.
    """
    penalties = (
        penalty if isinstance(penalty, Mapping) else dict.fromkeys(factors, penalty)
    )
    equations = checkpoint(_build_normal_equations(cells, penalties))
    if equations.filter(_ON_DIAGONAL).count() <= DIRECT_SOLVE_UNKNOWNS.of(
        cells.sparkSession
    ):
        return _solve_directly(equations)
    return _solve_conjugate_gradient(equations)


def _build_normal_equations(
    cells: DataFrame, penalties: Mapping[str, float]
) -> DataFrame:
    """Return the non-zero entries of X'X + penalty * I. The diagonal entries also hold X'y."""
    levels = ", ".join(
        f"struct('{name}' AS factor, bigint({name}) AS level)" for name in penalties
    )
    penalty_cases = " ".join(
        f"WHEN '{name}' THEN {penalty}D" for name, penalty in penalties.items()
    )
    entry = f"sum(n) + IF({_ON_DIAGONAL}, CASE factor {penalty_cases} END, 0D)"
    return (
        cells.selectExpr("*", f"inline(array({levels}))")
        .selectExpr("*", f"inline(array({levels})) AS (other_factor, other_level)")
        .groupBy(*_COEFFICIENT_KEY, *_OTHER_COEFFICIENT_KEY)
        .agg(*aliased_columns(entry=entry, target="sum(target)"))
    )


def _solve_directly(equations: DataFrame) -> DataFrame:
    entries = equations.toArrow().to_pylist()
    indices: dict[tuple[str, int], int] = {}
    for entry in entries:
        indices.setdefault((entry["factor"], entry["level"]), len(indices))
    matrix = np.zeros((len(indices), len(indices)))
    targets = np.zeros(len(indices))
    for entry in entries:
        row = indices[entry["factor"], entry["level"]]
        column = indices[entry["other_factor"], entry["other_level"]]
        matrix[row, column] = entry["entry"]
        if row == column:
            targets[row] = entry["target"]
    effects = [
        {"factor": factor, "level": level, "effect": effect}
        for (factor, level), effect in zip(indices, np.linalg.solve(matrix, targets))
    ]
    ddl = "factor STRING, level BIGINT, effect DOUBLE"
    return create_literal_df(equations.sparkSession, effects, ddl)


def _solve_conjugate_gradient(equations: DataFrame) -> DataFrame:
    """Solve with the Jacobi-preconditioned conjugate gradient method.

    Vectors stay distributed as DataFrames; only scalar sums are collected to the driver.
    """
    state = equations.filter(_ON_DIAGONAL).selectExpr(
        *_COEFFICIENT_KEY,
        "entry AS diagonal",
        "0D AS effect",
        "target AS residual",
        "target / entry AS direction",
    )
    initial_error = None
    for _ in range(_MAX_ITERATIONS):
        directions = state.select(*_COEFFICIENT_KEY, "direction").toDF(
            *_OTHER_COEFFICIENT_KEY, "direction"
        )
        grouped_terms = equations.join(directions, _OTHER_COEFFICIENT_KEY).groupBy(
            *_COEFFICIENT_KEY
        )
        matvec_product = grouped_terms.agg(
            *aliased_columns(image="sum(entry * direction)")
        )
        state = materialize_to_parquet(state.join(matvec_product, _COEFFICIENT_KEY))
        error, curvature = state.selectExpr(
            total("residual * residual / diagonal"), total("direction * image")
        ).first()
        initial_error = error if initial_error is None else initial_error
        if error <= _RELATIVE_TOLERANCE**2 * initial_error:
            return state.selectExpr(*_COEFFICIENT_KEY, "effect")
        step_size = f"{error / curvature}D"
        residual = f"(residual - {step_size} * image)"
        next_error = state.selectExpr(
            total(f"{residual} * {residual} / diagonal")
        ).first()[0]
        state = state.selectExpr(
            *_COEFFICIENT_KEY,
            "diagonal",
            f"effect + {step_size} * direction AS effect",
            f"{residual} AS residual",
            f"{residual} / diagonal + {next_error / error}D * direction AS direction",
        )
    raise RuntimeError(f"the effects did not converge in {_MAX_ITERATIONS} iterations")
