"""Small helpers for composing Spark SQL expressions.

Row-level logic is written as SQL strings because each Column operator is a call into the JVM,
and a streaming job rebuilds its plans for every micro-batch.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for `select`, `groupBy` and `agg`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def struct(**fields: str) -> str:
    """Build a struct expression with one field per keyword argument."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def double_array(values: Iterable[float]) -> str:
    """Format the values as an ARRAY<DOUBLE> literal."""
    return f"array({', '.join(f'{value}D' for value in values)})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE returning the first true condition's label. Null conditions count as false."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    else_clause = f"ELSE '{otherwise}' " if otherwise else ""
    return f"CASE {branches} {else_clause}END"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`.

    Spark interprets this instead of generating code. That suits rarely taken branches, whose
    generated code would otherwise make the hot path too large for the JIT compiler.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def floor_div(dividend: str, divisor: int) -> str:
    """Build an exact integer division that rounds toward negative infinity."""
    return f"(({dividend}) DIV {divisor} - IF(({dividend}) % {divisor} < 0, 1, 0))"


def total(value: str, where: str = "true") -> str:
    """Sum `value` over rows matching `where`, returning 0 instead of null if there are none."""
    return f"coalesce(sum(IF({where}, {value}, 0)), 0)"
