"""Validate and deduplicate submitted exhibitions before they are stored."""

from pyspark.sql import DataFrame

from gallerypulse.functions.expressions import first_matching_label, aliased_columns
from gallerypulse.operators.constraints import row_violation_conditions
from gallerypulse.operators.frames import join_on_key
from gallerypulse.schema import EXHIBITIONS, Field
from gallerypulse.settings import Rules

_UNIQUE_COLUMNS = ("exhibition_id", "public_id")


def with_dimension_keys(
    entries: DataFrame, floors: DataFrame, departments: DataFrame
) -> DataFrame:
    """Look up `floor_id` and `department_id` by exact name; null if there is no match."""
    for dimension, dimension_df in (("floor", floors), ("department", departments)):
        name_column = f"{dimension}_name"
        id_column = f"{dimension}_id"
        id_lookup = dimension_df.groupBy(name_column).agg(
            *aliased_columns(**{id_column: f"min({id_column})"})
        )
        entries = entries.join(id_lookup, name_column, "left")
    return entries


def _truncate_to_max_length(field: Field) -> str:
    """Return SQL that truncates a field to its maximum length. Valid entries lose only spaces."""
    name = field.name
    return f"left({name}, {field.max_length}) AS {name}" if field.max_length else name


def validate_entries(
    keyed_entries: DataFrame, stored: DataFrame, rules: Rules
) -> DataFrame:
    """Project the output of `with_dimension_keys` to the `exhibitions` columns and add `status`.

    The status is `invalid` (with the reason in `fault`), `already_stored`, `repeated` if an earlier
    candidate has the same id or public id, or otherwise `inserted`.
    """
    violation = first_matching_label(
        row_violation_conditions(EXHIBITIONS.fields, rules)
    )
    entries = keyed_entries.selectExpr(
        "entry_no",
        *map(_truncate_to_max_length, EXHIBITIONS.fields),
        f"{violation} AS fault",
    )
    for column in _UNIQUE_COLUMNS:
        existing_keys = stored.selectExpr(column, f"true AS {column}_taken").distinct()
        entries = join_on_key(entries, existing_keys, [column], "left")
    key_exists = " OR ".join(f"{column}_taken" for column in _UNIQUE_COLUMNS)
    rejection_conditions = {
        "invalid": "fault IS NOT NULL",
        "already_stored": key_exists,
    }

    candidates = entries.filter(f"{first_matching_label(rejection_conditions)} IS NULL")
    status = first_matching_label(
        {**rejection_conditions, "inserted": "is_first"}, otherwise="repeated"
    )
    return entries.join(
        _deduplicate_by_unique_columns(candidates), "entry_no", "left"
    ).selectExpr("entry_no", *EXHIBITIONS.columns, f"{status} AS status", "fault")


def _deduplicate_by_unique_columns(candidates: DataFrame) -> DataFrame:
    """Set `is_first` for the entries that are the first occurrence in every unique column.

    Only partial minimums are shuffled, so heavily duplicated values do not cause skew.
    """
    unique_keys = ", ".join(
        f"concat('{column}=', {column})" for column in _UNIQUE_COLUMNS
    )
    return (
        candidates.selectExpr("entry_no", f"explode(array({unique_keys})) AS claim")
        .groupBy("claim")
        .agg(*aliased_columns(entry_no="min(entry_no)"))
        .groupBy("entry_no")
        .agg(*aliased_columns(is_first=f"count(*) = {len(_UNIQUE_COLUMNS)}"))
    )
