"""Validate rows against their table's declared constraints, which Parquet does not enforce.

Each check scans its table once and returns the violations. As in SQL, nulls pass every check
except NOT NULL.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import (
    first_matching_label,
    aliased_columns,
    struct,
    total,
)
from gallerypulse.operators.frames import union_all
from gallerypulse.schema import Field, Table
from gallerypulse.settings import Rules
from gallerypulse.sources.tables import TableSource


def _is_blank(text_col: str) -> str:
    return f"trim({text_col}) = ''"


def _significant_length(text_col: str) -> str:
    """Return SQL for the length excluding trailing spaces, which are truncated, not rejected."""
    return f"char_length(rtrim({text_col}))"


def _as_timestamp(field: Field) -> str:
    return utc.midnight(field.name) if field.type == "DATE" else field.name


def _is_future(field: Field, rules: Rules) -> str:
    """Return a predicate for future values. Timestamps allow for kiosk clock skew; dates do not."""
    upper_bound = utc.date(rules.now_sql) if field.type == "DATE" else rules.latest_sql
    return f"{field.name} > {upper_bound}"


def _unpivot_fields(
    df: DataFrame,
    table: Table,
    fields: Iterable[Field],
    build_exprs: Callable[[Field], Mapping[str, str]],
) -> DataFrame:
    """Unpivot `fields` into `table_name`, `source_id`, `column_name` and `build_exprs` columns."""
    field_structs = [
        struct(column_name=f"'{field.name}'", **build_exprs(field)) for field in fields
    ]
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.id_column} AS source_id",
        f"inline(array({', '.join(field_structs)}))",
    )


def _find_violations(
    df: DataFrame,
    table: Table,
    conditions: Mapping[Field, str],
    build_details: Callable[[Field], Mapping[str, str]] = lambda field: {},
) -> DataFrame:
    """Return a row per value matching its violation condition. Valid rows are dropped at the scan."""
    invalid_df = df.filter(" OR ".join(conditions.values()))
    unpivoted_df = _unpivot_fields(
        invalid_df,
        table,
        conditions,
        lambda f: {"violates": conditions[f], **build_details(f)},
    )
    return unpivoted_df.filter("violates").drop("violates")


def count_missing_values(df: DataFrame, table: Table) -> DataFrame:
    """Count nulls in required columns, as `n_rows` per source id and column."""
    conditions = {
        field: f"{field.name} IS NULL" for field in table.fields if field.required
    }
    violations_df = _find_violations(df, table, conditions)
    return violations_df.groupBy(*violations_df.columns).agg(
        *aliased_columns(n_rows="count(*)")
    )


def find_blank_text(df: DataFrame, table: Table) -> DataFrame:
    """Find empty or space-only values in non-blank columns, with their `char_count`."""
    conditions = {
        field: _is_blank(field.name) for field in table.fields if field.non_blank
    }
    return _find_violations(
        df, table, conditions, lambda f: {"char_count": f"char_length({f.name})"}
    )


def find_overlong_text(df: DataFrame, table: Table) -> DataFrame:
    """Find values that exceed their column's length limit, with `char_count` and `max_length`."""

    def build_details(field: Field) -> dict[str, str]:
        return {
            "char_count": _significant_length(field.name),
            "max_length": str(field.max_length),
        }

    conditions = {
        field: f"{_significant_length(field.name)} > {field.max_length}"
        for field in table.fields
        if field.max_length
    }
    return _find_violations(df, table, conditions, build_details)


def find_future_values(df: DataFrame, table: Table, rules: Rules) -> DataFrame:
    """Find dates and timestamps in the future, with `value_at` and `seconds_ahead`."""

    def build_details(field: Field) -> dict[str, str]:
        timestamp = _as_timestamp(field)
        return {
            "value_at": timestamp,
            "seconds_ahead": utc.seconds_between(rules.now_sql, timestamp),
        }

    conditions = {
        field: _is_future(field, rules) for field in table.fields if field.not_future
    }
    return _find_violations(df, table, conditions, build_details)


def find_orphan_keys(tables: TableSource, child_tables: Sequence[Table]) -> DataFrame:
    """Find foreign keys with no parent row, as `missing_id` and `n_rows` per table and column.

    Keys are aggregated before the anti-join so that each distinct value is joined only once.
    """

    def build_reference_exprs(field: Field) -> dict[str, str]:
        return {"parent": f"'{field.parent.name}'", "missing_id": field.name}

    foreign_keys = {
        child: [field for field in child.fields if field.parent]
        for child in child_tables
    }
    child_keys_df = union_all(
        _unpivot_fields(tables.read(child), child, fields, build_reference_exprs)
        for child, fields in foreign_keys.items()
    )
    parent_tables = dict.fromkeys(
        field.parent for fields in foreign_keys.values() for field in fields
    )
    parent_keys_df = union_all(
        tables.read(parent).selectExpr(
            f"'{parent.name}' AS parent", f"{parent.id_column} AS missing_id"
        )
        for parent in parent_tables
    )
    return (
        child_keys_df.filter("missing_id IS NOT NULL")
        .groupBy("table_name", "column_name", "parent", "missing_id")
        .agg(*aliased_columns(n_rows="count(*)"))
        .join(parent_keys_df, ["parent", "missing_id"], "left_anti")
        .select("table_name", "column_name", "missing_id", "n_rows")
    )


def find_duplicate_keys(
    stored_df: DataFrame, staged_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Find duplicate keys across stored and staged rows, counted as `n_stored` and `n_waiting`."""
    combined_df = stored_df.selectExpr(*key_cols, "true AS is_stored").unionByName(
        staged_df.selectExpr(*key_cols, "false AS is_stored")
    )
    return (
        combined_df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            *aliased_columns(
                n_stored="count_if(is_stored)", n_waiting="count_if(NOT is_stored)"
            )
        )
        .filter("n_stored + n_waiting > 1")
    )


def row_violation_conditions(fields: Iterable[Field], rules: Rules) -> dict[str, str]:
    """Return the SQL violation condition for each row-level constraint, keyed by a readable label."""
    conditions = {}
    for field in fields:
        if field.required:
            conditions[f"{field.name} is missing"] = f"{field.name} IS NULL"
        if field.non_blank:
            conditions[f"{field.name} is blank"] = _is_blank(field.name)
        if field.max_length:
            too_long = f"{_significant_length(field.name)} > {field.max_length}"
            conditions[f"{field.name} is too long"] = too_long
        if field.not_future:
            conditions[f"{field.name} is in the future"] = _is_future(field, rules)
    return conditions


def count_violations(df: DataFrame, table: Table, rules: Rules) -> DataFrame:
    """Count violations of single-table constraints as `n_rows` per `fault`, including zero counts.

    All rows that share a primary or unique key count as violations.
    """
    count_structs = ", ".join(
        struct(fault=f"'{label}'", n_rows=f"count_if({condition})")
        for label, condition in row_violation_conditions(table.fields, rules).items()
    )
    count_dfs = [
        df.selectExpr(f"array({count_structs}) AS counts").selectExpr("inline(counts)")
    ]
    for key_cols in ((table.id_column,), *table.unique):
        key_counts_df = (
            df.dropna(subset=list(key_cols))
            .groupBy(*key_cols)
            .agg(*aliased_columns(n="count(*)"))
        )
        duplicate_aggs = aliased_columns(
            fault=f"'{', '.join(key_cols)} repeats'", n_rows=total("n", where="n > 1")
        )
        count_dfs.append(key_counts_df.agg(*duplicate_aggs))
    return union_all(count_dfs).selectExpr(f"'{table.name}' AS table_name", "*")


def with_violation(
    df: DataFrame,
    table: Table,
    parent_tables: TableSource,
    rules: Rules,
    needs_time: bool = True,
) -> DataFrame:
    """Add a `fault` column with each row's first constraint violation, or null if it is valid.

    Historical rows may lack a timestamp, but new rows need one to be deduplicated later.
    A foreign key is checked only if `parent_tables` contains the referenced table.
    """
    fields = [field for field in table.fields if field.name in df.columns]
    joined_df = df
    conditions = {"time_at is missing": "time_at IS NULL"} if needs_time else {}
    conditions |= row_violation_conditions(fields, rules)
    for field in fields:
        if field.parent and parent_tables.has(field.parent):
            parent_key = f"known_{field.name}"
            parent_df = parent_tables.read(field.parent).selectExpr(
                f"{field.parent.id_column} AS {parent_key}"
            )
            joined_df = joined_df.join(
                parent_df, expr(f"{field.name} = {parent_key}"), "left"
            )
            conditions[f"{field.name} is unknown"] = (
                f"{field.name} IS NOT NULL AND {parent_key} IS NULL"
            )
    return joined_df.selectExpr(
        *df.columns, f"{first_matching_label(conditions)} AS fault"
    )


def deduplicate_by_unique_keys(df: DataFrame, table: Table) -> DataFrame:
    """Keep the row with the lowest id per unique key. Keys containing null are treated as distinct."""
    id_column = table.id_column
    for key_cols in table.unique:
        has_null = " OR ".join(f"{name} IS NULL" for name in key_cols)
        null_discriminator = aliased_columns(apart=f"IF({has_null}, {id_column}, NULL)")
        non_key_cols = (name for name in table.columns[1:] if name not in key_cols)
        min_by_aggs = {name: f"min_by({name}, {id_column})" for name in non_key_cols}
        df = df.groupBy(*key_cols, *null_discriminator).agg(
            *aliased_columns(**{id_column: f"min({id_column})"}, **min_by_aggs)
        )
    return df.select(*table.columns)
