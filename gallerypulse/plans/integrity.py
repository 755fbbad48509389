"""Find constraint violations in staged and stored rows."""

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators import constraints
from gallerypulse.operators.frames import create_literal_df, union_all
from gallerypulse.schema import (
    EXHIBITION_INTAKE,
    EXHIBITIONS,
    FACT_TABLES,
    PRESS_KEY,
    RATING,
    REQUEST,
    STORED_TABLES,
)
from gallerypulse.settings import EXTRACT_RULES, Rules
from gallerypulse.sources.tables import Source, open_tables

_STAGING_TABLES = (RATING.staging, REQUEST.staging)
_PENDING_TABLES = (EXHIBITION_INTAKE, *_STAGING_TABLES)


def violations_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing required values in submitted exhibitions and staged facts."""
    tables = open_tables(spark, source)
    return union_all(
        constraints.count_missing_values(tables.read(table), table)
        for table in _PENDING_TABLES
    )


def violations_blank(spark: SparkSession, source: Source) -> DataFrame:
    """Find text in submitted exhibitions that is empty or contains only spaces."""
    intake = open_tables(spark, source).read(EXHIBITION_INTAKE)
    violations = constraints.find_blank_text(intake, EXHIBITION_INTAKE)
    return violations.selectExpr("source_id AS entry_no", "column_name", "char_count")


def violations_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find text in submitted exhibitions that exceeds its declared maximum length."""
    intake = open_tables(spark, source).read(EXHIBITION_INTAKE)
    violations = constraints.find_overlong_text(intake, EXHIBITION_INTAKE)
    return violations.selectExpr(
        "source_id AS entry_no", "column_name", "char_count", "max_length"
    )


def violations_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find keys that would be duplicated if the pending rows were stored unchanged."""
    tables = open_tables(spark, source)
    violations = constraints.find_duplicate_keys(
        tables.stored_presses(), tables.staged_presses(), PRESS_KEY
    )
    violations = violations.withColumnRenamed("fact", "key_name")
    stored = tables.read(EXHIBITIONS)
    pending = tables.read(EXHIBITION_INTAKE)
    for column in ("exhibition_id", "public_id"):
        duplicates = constraints.find_duplicate_keys(stored, pending, [column])
        labelled = duplicates.selectExpr(f"'{column}' AS key_name", "*")
        violations = violations.unionByName(labelled, allowMissingColumns=True)
    return violations.selectExpr(
        "key_name",
        "exhibition_id",
        "public_id",
        "time_at",
        "kind_id",
        "n_stored",
        "n_waiting",
    )


def violations_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys in staged facts, stored facts and exhibitions."""
    child_tables = (*_STAGING_TABLES, *FACT_TABLES, EXHIBITIONS)
    return constraints.find_orphan_keys(open_tables(spark, source), child_tables)


def violations_future(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Find future start dates in submitted exhibitions and future timestamps in staged facts."""
    tables = open_tables(spark, source)
    violations = union_all(
        constraints.find_future_values(tables.read(table), table, rules)
        for table in _PENDING_TABLES
    )
    return violations.drop("column_name")


def stored_constraint_report(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Return one row per declared constraint of the seven stored tables, with its violation count.

    Parquet does not enforce constraints, so use this to verify tables that were imported or edited.
    """
    tables = open_tables(spark, source)
    foreign_keys = [
        {"table_name": table.name, "column_name": field.name, "n_rows": 0}
        for table in STORED_TABLES
        for field in table.fields
        if field.parent
    ]
    orphan_counts = (
        constraints.find_orphan_keys(tables, (EXHIBITIONS, *FACT_TABLES))
        .drop("missing_id")
        .union(
            create_literal_df(
                spark, foreign_keys, "table_name STRING, column_name STRING, n_rows INT"
            )
        )
        .groupBy(
            "table_name", *aliased_columns(fault="concat(column_name, ' is unknown')")
        )
        .agg(*aliased_columns(n_rows="sum(n_rows)"))
    )
    violation_counts = (
        constraints.count_violations(tables.read(table), table, rules)
        for table in STORED_TABLES
    )
    return union_all([*violation_counts, orphan_counts])
