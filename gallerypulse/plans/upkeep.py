"""Warehouse maintenance: setup, exhibition registration, reset, compaction, profiling, export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import aliased_columns, struct, total
from gallerypulse.operators import lookups
from gallerypulse.operators.frames import (
    join_on_key,
    create_literal_df,
    create_empty_df,
    union_all,
)
from gallerypulse.operators.intake import validate_entries, with_dimension_keys
from gallerypulse.operators.numbering import with_sequential_ids
from gallerypulse.plans.ingest import warehouse_with_history
from gallerypulse.plans.loads import load_sound_batches
from gallerypulse.runtime import checkpoint, map_concurrently, create_scratch_folder
from gallerypulse.schema import (
    DEPARTMENTS,
    EXHIBITION_INTAKE,
    EXHIBITIONS,
    FACTS,
    FLOORS,
    LOOKUP_TABLES,
    STORED_TABLES,
    Field,
    Table,
)
from gallerypulse.settings import EXTRACT_RULES, Rules
from gallerypulse.sources.parquet import FILE_BYTES, export, publish
from gallerypulse.sources.tables import Source, TableSource, open_tables
from gallerypulse.sources.warehouse import FactStore, Warehouse


def resolve_dimension_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the floor and department names of submitted exhibitions to ids."""
    resolved_df = _read_intake_with_keys(open_tables(spark, source))
    return resolved_df.selectExpr(
        "entry_no", "exhibition_id", "floor_id", "department_id"
    )


def _read_intake_with_keys(tables: TableSource) -> DataFrame:
    return with_dimension_keys(
        *map(tables.read, (EXHIBITION_INTAKE, FLOORS, DEPARTMENTS))
    )


def _select_accepted_exhibitions(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("status = 'inserted'").selectExpr(*EXHIBITIONS.columns)


def renumbered(tables: TableSource, table: Table) -> DataFrame:
    """Return a lookup table with sequential ids from 1, assigned in `old_id` order."""
    lookup_df = tables.read(table).withColumnRenamed(table.id_column, "old_id")
    return with_sequential_ids(lookup_df, ["old_id"], table.id_column).select(
        *table.columns, "old_id"
    )


def initialize_store(
    tables: TableSource, store: FactStore, rules: Rules, work_dir: str
) -> None:
    """Recreate a store's tables and populate its dimensions from the source tables.

    Lookup ids are renumbered from 1. Exhibitions are loaded from the intake table; rejected
    entries are written to the `refused_exhibitions` table in `work_dir`.
    """
    renumbered_lookups = map_concurrently(
        tables.spark, partial(renumbered, tables), LOOKUP_TABLES
    )
    dimensions = {
        table: df.drop("old_id") for table, df in zip(LOOKUP_TABLES, renumbered_lookups)
    }
    intake_df = tables.read(EXHIBITION_INTAKE)
    resolved_df = with_dimension_keys(
        intake_df, dimensions[FLOORS], dimensions[DEPARTMENTS]
    )
    validated_df = checkpoint(
        validate_entries(
            resolved_df, create_empty_df(tables.spark, EXHIBITIONS.ddl), rules
        )
    )
    publish(
        validated_df.filter("status != 'inserted'"), f"{work_dir}/refused_exhibitions"
    )
    store.recreate(
        dimensions | {EXHIBITIONS: _select_accepted_exhibitions(validated_df)}
    )


def setup_warehouse(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRACT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Recreate the seven warehouse tables in `work_dir` and return the stored exhibitions."""
    warehouse = Warehouse(spark, work_dir or create_scratch_folder(spark, "warehouse"))
    initialize_store(open_tables(spark, source), warehouse, rules, warehouse.root)
    return warehouse.read(EXHIBITIONS)


def register_exhibitions(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRACT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Append new, valid intake entries to the exhibitions table and return each entry's status."""
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, work_dir or create_scratch_folder(spark, "warehouse"))
    warehouse.adopt(tables, [EXHIBITIONS, FLOORS, DEPARTMENTS])
    floors_df = warehouse.read(FLOORS)
    departments_df = warehouse.read(DEPARTMENTS)
    resolved_df = with_dimension_keys(
        tables.read(EXHIBITION_INTAKE), floors_df, departments_df
    )
    validated_df = checkpoint(
        validate_entries(resolved_df, warehouse.read(EXHIBITIONS), rules)
    )
    warehouse.table(EXHIBITIONS).append(_select_accepted_exhibitions(validated_df))
    foreign_keys = ("floor_id", "department_id")
    inserted_key_exprs = [
        f"IF(status = 'inserted', {key}, NULL) AS {key}" for key in foreign_keys
    ]
    return validated_df.selectExpr(
        "entry_no", "exhibition_id", "status", *inserted_key_exprs
    )


def _snapshot_table_stats(tables: TableSource, phase: str) -> DataFrame:
    """Snapshot `n_rows` and `min_id` for each stored table. Empty tables are omitted."""
    ids_df = union_all(
        tables.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"{table.id_column} AS id"
        )
        for table in STORED_TABLES
    )
    measures = aliased_columns(moment=f"'{phase}'", n_rows="count(*)", min_id="min(id)")
    return checkpoint(ids_df.groupBy("table_name").agg(*measures))


def reset_facts(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRACT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Truncate the fact tables, restart their ids and load the staged batches.

    Return every table's row count before the reset, after the reset and after the reload.
    """
    tables = open_tables(spark, source)
    warehouse = warehouse_with_history(tables, rules, work_dir)
    snapshots = {"before": _snapshot_table_stats(warehouse, "before")}
    warehouse.reset_facts()
    snapshots["after_reset"] = _snapshot_table_stats(warehouse, "after_reset")
    load_sound_batches(tables, warehouse, rules, warehouse.root)
    snapshots["after_reload"] = _snapshot_table_stats(warehouse, "after_reload")

    table_names = [{"table_name": table.name} for table in STORED_TABLES]
    counts = {
        f"rows_{phase}": total("n_rows", f"moment = '{phase}'") for phase in snapshots
    }
    return (
        create_literal_df(spark, table_names, "table_name STRING")
        .unionByName(union_all(snapshots.values()), allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                **counts, min_id="min(min_id) FILTER (WHERE moment = 'after_reload')"
            )
        )
    )


def compact_warehouse(warehouse: Warehouse, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact both fact tables; report weekly row statistics and file counts before and after."""

    def snapshot_weekly_stats(**measures: str) -> DataFrame:
        facts_df = union_all(
            warehouse.read(fact.stored).selectExpr(
                f"'{fact.name}' AS fact",
                f"{utc.week_start('time_at')} AS week_start",
                f"{fact.stored.id_column} AS id",
                "time_at",
                "input_file_name() AS file",
            )
            for fact in FACTS
        )
        return checkpoint(
            facts_df.groupBy("fact", "week_start").agg(*aliased_columns(**measures))
        )

    before_df = snapshot_weekly_stats(files_before="count(DISTINCT file)")
    warehouse.compact_facts(file_bytes)
    row_stats = {
        "n_rows": "count(*)",
        "min_id": "min(id)",
        "max_id": "max(id)",
        "latest_at": "max(time_at)",
    }
    after_df = snapshot_weekly_stats(**row_stats, files_after="count(DISTINCT file)")
    return join_on_key(after_df, before_df, ["fact", "week_start"], "inner").select(
        "fact", "week_start", *row_stats, "files_before", "files_after"
    )


def _build_normalized_value_expr(field: Field) -> str:
    """Build a struct holding the value as a number or text, so all types share one aggregation."""
    numeric_templates = {
        "TIMESTAMP": "unix_micros({})",
        "DATE": "unix_date({})",
        "STRING": "NULL",
    }
    number_expr = numeric_templates.get(field.type, "{}").format(field.name)
    text_expr = field.name if field.type == "STRING" else "string(NULL)"
    return struct(
        column_name=f"'{field.name}'", number=f"bigint({number_expr})", text=text_expr
    )


def table_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the stored tables: row, null and exact distinct counts."""
    tables = open_tables(spark, source)
    unpivoted_df = union_all(
        tables.read_named(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            f"inline(array({', '.join(map(_build_normalized_value_expr, table.fields))}))",
        )
        for table in STORED_TABLES
    )
    value_counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        *aliased_columns(n_rows="count(*)")
    )
    schema_columns = [
        {"table_name": table.name, "column_name": column}
        for table in STORED_TABLES
        for column in table.columns
    ]
    is_null = "number IS NULL AND text IS NULL"
    measures = aliased_columns(
        row_count=total("n_rows"),
        null_count=total("n_rows", is_null),
        distinct_count=f"count_if(NOT ({is_null}))",
    )
    schema_columns_df = create_literal_df(
        spark, schema_columns, "table_name STRING, column_name STRING"
    )
    combined_df = value_counts_df.unionByName(
        schema_columns_df, allowMissingColumns=True
    )
    return combined_df.groupBy("table_name", "column_name").agg(*measures)


def export_wide_facts(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Export both facts as one denormalized table for dashboards, and read it back.

    The output is plain Parquet in the `wide_facts` folder of `work_dir`, partitioned by day.
    It overwrites the previous export.
    """
    tables = open_tables(spark, source)
    work_dir = work_dir or create_scratch_folder(spark, "export")
    locations_df = lookups.places(tables)
    wide_df = (
        tables.stored_presses()
        .join(locations_df, "exhibition_id", "left")
        .join(lookups.kinds(tables), ["fact", "kind_id"], "left")
        .selectExpr(
            "fact",
            "fact_id",
            "time_at",
            f"{utc.date('time_at')} AS event_date",
            *locations_df.columns,
            "kind_value",
            "kind_label",
        )
    )
    return export(wide_df, f"{work_dir}/wide_facts", split_by="event_date")
