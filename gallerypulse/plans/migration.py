"""Migrate to a new warehouse: reassign ids, backfill valid history, then load pending data."""

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators import lookups
from gallerypulse.operators.constraints import (
    with_violation,
    deduplicate_by_unique_keys,
)
from gallerypulse.plans.ingest import load_backlog
from gallerypulse.plans.loads import load_sound_batches
from gallerypulse.plans.upkeep import renumbered
from gallerypulse.runtime import cached, map_concurrently, create_scratch_folder
from gallerypulse.schema import EXHIBITIONS, FACTS, LOOKUP_TABLES, Fact, Table
from gallerypulse.settings import EXTRACT_RULES, Rules
from gallerypulse.sources.parquet import publish
from gallerypulse.sources.tables import Source, TableSource, open_tables
from gallerypulse.sources.translation import InIdsOf
from gallerypulse.sources.warehouse import Warehouse


def migrate_warehouse(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRACT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Load a new warehouse from history, staging and the feed, in order; count the rows each adds.

    The warehouse is created in `work_dir`, with lookup ids renumbered from 1. Rejected records are
    written to the `refused_ratings`, `refused_requests` and `refused_batches` tables there.
    """
    tables = open_tables(spark, source)
    rules = rules.with_fixed_clock()
    warehouse = Warehouse(
        spark, work_dir or create_scratch_folder(spark, "warehouse"), rules
    )
    warehouse.recreate(_renumber_dimensions(tables))
    map_concurrently(
        spark, lambda fact: _migrate_fact_history(tables, warehouse, fact), FACTS
    )
    added_after_history = warehouse.added_from_now_on()
    load_sound_batches(tables, warehouse, rules, warehouse.root)
    added_after_staging = warehouse.added_from_now_on()
    load_backlog(tables, warehouse)
    counts_by_source = aliased_columns(
        from_history=f"count_if(NOT {added_after_history})",
        from_staging=f"count_if({added_after_history} AND NOT {added_after_staging})",
        from_feed=f"count_if({added_after_staging})",
    )
    presses_df = warehouse.stored_presses().join(
        lookups.kinds(warehouse), ["fact", "kind_id"]
    )
    return presses_df.groupBy("fact", "exhibition_id", "kind_id", "kind_value").agg(
        *counts_by_source
    )


def _renumber_dimensions(tables: TableSource) -> dict[Table, DataFrame]:
    """Renumber the lookup tables and remap exhibition foreign keys. Unmatched keys become null."""
    renumbered_lookups = {table: renumbered(tables, table) for table in LOOKUP_TABLES}
    exhibitions_df = tables.read(EXHIBITIONS)
    for field in EXHIBITIONS.fields:
        if field.parent:
            id_mapping_df = renumbered_lookups[field.parent].select(
                "old_id", field.name
            )
            renamed_df = exhibitions_df.withColumnRenamed(field.name, "old_id")
            remapped_df = renamed_df.join(id_mapping_df, "old_id", "left")
            exhibitions_df = remapped_df.select(*EXHIBITIONS.columns)
    dimensions = {table: df.drop("old_id") for table, df in renumbered_lookups.items()}
    return dimensions | {EXHIBITIONS: exhibitions_df}


def _migrate_fact_history(
    tables: TableSource, warehouse: Warehouse, fact: Fact
) -> None:
    """Validate, deduplicate and load a fact's history, keeping the lowest id for each press.

    Rows with a null timestamp are never treated as duplicates.
    """
    table = fact.stored
    history_df = InIdsOf(tables, warehouse).read(table)
    validated_df = with_violation(
        history_df, table, warehouse, warehouse.rules, needs_time=False
    )
    rejected_df = validated_df.filter("fault IS NOT NULL").select(
        table.id_column, "fault"
    )
    publish(rejected_df, f"{warehouse.root}/refused_{fact.name}s")
    with cached(
        deduplicate_by_unique_keys(validated_df.filter("fault IS NULL"), table)
    ) as valid_df:
        warehouse.take_history(fact, valid_df)
