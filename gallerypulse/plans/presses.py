"""Transform the archive of decoded presses and report the rows dropped from each batch."""

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import iso_time
from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators import transform, validation
from gallerypulse.operators.decoding import with_press_time
from gallerypulse.operators.frames import union_all
from gallerypulse.operators.lookups import DimensionLookups
from gallerypulse.operators.transform import TransformResult
from gallerypulse.runtime import checkpoint, create_scratch_folder
from gallerypulse.schema import BUTTON_PRESSES, FACTS, PRESS_KEY
from gallerypulse.settings import EXTRACT_RULES, Rules
from gallerypulse.sources.parquet import publish
from gallerypulse.sources.tables import (
    Source,
    as_presses,
    open_tables,
    read_for_decoding,
)


def transform_archive(spark: SparkSession, source: Source) -> TransformResult:
    """Transform every batch in the press archive."""
    tables = open_tables(spark, source)
    presses_df = read_for_decoding(spark, tables, BUTTON_PRESSES)
    return transform.transform(presses_df, DimensionLookups.of(tables))


def parse_event_time(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Parse each press's ISO 8601 timestamp and add future-time and opening-hours flags."""
    parsed_df = with_press_time(read_for_decoding(spark, source, BUTTON_PRESSES))
    validation_columns = aliased_columns(
        wall_time=f"IF(time_at IS NULL, NULL, {iso_time.format_time_of_day('reading.clock')})",
        is_future=validation.is_future(rules),
        in_hours=f"IF(time_at IS NULL, NULL, {validation.in_opening_hours(rules)})",
    )
    return parsed_df.select("batch_id", "at_text", "time_at", *validation_columns)


def route_presses(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each press as a rating or request, or report the stage that drops it."""
    tables = open_tables(spark, source)
    classified_df = transform.route_presses(
        tables.read(BUTTON_PRESSES), DimensionLookups.of(tables)
    )
    return classified_df.drop("exhibition_id")


def transform_presses(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Transform each batch into deduplicated rating and request rows.

    Each batch's row loss and its severity are written to `transform_losses` in `work_dir`.
    """
    work_dir = work_dir or create_scratch_folder(spark, "transform")
    result = TransformResult(checkpoint(transform_archive(spark, source).tally))
    publish(result.losses(), f"{work_dir}/transform_losses")
    fact_dfs = (as_presses(result.fact_rows(fact), fact, "batch_id") for fact in FACTS)
    return union_all(fact_dfs).selectExpr("batch_id", *PRESS_KEY)


def stage_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each batch's rows before and after every filter and lookup."""
    counts = aliased_columns(**transform.build_stage_count_exprs(weight="1"))
    return route_presses(spark, source).groupBy("batch_id").agg(*counts)


def duplicates_removed(spark: SparkSession, source: Source) -> DataFrame:
    """Count the duplicate ratings and requests that the transform removes within each batch."""
    press_counts_df = transform_archive(spark, source).tally
    matched_df = transform.select_matched_presses(press_counts_df, "batch_id", "copies")
    counts = aliased_columns(
        rows_matched="sum(copies)", rows_kept="count(*)", duplicates="sum(copies - 1)"
    )
    return matched_df.groupBy("batch_id", "fact").agg(*counts)


def loss_severity(spark: SparkSession, source: Source) -> DataFrame:
    """Report each batch's row loss during the transform, with its severity."""
    return transform_archive(spark, source).losses()
