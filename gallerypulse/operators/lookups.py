"""Dimension lookups for joining with facts and presses.

Dimensions are not broadcast unconditionally. Spark broadcasts one if its measured size is under
`spark.sql.autoBroadcastJoinThreshold`, and otherwise uses a shuffle join that splits hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators.frames import union_all
from gallerypulse.runtime import checkpoint, map_concurrently
from gallerypulse.schema import DEPARTMENTS, EXHIBITIONS, FACTS, FLOORS, RATING, REQUEST
from gallerypulse.settings import ASSISTANCE, BROADCAST_KEYS, EMERGENCY
from gallerypulse.sources.tables import TableSource


def kinds(tables: TableSource) -> DataFrame:
    """Return the buttons of both fact tables: `fact`, `kind_id`, `kind_value` and `kind_label`."""
    return union_all(
        tables.read(fact.kinds).selectExpr(
            f"'{fact.name}' AS fact",
            f"{fact.kind_column} AS kind_id",
            f"{fact.value_column} AS kind_value",
            "description AS kind_label",
        )
        for fact in FACTS
    )


def places(tables: TableSource) -> DataFrame:
    """Return each exhibition with its floor and department names, null where unmatched."""
    return (
        tables.read(EXHIBITIONS)
        .join(tables.read(FLOORS), "floor_id", "left")
        .join(tables.read(DEPARTMENTS), "department_id", "left")
        .select(
            "exhibition_id",
            "public_id",
            "exhibition_name",
            "floor_name",
            "department_name",
        )
    )


def get_scored_ratings(tables: TableSource) -> DataFrame:
    """Return the stored ratings that have a timestamp and a known button, with their `score`."""
    scores = tables.read(RATING.kinds).selectExpr("rating_id", "rating_value AS score")
    return (
        tables.read(RATING.stored)
        .filter("time_at IS NOT NULL")
        .join(scores, "rating_id")
    )


def get_help_requests(tables: TableSource) -> DataFrame:
    """Return the stored assistance and emergency requests, with an `is_emergency` flag."""
    request_kinds = (
        tables.read(REQUEST.kinds)
        .filter(f"request_value IN ({ASSISTANCE}, {EMERGENCY})")
        .selectExpr("request_id", f"request_value = {EMERGENCY} AS is_emergency")
    )
    return tables.read(REQUEST.stored).join(request_kinds, "request_id")


def snapshot(dimension: DataFrame) -> DataFrame:
    """Checkpoint a dimension so that later changes to its table do not affect the result.

    Database sources report no size statistics, so the row count decides whether to broadcast it.
    """
    snapshot_df = checkpoint(dimension)
    can_broadcast = snapshot_df.count() <= BROADCAST_KEYS.of(snapshot_df.sparkSession)
    return broadcast(snapshot_df) if can_broadcast else snapshot_df


@dataclass(frozen=True)
class DimensionLookups:
    """Lookup tables that resolve a press's site and button to ids."""

    exhibitions: DataFrame
    buttons: DataFrame

    @classmethod
    def of(cls, tables: TableSource) -> DimensionLookups:
        """Build the lookups, using the lowest id when buttons share a value."""
        buttons = (
            kinds(tables)
            .groupBy("fact", "kind_value")
            .agg(*aliased_columns(kind_id="min(kind_id)"))
        )
        return cls(
            tables.read(EXHIBITIONS).select("exhibition_id", "exhibition_name"), buttons
        )

    def snapshot(self) -> DimensionLookups:
        """Snapshot the lookups so that all batches of a run see the same data."""
        dimensions = (self.exhibitions, self.buttons)
        return DimensionLookups(
            *map_concurrently(self.buttons.sparkSession, snapshot, dimensions)
        )
