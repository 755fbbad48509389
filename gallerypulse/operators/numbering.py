"""Assign sequential ids in parallel: count each shard, then number its rows from an offset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gallerypulse.operators.frames import schema_ddl, create_literal_df
from gallerypulse.operators.slicing import RangeSlicer


@dataclass(frozen=True)
class Shards:
    """Rows partitioned by integer columns into a bounded number of shards."""

    rows: DataFrame
    columns: Sequence[str]
    sizes: dict[tuple[int, ...], int]

    @classmethod
    def measure(cls, df: DataFrame, columns: Sequence[str]) -> Shards:
        counts = sorted(df.groupBy(*columns).count().collect())
        return cls(df, columns, {row[:-1]: row[-1] for row in counts})

    @property
    def row_count(self) -> int:
        return sum(self.sizes.values())

    def numbered(
        self, unique_key: Sequence[str], id_column: str, first: int
    ) -> DataFrame:
        """Assign ids from a separate range for each shard. A shard is processed by a single task.

        Ids depend only on the data, so a retried task assigns the same ones.
        """
        offsets = accumulate(self.sizes.values(), initial=first)
        offsets_df = create_literal_df(
            self.rows.sparkSession,
            [
                dict(zip(self.columns, shard), start=offset)
                for shard, offset in zip(self.sizes, offsets)
            ],
            f"{schema_ddl(self.rows.select(*self.columns))}, start BIGINT",
        )
        window_spec = f"PARTITION BY start ORDER BY {', '.join(unique_key)}"
        return self.rows.join(broadcast(offsets_df), list(self.columns)).selectExpr(
            f"start + row_number() OVER ({window_spec}) - 1 AS {id_column}",
            f"* EXCEPT (start, {', '.join(self.columns)})",
        )


def with_sequential_ids(
    df: DataFrame, order_by: Sequence[str], id_column: str, first: int = 1
) -> DataFrame:
    """Add gapless ids starting at `first`, ordered by `order_by`, which must be a unique key."""
    shards = Shards.measure(RangeSlicer.of(df, [], order_by).assign(df), ["slice"])
    return shards.numbered(order_by, id_column, first).selectExpr(
        *df.columns, id_column
    )
