"""Versioned Parquet tables for job output. Each table supports a single writer at a time.

A table's current data is in the latest committed version directory under its root: `v000001`,
`v000002` and so on. An overwrite creates the next version, so readers never see a partial
overwrite and no job deletes data written by an earlier run.
"""

import secrets
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators.frames import schema_ddl, create_literal_df, create_empty_df
from gallerypulse.sources.files import Location

FILE_BYTES = 128 << 20

_COMMIT_MARKER = "_FINISHED"
_MAX_EXPLICIT_WEEKS = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _parse_version_number(path: str) -> int:
    return int(path.removesuffix(f"/{_COMMIT_MARKER}").rsplit("/v", 1)[1])


def _list_committed_versions(root: Location) -> list[Location]:
    versions = sorted(
        map(_parse_version_number, (root / f"v[0-9]*/{_COMMIT_MARKER}").matches())
    )
    return [root / f"v{version:06d}" for version in versions]


def _get_next_version_path(root: Location) -> Location:
    existing_versions = map(_parse_version_number, (root / "v[0-9]*").matches())
    return root / f"v{max(existing_versions, default=0) + 1:06d}"


class ParquetTable:
    """A table with an explicit schema that supports reads, appends and overwrites."""

    def __init__(self, spark: SparkSession, root: str, ddl: str) -> None:
        self.spark = spark
        self.ddl = ddl
        self._root = Location(spark, root)

    def folder(self) -> Location | None:
        """Return the current version's directory, or None if no version has been committed."""
        committed_versions = _list_committed_versions(self._root)
        return committed_versions[-1] if committed_versions else None

    def read(self) -> DataFrame:
        version_dir = self.folder()
        return (
            self._scan(version_dir)
            if version_dir
            else create_empty_df(self.spark, self.ddl)
        )

    def append(self, df: DataFrame, is_partitioned: bool = False) -> None:
        """Append rows, skipping the shuffle if they are already partitioned for this table."""
        append_dir = self._inbox(self.folder() or self.replace())
        self._write(df if is_partitioned else self._arranged(df), append_dir)

    def replace(self, df: DataFrame | None = None) -> Location:
        """Overwrite the table with `df` (empty if None) and return the new version's directory."""
        version_dir = _get_next_version_path(self._root)
        if df is not None:
            self._write(self._arranged(df), version_dir)
        (version_dir / _COMMIT_MARKER).touch()
        return version_dir

    def compact(self) -> None:
        """Compact the small files left by repeated appends into fewer, larger files."""
        self.replace(self.read())

    def _inbox(self, version_dir: Location) -> Location:
        return version_dir

    def _scan(self, version_dir: Location) -> DataFrame:
        return self.spark.read.schema(self.ddl).parquet(version_dir.path)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _write(self, df: DataFrame, output_dir: Location) -> None:
        # Hadoop commits all task output found under its attempt ID. A unique ID per write
        # avoids committing orphaned files left by a killed job.
        attempt_id = secrets.randbits(31)
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").parquet(output_dir.path)


def publish(df: DataFrame, root: str) -> DataFrame:
    """Overwrite the table at `root` with `df` and read it back."""
    table = ParquetTable(df.sparkSession, root, schema_ddl(df))
    table.replace(df)
    return table.read()


def export(df: DataFrame, path: str, split_by: str) -> DataFrame:
    """Export `df` to `path` as plain Parquet partitioned by `split_by`, and read it back.

    The data is staged under `<path>_versions` and then renamed into place. The previous export
    is archived there as a separate version, so a failure at any step loses no data.
    """
    spark = df.sparkSession
    target_dir = Location(spark, path)
    versions_dir = Location(spark, f"{path}_versions")
    staging_dir = _get_next_version_path(versions_dir)
    df.hint("rebalance", split_by).write.partitionBy(split_by).parquet(staging_dir.path)
    if target_dir.matches():
        target_dir.rename_to(_get_next_version_path(versions_dir))
    staging_dir.rename_to(target_dir)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def epoch_week(epoch_day: int) -> int:
    """Return the index of the Monday-to-Sunday week containing the given epoch day."""
    return (epoch_day + utc.EPOCH_DAYS_AFTER_MONDAY) // 7


class WeekPartitionedTable(ParquetTable):
    """A table partitioned by week and sorted by time, for efficient reads of individual days.

    Late-arriving presses spread each micro-batch over weeks of history. Daily partitions would
    produce dozens of tiny files per batch, while Parquet statistics skip days almost as well.

    Compaction rewrites selected weeks into the next version directory under `_merges`. Once
    committed, it supersedes those weeks' earlier directories and receives subsequent appends.
    """

    def __init__(self, spark: SparkSession, root: str, ddl: str, dated_by: str) -> None:
        """`dated_by` is the timestamp column that determines each row's UTC day."""
        super().__init__(spark, root, ddl)
        self._dated_by = dated_by
        self._day = f"int({utc.time_bucket_index(dated_by, utc.DAY)})"
        monday_aligned_ts = utc.add_interval(
            dated_by, utc.EPOCH_DAYS_AFTER_MONDAY * utc.DAY
        )
        self.week = utc.time_bucket_index(monday_aligned_ts, utc.WEEK)

    def read_days(self, days: Collection[int]) -> DataFrame:
        """Read the given epoch days without listing files in other week partitions."""
        version_dir = self.folder()
        if not version_dir or not days:
            return create_empty_df(self.spark, self.ddl)
        weeks = {str(epoch_week(day)) for day in days}
        pattern = f"{{{','.join(weeks)}}}" if len(weeks) <= _MAX_EXPLICIT_WEEKS else "*"
        week_paths = self._week_folders(version_dir, pattern)
        df = self._read([path for week in weeks for path in week_paths[week]])
        return df.filter(f"epoch_day IN ({', '.join(map(str, days))})").drop(
            "epoch_day"
        )

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Compact only the weeks that have multiple files smaller than half of `file_bytes`."""
        version_dir, last_plan = self.folder(), {}
        # Compacted data can compress so well that the new files need another pass.
        while version_dir and (
            plan := self._files_after_merging(version_dir, file_bytes)
        ) not in ({}, last_plan):
            week_paths, last_plan = self._week_folders(version_dir), plan
            df = self._read([path for week in plan for path in week_paths[week]]).drop(
                "epoch_day"
            )
            file_counts = [
                {"week": week, "files": num_files} for week, num_files in plan.items()
            ]
            repartitioned_df = (
                df.selectExpr(
                    "*", f"coalesce(string({self.week}), '{_NULL_PARTITION}') AS week"
                )
                .join(
                    create_literal_df(
                        self.spark, file_counts, "week STRING, files INT"
                    ),
                    "week",
                )
                .selectExpr(
                    "*", f"pmod(xxhash64({', '.join(df.columns)}), files) AS file"
                )
                .repartition(sum(plan.values()), "week", "file")
            )
            compaction_dir = _get_next_version_path(version_dir / "_merges")
            self._write(repartitioned_df.select(*df.columns), compaction_dir / "merged")
            (compaction_dir / _COMMIT_MARKER).touch()

    def superseded_folders(self) -> list[str]:
        """List the partition directories superseded by compaction, which the owner may delete."""
        version_dir = self.folder()
        if not version_dir:
            return []
        parents = (version_dir, version_dir / "_merges/v*/*")
        all_paths = {
            path for parent in parents for path in (parent / "epoch_week=*").matches()
        }
        return sorted(all_paths.difference(*self._week_folders(version_dir).values()))

    def _files_after_merging(
        self, version_dir: Location, file_bytes: int
    ) -> dict[str, int]:
        plan = {}
        for week, paths in self._week_folders(version_dir).items():
            patterns = (Location(self.spark, path) / "*.parquet" for path in paths)
            sizes = [size for pattern in patterns for size in pattern.sizes().values()]
            if sum(2 * size < file_bytes for size in sizes) > 1:
                plan[week] = min(max(1, sum(sizes) // file_bytes), len(sizes) - 1)
        return plan

    def _week_folders(
        self, version_dir: Location, pattern: str = "*"
    ) -> dict[str, list[str]]:
        """Map each week to its active partition directories."""

        def list_partitions(parent: Location) -> dict[str, str]:
            paths = (parent / f"epoch_week={pattern}").matches()
            return {path.rsplit("=", 1)[1]: path for path in paths}

        week_paths = defaultdict(
            list, {week: [path] for week, path in list_partitions(version_dir).items()}
        )
        for compaction_dir in _list_committed_versions(version_dir / "_merges"):
            week_paths |= {
                week: [path]
                for week, path in list_partitions(compaction_dir / "merged").items()
            }
            for week, path in list_partitions(compaction_dir / "appended").items():
                week_paths[week].append(path)
        return week_paths

    def _inbox(self, version_dir: Location) -> Location:
        compaction_dirs = _list_committed_versions(version_dir / "_merges")
        return compaction_dirs[-1] / "appended" if compaction_dirs else version_dir

    def _read(self, paths: list[str]) -> DataFrame:
        ddl = f"{self.ddl}, epoch_day INT"
        return (
            self.spark.read.schema(ddl).parquet(*paths)
            if paths
            else create_empty_df(self.spark, ddl)
        )

    def _scan(self, version_dir: Location) -> DataFrame:
        path_groups = self._week_folders(version_dir).values()
        return self._read([path for paths in path_groups for path in paths]).drop(
            "epoch_day"
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces small weeks into one task and splits skewed weeks across tasks.
        with_week_df = df.selectExpr("*", f"{self.week} AS epoch_week")
        return with_week_df.hint("rebalance", "epoch_week").drop("epoch_week")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        with_dates_df = df.select(
            "*", *aliased_columns(epoch_day=self._day, epoch_week=self.week)
        )
        sorted_df = with_dates_df.sortWithinPartitions("epoch_week", self._dated_by)
        return sorted_df.write.partitionBy("epoch_week")


class UpsertTable:
    """A keyed merge-on-read table for streaming upserts.

    An upsert appends the changed rows tagged with the batch number, and reads return the latest
    row per key. Each batch therefore writes only its changes, and retries are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ddl: str,
        key: Sequence[str],
        dated_by: str = "",
    ) -> None:
        """Set `dated_by` to a timestamp column in the key to enable reads of individual days."""
        table_args = (spark, root, f"{ddl}, batch_no BIGINT")
        self._rows = (
            WeekPartitionedTable(*table_args, dated_by)
            if dated_by
            else ParquetTable(*table_args)
        )
        self.key = list(key)

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        self._rows.append(df.selectExpr("*", f"{batch_no}L AS batch_no"))

    def increment(
        self, increments_df: DataFrame, batch_no: int, days: Collection[int]
    ) -> None:
        """Increment the stored counters. `days` must cover every key in `increments_df`."""
        previous_df = self.read_before(batch_no, days).selectExpr(
            "*", "false AS is_gain"
        )
        sum_exprs = {
            name: f"sum({name})"
            for name in increments_df.columns
            if name not in self.key
        }
        totals_df = (
            previous_df.unionByName(increments_df.selectExpr("*", "true AS is_gain"))
            .groupBy(*self.key)
            .agg(*aliased_columns(**sum_exprs, has_changed="max(is_gain)"))
        )
        self.upsert(totals_df.filter("has_changed").drop("has_changed"), batch_no)

    def read(self) -> DataFrame:
        return self._newest(self._rows.read()).drop("batch_no")

    def read_before(self, batch_no: int, days: Collection[int]) -> DataFrame:
        """Read the given days as they were before `batch_no`, ignoring its earlier attempts."""
        versions_df = self._rows.read_days(days).filter(f"batch_no < {batch_no}")
        return self._newest(versions_df).drop("batch_no")

    def compact(self) -> None:
        """Drop superseded rows, keeping the last batch safe to retry. Stop the stream first."""
        versions_df = self._rows.read()
        last_batch_no = versions_df.selectExpr("coalesce(max(batch_no), 0)").first()[0]
        compacted_df = self._newest(versions_df.filter(f"batch_no < {last_batch_no}"))
        self._rows.replace(
            compacted_df.unionByName(versions_df.filter(f"batch_no = {last_batch_no}"))
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_columns = [name for name in versions_df.columns if name not in self.key]
        agg_exprs = aliased_columns(
            newest=f"max_by(struct({', '.join(value_columns)}), batch_no)"
        )
        columns = [
            name if name in self.key else f"newest.{name}"
            for name in versions_df.columns
        ]
        return versions_df.groupBy(*self.key).agg(*agg_exprs).selectExpr(*columns)
