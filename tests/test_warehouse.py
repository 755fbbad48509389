"""Test Parquet tables and the jobs that load and maintain the warehouse."""

import logging
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest

from gallerypulse.operators.novelty import compute_time_coverage
from gallerypulse.plans.integrity import stored_constraint_report
from gallerypulse.plans.upkeep import (
    export_wide_facts,
    register_exhibitions,
    setup_warehouse,
)
from gallerypulse.schema import FLOORS, RATING, REQUEST
from gallerypulse.sources.files import Location
from gallerypulse.sources.parquet import WeekPartitionedTable, UpsertTable, ParquetTable
from gallerypulse.sources.tables import DataFolder
from tests.builders import (
    NOON,
    make_data_folder,
    make_df,
    messages,
    payload,
    write_rows,
)
from tests.support import assert_same_rows

DAY = timedelta(days=1)


def read_latest_report(folder: Path) -> list[dict]:
    return pq.read_table(max(folder.iterdir())).to_pylist()


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().collect() == []
    table.append(spark.range(2))
    with pytest.raises(Exception, match="broken"):
        table.replace(spark.range(1).selectExpr("bigint(raise_error('broken')) AS id"))
    assert table.read().count() == 2
    table.replace(spark.range(5))
    assert table.read().count() == 5
    assert pq.read_table(tmp_path / "v000001").num_rows == 2


def test_append_ignores_orphan_files_from_interrupted_write(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), FLOORS.ddl)
    task_output = Path(
        table.replace().path, "_temporary/0/task_202501010000_0001_m_000000"
    )
    write_rows(task_output / "part-0.parquet", FLOORS, [(1, "orphan")])
    table.append(make_df(spark, FLOORS.ddl, [(1, "kept")]))
    assert table.read().collect() == [(1, "kept")]


def test_read_days_prunes_week_partitions(spark, tmp_path):
    table = WeekPartitionedTable(spark, str(tmp_path), "time_at TIMESTAMP", "time_at")
    table.append(
        spark.range(-30, 30).selectExpr("timestamp_seconds(id * 86400) AS time_at")
    )
    filtered_df = table.read_days({-4, -3, 20})
    days_df = filtered_df.selectExpr("unix_seconds(time_at) / 86400")
    assert sorted(days_df.collect()) == [(-4,), (-3,), (20,)]
    assert len({Path(file).parent for file in filtered_df.inputFiles()}) == 3
    assert table.read_days({500}).collect() == []
    assert table.read_days(range(-2_000, 2_000)).count() == 60
    assert (
        len(
            {
                Path(file).parent
                for file in table.read_days(range(25, 2_000)).inputFiles()
            }
        )
        == 1
    )


def test_time_coverage_filter_stays_selective_with_late_events_on_many_days(spark):
    history_df = spark.range(0, 90 * 86_400, 30, 256).selectExpr(
        "timestamp_seconds(id) AS time_at"
    )
    late = [day * 86_400 + hour * 3_600 for day in range(60) for hour in (9, 13, 18)]
    recent = range(90 * 86_400 - 3_600, 90 * 86_400, 30)
    seconds_df = make_df(
        spark, "second BIGINT", [(second,) for second in (*late, *recent, None)]
    )
    batch_df = seconds_df.selectExpr("timestamp_seconds(second) AS time_at")
    for max_ranges in (1, 7, 256):
        covered_df = batch_df.filter(compute_time_coverage(batch_df).covers(max_ranges))
        assert covered_df.count() == len(late) + len(recent)
    assert (
        compute_time_coverage(batch_df).restrict(history_df).count()
        < 0.02 * history_df.count()
    )


def test_compaction_rewrites_only_partitions_with_small_files(
    spark, tmp_path, monkeypatch
):
    table = WeekPartitionedTable(spark, str(tmp_path), "time_at TIMESTAMP", "time_at")
    batches = [[NOON, NOON + 30 * DAY, None], [NOON, None], [NOON + DAY]]
    for timestamps in batches:
        table.append(make_df(spark, table.ddl, zip(timestamps)))
    original_rows = table.read().toArrow()
    original_files = set(table.read().inputFiles())

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "touch", lambda _: 1 / 0)
        table.compact()
    assert set(table.read().inputFiles()) == original_files
    table.compact(file_bytes=100)
    assert set(table.read().inputFiles()) == original_files

    table.compact()
    compacted_files = set(table.read().inputFiles())
    assert (
        len(original_files),
        len(compacted_files),
        len(compacted_files & original_files),
    ) == (6, 3, 1)
    assert_same_rows(table.read(), original_rows)
    table.compact()
    assert set(table.read().inputFiles()) == compacted_files

    table.append(make_df(spark, table.ddl, [(NOON + 30 * DAY,)]))
    assert table.read().count() == 7
    table.compact()
    assert (
        table.read().count() == 7
        and len(set(table.read().inputFiles()) & compacted_files) == 2
    )

    active_folders = {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }
    stale_folders = {
        Path(urlparse(folder).path) for folder in table.superseded_folders()
    }
    assert (
        stale_folders
        == {file.parent for file in tmp_path.rglob("*.parquet")} - active_folders
    )


def test_upsert_table_increment_is_idempotent_even_after_compaction(spark, tmp_path):
    ddl = "hour TIMESTAMP, n BIGINT"
    table = UpsertTable(spark, str(tmp_path), ddl, ["hour"], dated_by="hour")
    increment_df = make_df(spark, ddl, [(NOON.replace(1970, 1, 2), 5)])
    for batch_no in (0, 1, 1, 2):
        table.increment(increment_df, batch_no, {1})
    table.compact()
    table.increment(increment_df, 2, {1})
    assert table.read().select("n").collect() == [(15,)]


def test_read_named_rejects_paths_sql_and_unknown_names(spark, empty):
    for name in ("floors; DROP TABLE floors", "../floors", "*", "Floors"):
        with pytest.raises(ValueError, match="unknown table"):
            DataFolder(spark, empty).read_named(name)


INTAKE = [
    (1, 8, "Owls", "7", "Sound", date(2020, 1, 1), None, "P8"),
    (2, 9, " ", "7", "Sound", date(2020, 1, 1), None, "P9"),
    (3, 9, "Moths", "7", None, date(2020, 1, 1), None, "P8"),
]


def test_export_overwrites_previous_output_and_partitions_by_date(spark, tmp_path):
    facts = {
        RATING.stored.name: [(1, NOON, 1, 11), (2, NOON + DAY, 1, 11)],
        REQUEST.stored.name: [(1, None, 9, 9)],
    }
    source = make_data_folder(tmp_path / "in", **facts)
    for _ in range(2):
        assert export_wide_facts(spark, source, str(tmp_path)).count() == 3
    day_partition = pq.read_table(tmp_path / "wide_facts/event_date=2025-03-05")
    assert day_partition["fact_id"].to_pylist() == [2]

    single_day_source = make_data_folder(
        tmp_path / "later", exhibition_ratings=[(7, NOON, 1, 11)]
    )
    export_wide_facts(spark, single_day_source, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/wide_facts").select("fact_id").collect() == [
        (7,)
    ]
    parquet_glob = f"{tmp_path}/wide_facts/**/*.parquet"
    assert duckdb.sql(f"SELECT fact_id FROM '{parquet_glob}'").fetchall() == [(7,)]
