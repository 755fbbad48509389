"""Test physical plan properties that affect performance at scale."""

import json
import re
import time

import pytest

from gallerypulse.catalog import JOBS
from gallerypulse.operators.novelty import anti_join_history
from gallerypulse.operators.ordering import with_running
from gallerypulse.plans import kiosks
from gallerypulse.runtime import create_scratch_folder
from gallerypulse.settings import BROADCAST_KEYS
from tests.builders import make_data_folder, messages
from tests.support import get_final_plan


@pytest.fixture
def plan_of(spark, samples):
    return lambda name: get_final_plan(JOBS[name](spark, str(samples / "sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "valid_events",
        "check_message_fields",
        "reprocess_rejects",
        "reconcile_feed_with_store",
    ],
)
def test_payload_is_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert plan.count("(?<quote>") == plan.count("(?<brace>") == 1
    assert "Python" not in plan


def test_validation_avoids_shuffle_with_enough_input_splits(plan_of, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert "Exchange" not in plan_of("valid_events")


def test_kiosk_silences_prunes_payload_column(plan_of):
    assert "payload" not in plan_of("kiosk_silences")


def test_small_lookups_are_broadcast(plan_of):
    plan = plan_of("route_presses")
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name", ["emergency_prior_assistance", "ratings_around_requests"]
)
def test_plan_has_no_fact_to_fact_joins(plan_of, name):
    join_keys = re.findall(r"\w*Join \[(\w+)#|Cartesian|NestedLoop", plan_of(name))
    assert set(join_keys) <= {"rating_id", "request_id"}


def test_sample_applies_partial_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("sample_rejects"))


def test_batch_is_broadcast_only_within_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_KEYS.conf_key: 10})
    small_df, large_df = (
        anti_join_history(spark.range(n), spark.range(5, 99), ["id"], n)
        for n in (10, 11)
    )
    assert "SortMergeJoin" not in get_final_plan(small_df)
    assert "Broadcast" not in get_final_plan(large_df)


def test_large_batch_shuffles_history_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_KEYS.conf_key: 10})
    columns = ("nullif(id % 50, 1) AS a", "id % 3 AS b")
    batch_df, history_df = (spark.range(n).selectExpr(*columns) for n in (20, 99))
    assert (
        get_final_plan(anti_join_history(batch_df, history_df, ["a", "b"], 20)).count(
            "Exchange hash"
        )
        == 2
    )


@pytest.mark.parametrize("name", ["message_lineage", "feed_batch_ledger"])
def test_audits_push_down_site_and_time_filters(plan_of, configure, name):
    configure({"spark.sql.maxMetadataStringLength": 9_000})
    pushed_filters = re.findall(
        r"exhibition_r\w+s\.parquet.*PushedFilters: (.*)", plan_of(name)
    )
    assert len(pushed_filters) == 2
    assert all(
        "LessThanOrEqual(exhibition_id,5)" in filters for filters in pushed_filters
    )
    assert all("OrEqual(time_at" in filters for filters in pushed_filters)


def test_reject_profile_deduplicates_redeliveries_before_sorting(
    spark, tmp_path, monkeypatch
):
    input_row_counts = []

    def spy_with_running(df, *args):
        input_row_counts.append(df.count())
        return with_running(df, *args)

    monkeypatch.setattr(kiosks, "with_running", spy_with_running)
    source = make_data_folder(
        tmp_path, kiosk_messages=messages(b"junk", b"more") * 5_000
    )
    assert kiosks.kiosk_reject_profile(spark, source).first().longest_run == 2
    assert input_row_counts == [2]


def test_wide_payload_is_profiled_in_near_linear_time(spark, tmp_path):
    wide_payload = json.dumps({f"key {n}": [n] for n in range(60_000)}).encode()
    source = make_data_folder(tmp_path, kiosk_messages=messages(wide_payload))
    start = time.monotonic()
    assert JOBS["payload_field_profile"](spark, source).count() == 60_000
    assert time.monotonic() - start < 60


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_folder(
        spark, "trial"
    )
