"""Test the generic operators against brute-force results, with hot keys split into many slices."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from gallerypulse.operators import debounce
from gallerypulse.operators.bloom import BloomFilter
from gallerypulse.operators.components import connected_components
from gallerypulse.operators.debounce import with_kept_until, with_ready_time
from gallerypulse.operators.frames import join_on_key
from gallerypulse.operators.novelty import anti_join_history
from gallerypulse.operators.numbering import with_sequential_ids
from gallerypulse.operators.ordering import (
    RunningAggregate,
    aggregate_preceding_events,
    with_running,
)
from gallerypulse.operators.ridge import fit_effects
from gallerypulse.operators.slicing import RangeSlicer, salted_join
from tests.builders import make_df
from tests.support import assert_same_rows, get_final_plan


def test_slices_are_balanced_and_ordered_with_skewed_keys_and_values(spark):
    columns = ("IF(id < 15000, 0, id) AS key", "id DIV 12000 AS at", "id")
    df = spark.range(20_000).selectExpr(*columns)
    slicer = RangeSlicer.of(df, ["key"], ["at", "id"], slice_rows=1_000)
    slice_ids = [row.slice for row in sorted(slicer.assign(df).collect())]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 2_500


def test_running_aggregates_match_window_functions(cramped):
    rng = random.Random(0)
    keys = ["hot"] * 6 + ["a", "b", "", None]
    values = [None, -5, 0, 3, 8]
    rows = [
        (rng.choice(keys), rng.choice(values), n, rng.choice(values))
        for n in range(900)
    ]
    df = make_df(cramped, "key STRING, at INT, id INT, value INT", rows)
    aggregates = {
        "total": RunningAggregate("sum", "value"),
        "lowest": RunningAggregate("min", "value * id"),
        "highest": RunningAggregate("max", "value * id"),
        "size": RunningAggregate("sum", "1", whole_key=True),
    }
    preceding_window = """OVER (PARTITION BY key ORDER BY at, id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    expected = df.selectExpr(
        "*",
        f"coalesce(sum(value) {preceding_window}, 0)",
        f"min(value * id) {preceding_window}",
        f"max(value * id) {preceding_window}",
        "count(*) OVER (PARTITION BY key)",
    )
    assert_same_rows(with_running(df, ["key"], ["at", "id"], aggregates), expected)


def test_sequential_ids_have_no_gaps(cramped):
    df = with_sequential_ids(
        cramped.range(1_000).repartition(5), ["id"], "n", first=2**40
    )
    assert sorted(map(tuple, df.collect())) == [(n, 2**40 + n) for n in range(1_000)]


def test_probes_aggregate_only_strictly_preceding_events(cramped):
    rng = random.Random(0)
    events = [
        (rng.randrange(2), rng.randrange(12), n, rng.randrange(9)) for n in range(400)
    ]
    probes = [(rng.randrange(3), rng.randrange(-1, 14), n) for n in range(100)]
    actual = aggregate_preceding_events(
        make_df(cramped, "key INT, position INT, row_id INT", probes),
        make_df(cramped, "key INT, position INT, row_id INT, value INT", events),
        ["key"],
        {"total": RunningAggregate("sum", "value")},
        tie_breakers=["row_id"],
    ).collect()
    assert len(actual) == len(probes)
    for key, position, _, total in actual:
        assert total == sum(e[3] for e in events if e[0] == key and e[1] < position)


@pytest.mark.parametrize("pause", [3, 100])
def test_debounce_matches_sequential_scan(spark, pause):
    rng = random.Random(0)
    dense_times = sorted(rng.sample(range(-300, 300), 400))
    times_by_key = {"steady": range(0, 600, 2), "dense": dense_times, "": [5]}
    expected = []
    for key, timestamps in times_by_key.items():
        ready_at = timestamps[0]
        for ts in timestamps:
            if ts >= ready_at:
                expected.append((key, ts))
                ready_at = ts + pause
    rows = [(key, ts, ts + pause) for key in times_by_key for ts in times_by_key[key]]
    events_df = make_df(spark, "key STRING, at BIGINT, busy_until BIGINT", rows)
    debounced_df = (
        with_ready_time(events_df, slice_rows=40)
        .filter("at >= ready")
        .select("key", "at")
    )
    assert sorted(map(tuple, debounced_df.collect())) == sorted(expected)


def test_debounce_uses_python_only_for_long_bursts_and_slice_boundaries(
    cramped, monkeypatch
):
    timestamps = sorted(
        [*range(0, 9_000, 10), *range(1, 9_000, 50), 4_002, 4_004, 4_006]
    )
    expected, ready_at, python_row_counts = [], 0, []
    for ts in timestamps:
        ready_at = ts + 3 if ts >= ready_at else ready_at
        expected.append((ts, ready_at))

    def spy_with_ready_time(df, *args):
        python_row_counts.append(df.count())
        return with_ready_time(df, *args)

    monkeypatch.setattr(debounce, "with_ready_time", spy_with_ready_time)
    rows = [("k", ts, ts + 3) for ts in timestamps]
    events_df = make_df(cramped, "key STRING, at BIGINT, busy_until BIGINT", rows)
    assert (
        sorted(with_kept_until(events_df).select("at", "kept_until").collect())
        == expected
    )
    assert 5 <= python_row_counts[0] < len(timestamps) / 8


def test_long_chain_forms_single_component(spark):
    components_df = connected_components(
        spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert components_df.groupBy("component").count().collect() == [(0, 20_000)]


def test_connected_components_with_shuffled_chain_hub_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((n, 300) for n in range(250, 350)),
        (900, 900),
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(150)]
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    actual = connected_components(make_df(spark, "a BIGINT, b BIGINT", edges)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (n, min(g)) for n, g in groups.items() if n > min(g)
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_both_ridge_solvers_match_closed_form_solution(request, session):
    rng = random.Random(0)
    levels = [(a, b) for a in range(3) for b in range(a + 1)]
    cells = [(a, b, rng.randrange(1, 999), rng.randrange(-99, 99)) for a, b in levels]
    design = np.array(
        [[level == n for level in pair for n in range(3)] for pair in levels]
    )
    counts, sums = np.array(cells)[:, 2:].T
    expected = np.linalg.solve(
        design.T * counts @ design + 10 * np.eye(6), design.T @ sums
    )
    df = make_df(
        request.getfixturevalue(session), "a INT, b INT, n INT, target INT", cells
    )
    effects = [row.effect for row in sorted(fit_effects(df, ["a", "b"], 10).collect())]
    assert effects == pytest.approx(expected, abs=1e-9)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.build(spark.range(20_000), ["id"])
    flagged_df = bloom.screen(spark.range(40_000), "maybe")
    true_positives, false_positives = flagged_df.selectExpr(
        "count_if(maybe AND id < 20000)", "count_if(maybe AND id >= 20000)"
    ).first()
    assert true_positives == 20_000
    assert false_positives < 200


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_anti_join_preserves_duplicates_and_is_null_safe(request, session):
    spark = request.getfixturevalue(session)
    batch_df = make_df(spark, "a INT, b INT", [(1, None), (2, 2), (2, 2), (3, 3)])
    history_df = make_df(spark, "a INT, b INT", [(1, None), (3, 3), (3, 3), (2, None)])
    assert anti_join_history(
        batch_df, history_df, ["a", "b"], row_count=4
    ).collect() == [(2, 2), (2, 2)]


def test_salted_join_spreads_duplicates_across_tasks_without_losing_rows(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    df = spark.range(0, 600_000, 1, 8).selectExpr("IF(id % 100 = 0, id, NULL) AS key")
    joined_df = salted_join(df, df.distinct(), ["key"], "inner")
    task_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(size for _, size in task_sizes) == 600_000
    assert max(size for _, size in task_sizes) < 300_000


def test_hot_key_is_split_when_joined_with_its_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr("IF(id < 50000, 0, id) AS key", "id")
    joined_df = join_on_key(df, df.groupBy("key").count(), ["key"], "inner")
    assert "skew=true" in get_final_plan(joined_df)
