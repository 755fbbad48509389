"""Test that histogram sort produces balanced, deterministic shards with contiguous slots."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from gallerypulse.llm.sharding import find_splitters, shard_documents, write_shards
from tests.llm import corpora
from tests.llm.corpora import (
    make_text_df,
    make_edge_case_documents,
    make_random_text,
    count_rows,
    with_clashing_columns,
)
from tests.support import get_final_plan


def assert_shards_balanced(
    rows: list, num_shards: int, tolerance: float = 0.001
) -> None:
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += len((row.text or "").encode()) + 1
        slots_by_shard[row.shard].append(row.slot)
    assert set(sizes) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean = sizes.total() / num_shards
    max_doc_size = max(len((row.text or "").encode()) + 1 for row in rows)
    assert all(
        abs(sizes[n] - mean) <= max(2 * tolerance * mean, max_doc_size)
        for n in range(num_shards)
    )


def test_sharding_balances_skewed_text_and_is_independent_of_partitioning(spark):
    docs = make_text_df(
        spark, [(n, make_random_text(n if n % 3 else 0, 30)) for n in range(3_000)]
    )
    sharded_rows = shard_documents(docs, 8).collect()
    assert_shards_balanced(sharded_rows, 8)
    assert Counter(sharded_rows) == Counter(
        shard_documents(docs.repartition(3), 8).collect()
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    sharded_df = shard_documents(
        with_clashing_columns(make_text_df(spark, make_edge_case_documents())), 40
    )
    assert count_rows(sharded_df, "doc_id", "text") == Counter(
        make_edge_case_documents()
    )
    assert_shards_balanced(sharded_df.collect(), 40)
    corpora.assert_keeps_columns(sharded_df, "shard", "slot")


def test_splitters_are_exact_with_zero_tolerance(spark):
    weights = spark.range(10_000).selectExpr("id * id * id AS key", "1L AS size")
    splitters, rows_below = find_splitters(
        weights, np.array([0, 7, 5_000]), np.zeros(3)
    )
    assert splitters.tolist() == [0, 7**3, 5_000**3]
    assert rows_below.tolist() == [0, 7, 5_000]


def test_documents_are_shuffled_once_and_written_by_shard(spark, tmp_path):
    docs = make_text_df(spark, [(n, make_random_text(n, 10)) for n in range(200)])
    sharded_df = shard_documents(docs, 3, range_bytes=300)
    assert get_final_plan(sharded_df).count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_shards_balanced(spark.read.parquet(str(tmp_path / "shards")).collect(), 3)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard_documents(make_text_df(spark, []), 8).select("shard", "slot").isEmpty()
    with pytest.raises(ValueError):
        shard_documents(make_text_df(spark, []), 0)
