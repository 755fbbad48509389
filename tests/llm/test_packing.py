"""Tests for sequence packing.

Packing preserves every token, dominance reduction preserves the optimal bin count, and
histogram-based best fit matches per-item best fit.
"""

import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gallerypulse.llm import corpus, jobs
from gallerypulse.llm.bin_plan import (
    BinGroup,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from gallerypulse.llm.packing import assemble_sequences, pack_pieces
from gallerypulse.llm.pieces import tokenize_into_pieces
from tests.llm import corpora
from tests.llm.corpora import (
    make_text_df,
    make_edge_case_documents,
    with_clashing_columns,
)


def find_min_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def search(remaining: tuple[int, ...], residuals: tuple[int, ...]) -> int:
        if not remaining:
            return len(residuals)
        bins = enumerate((*residuals, capacity))
        states = [
            (*residuals[:n], residual - remaining[0], *residuals[n + 1 :])
            for n, residual in bins
        ]
        return min(
            search(remaining[1:], tuple(sorted(state)))
            for state in states
            if min(state) >= 0
        )

    return search(tuple(sorted(lengths, reverse=True)), ())


def count_plan_items(plan: list[BinGroup]) -> Counter:
    counts = (
        {length: copies * group.count}
        for group in plan
        for length, copies in group.contents
    )
    return sum(map(Counter, counts), Counter())


def reference_chunks(docs, tokenizer_name: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path(tokenizer_name))
    chunks = Counter()
    for doc_id, text in docs:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks[
                doc_id, index, start, len(chunk), struct.pack(f"<{len(chunk)}I", *chunk)
            ] += 1
    return chunks


def assert_contiguous(packed_rows: list, capacity: int) -> int:
    """Assert that sequences are contiguous and within capacity, and return the sequence count."""
    seq_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    return len(seq_lengths)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(3, 17) | st.integers(1, 30), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_groups, remaining = reduce_by_dominance(Counter(lengths), 30)
    assert count_plan_items(fixed_groups) + Counter(remaining) == Counter(lengths)
    assert all(group.room >= 0 for group in fixed_groups)
    num_bins = sum(group.count for group in fixed_groups) + find_min_bin_count(
        list(Counter(remaining).elements()), 30
    )
    assert num_bins == find_min_bin_count(lengths, 30)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    residuals = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (residual for residual in residuals if residual >= length), default=20
        )
        if best_fit < 20:
            residuals.remove(best_fit)
        residuals.append(best_fit - length)
    plan = best_fit_decreasing(Counter(lengths), 20)
    assert sorted(group.room for group in plan for _ in range(group.count)) == sorted(
        residuals
    )
    assert count_plan_items(plan) == Counter(lengths)


def test_dominance_reduction_uses_fewer_bins_than_best_fit_alone():
    rng = random.Random(1)
    histograms = [Counter(rng.choices(range(25, 50), k=12)) for _ in range(300)]
    reduced_count, baseline_count = (
        sum(
            group.count for histogram in histograms for group in planner(histogram, 100)
        )
        for planner in (plan_bins, best_fit_decreasing)
    )
    assert reduced_count < baseline_count


def test_plan_stays_small_for_billions_of_items():
    histogram = {length: 10**10 // (length + 50) for length in range(1, 2_049)}
    plan = plan_bins(histogram, 2_048)
    assert len(plan) < 10_000
    num_tokens = sum((2_048 - group.room) * group.count for group in plan)
    assert num_tokens == sum(length * count for length, count in histogram.items())


@pytest.mark.parametrize("name", [corpus.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    docs = with_clashing_columns(make_text_df(spark, make_edge_case_documents()))
    chunks = tokenize_into_pieces(docs, corpus.get_tokenizer_path(name), 300, 0)
    packed_df = pack_pieces(with_clashing_columns(chunks), 300)
    rows = packed_df.collect()
    sequences = dict(assemble_sequences(packed_df).drop("parts").collect())
    assert assert_contiguous(rows, 300) == len(sequences)
    unpacked = Counter(
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    )
    assert unpacked == reference_chunks(make_edge_case_documents(), name, 300)
    corpora.assert_keeps_columns(packed_df, "length")


def test_per_word_tokenization_matches_full_text_tokenization(spark):
    parts = [*"aAsJΣİé1'.,;:!?<|> \t\n\a\xa0\u0301\u030c\u037e", "'re", "<|endoftext|>"]
    docs = [
        (n, "".join(random.Random(n).choices(parts, k=n % 40))) for n in range(3_000)
    ]
    chunks = jobs.token_pieces(make_text_df(spark, docs)).collect()
    assert Counter(map(tuple, chunks)) == reference_chunks(
        docs, corpus.PACKING_TOKENIZER, 2_048
    )


def test_packing_is_near_optimal_on_sample_documents(spark, samples):
    docs = pq.read_table(samples / "sf0.01/documents.parquet").to_pydict()
    expected = reference_chunks(
        zip(docs["doc_id"], docs["text"]), corpus.PACKING_TOKENIZER, 2_048
    )
    rows = jobs.packed_pieces(spark, str(samples / "sf0.01")).collect()
    checksums = Counter((*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected)
    assert Counter(row[:5] for row in rows) == checksums
    assert assert_contiguous(rows, 2_048) < sum(row.length for row in rows) / 2_048 + 2


def test_packing_is_independent_of_partitioning(spark, configure):
    length_expr = "IF(id % 3 = 0, 7, 1 + id % 16) AS length"
    chunks = spark.range(900).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    expected = sorted(pack_pieces(chunks, 16).collect())
    configure({"spark.sql.shuffle.partitions": 3})
    assert sorted(pack_pieces(chunks.repartition(5), 16).collect()) == expected


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.packing_report(make_text_df(spark, [])).collect() == []
    for length in ("9", "NULL"):
        with pytest.raises(ValueError):
            pack_pieces(
                spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, int({length}) AS length"), 8
            )
