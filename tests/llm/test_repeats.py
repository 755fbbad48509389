"""Test duplicate span removal by prefix doubling against a brute-force sliding window."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.llm import jobs
from gallerypulse.llm.repeats import remove_repeats, count_repeats_by_length
from gallerypulse.statements import load_statement
from tests.llm import corpora
from tests.llm.corpora import (
    make_text_df,
    make_edge_case_documents,
    make_random_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, get_final_plan, simulate_executor_loss


def find_duplicate_window_starts(docs, window: int) -> list[list[int]]:
    """Return each document's start offsets of n-grams that also occur in a lower-ID document."""
    sort_keys = [2**63 if doc_id is None else doc_id for doc_id, _ in docs]
    ngrams_by_doc = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in (split_words(text) for _, text in docs)
    ]
    first_seen = {}
    for sort_key, ngrams in zip(sort_keys, ngrams_by_doc):
        first_seen.update(
            {ngram: min(sort_key, first_seen.get(ngram, sort_key)) for ngram in ngrams}
        )
    return [
        [pos for pos, ngram in enumerate(ngrams) if first_seen[ngram] < sort_key]
        for sort_key, ngrams in zip(sort_keys, ngrams_by_doc)
    ]


def assert_duplicate_spans_removed(result, docs, window: int) -> None:
    expected = Counter()
    for (doc_id, text), starts in zip(docs, find_duplicate_window_starts(docs, window)):
        words, removed = split_words(text), {
            pos + offset for pos in starts for offset in range(window)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected[
            doc_id, len(words), len(removed), remaining_words, tuple(sorted(removed))
        ] += 1
    actual = Counter()
    for row in result.collect():
        removed = tuple(
            pos
            for span in row.removed
            for pos in range(span.start, span.start + span.length)
        )
        actual[
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(split_words(row.text)),
            removed,
        ] += 1
    assert actual == expected


@pytest.mark.parametrize(
    ("window", "first_length", "vocabulary"),
    [(13, 4, 2), (8, 1, 3), (5, 2, 8), (1, 4, 5_000)],
)
def test_removes_duplicate_spans_from_random_texts(
    spark, window, first_length, vocabulary
):
    docs = [
        (n * 37 % 101, make_random_text(n, n + n % 7, vocabulary)) for n in range(120)
    ]
    result = remove_repeats(
        make_text_df(spark, docs), window, first_length, block_bytes=3_000
    )
    assert_duplicate_spans_removed(result, docs, window)


def test_limited_fan_out_preserves_results_and_reuses_shuffles(spark):
    docs = [
        (n * 37 % 101, make_random_text(n, n + n % 7, 2)) for n in range(120)
    ] + make_edge_case_documents()
    result = remove_repeats(
        make_text_df(spark, docs), block_bytes=10_000, max_fan_out=2
    )
    assert get_final_plan(result).count("ReusedExchange") == 6
    simulate_executor_loss(spark)
    assert_duplicate_spans_removed(result, docs, 13)
    assert remove_repeats(make_text_df(spark, []), max_fan_out=1).collect() == []


def test_handles_edge_case_rows_and_clashing_columns(spark):
    result = remove_repeats(
        with_clashing_columns(make_text_df(spark, make_edge_case_documents()))
    )
    assert_duplicate_spans_removed(result, make_edge_case_documents(), 13)
    corpora.assert_keeps_columns(result, "n_words")
    assert remove_repeats(make_text_df(spark, [])).collect() == []


def test_columns_of_any_type_pass_through(spark):
    extra_columns = {
        "at": "timestamp_micros(-1)",
        "local": "TIMESTAMP_NTZ '2020-01-02 03:04:05'",
        "price": "1.50BD",
        "tags": "map('a', array(named_struct('b', timestamp_micros(doc_id))))",
        "nothing": "NULL",
        "bytes": "X'007F'",
        "json": "parse_json('[1]')",
    }
    docs = make_text_df(spark, [(1, "a"), (2, "b")]).select(
        "*", *aliased_columns(**extra_columns)
    )
    string_casts = [f"string({name})" for name in docs.columns]
    assert_same_rows(
        remove_repeats(docs).selectExpr(*string_casts), docs.selectExpr(*string_casts)
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    docs = [
        (1, " a b c "),
        (2, "x\ty\na  b\nc\n\nz\n"),
        (3, None),
        (4, "\na b c"),
        (5, "a b\n"),
    ]
    texts = dict(
        remove_repeats(make_text_df(spark, docs), 3, 2)
        .select("doc_id", "text")
        .collect()
    )
    assert texts == dict(docs) | {2: "x\ty\nz\n", 4: ""}


def test_handles_frequent_passage_and_executor_loss(spark):
    docs = [
        (n, make_random_text(n, 15) + ("" if n % 3 else " " + make_random_text(-1, 60)))
        for n in range(2, 900)
    ]
    result = remove_repeats(
        make_text_df(spark, docs), window=50, first_length=13, block_bytes=20_000
    )
    assert get_final_plan(result).count("ReusedExchange") == 3
    simulate_executor_loss(spark)
    assert_duplicate_spans_removed(result, docs, 50)


def test_window_length_doubles_until_no_candidates_remain(spark):
    docs = [
        (1, make_random_text(1, 40)),
        (2, f"{make_random_text(2, 9)} {make_random_text(1, 20)}"),
        (3, make_random_text(2, 5)),
        (4, None),
    ]
    expected = {
        length: sum(map(len, find_duplicate_window_starts(docs, length)))
        for length in (4, 8, 16)
    }
    assert (
        dict(count_repeats_by_length(make_text_df(spark, docs)).collect()) == expected
    )
    assert count_repeats_by_length(make_text_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, samples):
    with duckdb.connect() as conn:
        conn.read_parquet(str(samples / "sf0.01/documents.parquet")).create_view(
            "documents"
        )
        expected = pa.table(conn.sql(load_statement("repeated_words")))
    assert_same_rows(jobs.repeated_words(spark, str(samples / "sf0.01")), expected)
