"""Test decontamination (seeds, excerpts, running Karp-Rabin) against brute-force tiling."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gallerypulse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from gallerypulse.llm.tiling import find_greedy_tiles
from tests.llm import corpora
from tests.llm.corpora import (
    make_text_df,
    make_edge_case_documents,
    make_random_text,
    count_rows,
    with_clashing_columns,
)


def reference_greedy_tiling(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def match_length(item_pos: int, doc_pos: int) -> int:
        pairs = [*zip(item[item_pos:], doc[doc_pos:]), (0, 1)]
        return next(
            n for n, (left, right) in enumerate(pairs) if left is None or left != right
        )

    while True:
        matches = (
            (-match_length(i, d), i, d)
            for i in range(len(item))
            for d in range(len(doc))
        )
        neg_len, item_pos, doc_pos = min(matches, default=(0, 0, 0))
        if -neg_len < min_match:
            return tiles
        item[item_pos : item_pos - neg_len] = doc[doc_pos : doc_pos - neg_len] = [
            None
        ] * -neg_len
        tiles.append((item_pos, doc_pos, -neg_len))


def make_benchmark_df(spark, rows):
    return make_text_df(spark, rows, "item_id text")


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=24)] * 2, st.integers(1, 4))
def test_running_karp_rabin_matches_reference_tiling(item, doc, min_match):
    tiles = find_greedy_tiles(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert tiles == reference_greedy_tiling(item, doc, min_match)


def test_finds_all_leaks_with_small_vocabulary(spark):
    docs = [(n, make_random_text(n, 10 + n, 5)) for n in range(60)]
    items = [(n, make_random_text(100 + n, 2 + n, 5)) for n in range(14)]
    expected = {}
    for (doc_id, text), (item_id, item) in (
        (doc, item) for doc in docs for item in items
    ):
        tiles = reference_greedy_tiling(item.split(), text.split(), 3)
        if sum(length for *_, length in tiles) / len(item.split()) >= 0.5:
            expected[doc_id, item_id] = sorted(tiles)
    leaks = find_leaks(
        make_text_df(spark, docs), make_benchmark_df(spark, items), 0.5, 3
    ).collect()
    assert len(expected) > 50
    assert {(row.identity.doc_id, row.item_id): row.tiles for row in leaks} == expected


def test_flags_reordered_and_reformatted_items_but_not_fragments(spark):
    sentences = [make_random_text(n, 8) for n in range(5)]
    item = ". ".join(sentences)
    filler = make_random_text(9, 300)
    docs = [
        (1, f"{filler} {item}"),
        (2, f" {filler} ".join(random.Random(1).sample(sentences, 5))),
        (3, item.upper().replace(" ", "—")),
        (4, " ".join(sentences[:3])),
        (5, f"{sentences[0]} {filler} {sentences[0]} {sentences[0]} {sentences[3]}"),
        (6, filler),
    ]
    items = make_benchmark_df(spark, [(8, item), (7, item), (7, item)])
    flagged_df = flag_contaminated(make_text_df(spark, docs), items)
    assert count_rows(
        flagged_df, "doc_id", "contaminated", "n_items", "item_id", "coverage"
    ) == Counter(
        [(n, True, 2, 7, 0.6 if n == 4 else 1.0) for n in range(1, 5)]
        + [(n, False, 0, None, None) for n in (5, 6)]
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(make_text_df(spark, make_edge_case_documents()))
    items = [
        (None, make_random_text(1, 30)),
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "la " * 40),
    ]
    filtered_df = drop_contaminated(
        docs, with_clashing_columns(make_benchmark_df(spark, items))
    )
    leaked_texts = (make_random_text(1, 30), "la la la la")
    expected = [
        (doc_id, text)
        for doc_id, text in make_edge_case_documents()
        if not any(item in " ".join((text or "").split()) for item in leaked_texts)
    ]
    assert count_rows(filtered_df, "doc_id", "text") == Counter(expected)
    corpora.assert_keeps_columns(filtered_df)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    docs = make_text_df(spark, make_edge_case_documents())
    items = make_benchmark_df(spark, [(1, make_random_text(1, 30))])
    flagged_df = flag_contaminated(docs, make_benchmark_df(spark, []))
    assert count_rows(flagged_df, "contaminated") == {
        (False,): len(make_edge_case_documents())
    }
    assert flag_contaminated(make_text_df(spark, []), items).collect() == []
    with pytest.raises(ValueError):
        find_leaks(docs, items, threshold=0)
