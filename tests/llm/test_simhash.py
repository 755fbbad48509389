"""Test that covering masks miss no near-duplicate pair and clusters match brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from gallerypulse.llm import jobs
from gallerypulse.llm.covering import build_covering_masks, find_spanning_edges
from gallerypulse.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.llm import corpora
from tests.llm.corpora import (
    make_text_df,
    make_edge_case_documents,
    make_random_text,
    count_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import get_final_plan


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_clusters(fingerprints, radius: int = 3) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    edges = (
        pair for pair in pairs if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def expected_rows(docs) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    clusters = find_near_duplicate_clusters([fp for _, fp in fingerprints])
    with_id = [row for row in fingerprints if row[0] is not None]
    return Counter(
        (
            doc_id,
            fp,
            min(
                (n for n, other_fp in with_id if other_fp in clusters[fp]), default=None
            ),
        )
        for doc_id, fp in fingerprints
    )


def make_near_duplicates() -> list[tuple[int, str]]:
    words = make_random_text(1, 400).split()
    variants = (
        words[: 5 * n] + ["x"] * (n % 4) + words[5 * n + 1 :] for n in range(60)
    )
    return [(1_000 - n, " ".join(variant)) for n, variant in enumerate(variants)]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for positions in combinations(range(64), radius):
        difference = sum(1 << position for position in positions)
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize("bucket_rows", [8, 1_024])
def test_edges_span_dense_clusters_with_and_without_rebucketing(spark, bucket_rows):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flips = (
        sum(1 << bit for bit in rng.sample(range(44, 64), n % 7)) for n in range(500)
    )
    nodes = {(rng.choice(centres) ^ flip) - 2**63 for flip in flips}
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "fingerprint LONG")
    assert find_connected_components(
        nodes, find_spanning_edges(nodes_df, 3, bucket_rows).collect()
    ) == find_near_duplicate_clusters(nodes)


def test_clusters_edge_cases_and_near_duplicates(spark):
    docs = make_edge_case_documents() + make_near_duplicates()
    actual = cluster_near_duplicates(
        with_clashing_columns(make_text_df(spark, docs))
    ).collect()
    expected = expected_rows(docs)
    assert (
        Counter((doc_id, fp % 2**64, label) for doc_id, fp, label in actual) == expected
    )
    assert len({label for *_, label in expected}) < len({fp for _, fp, _ in expected})


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (make_random_text(n, 50) for n in range(3))
    expected = [(5, text_a), (5, text_b), (None, text_c), (1, None)]
    docs = [(5, text_a), (6, text_a.upper()), (None, text_a), (2, ""), *expected]
    deduped_df = drop_near_duplicates(with_clashing_columns(make_text_df(spark, docs)))
    assert count_rows(deduped_df, "doc_id", "text") == Counter(expected)
    corpora.assert_keeps_columns(deduped_df)


def test_deduplication_shuffles_documents_once(cramped):
    deduped_df = drop_near_duplicates(make_text_df(cramped, make_near_duplicates()))
    assert get_final_plan(deduped_df).count("Exchange hash") == 2


def test_empty_input(spark):
    assert cluster_near_duplicates(make_text_df(spark, [])).collect() == []


def test_sample_documents(spark, samples):
    docs = pq.read_table(samples / "sf0.001/documents.parquet").to_pydict()
    expected = expected_rows(zip(docs["doc_id"], docs["text"]))
    actual = count_rows(jobs.simhash_classes(spark, str(samples / "sf0.001")), "*")
    assert actual == Counter(
        (doc_id, f"{fp:016x}", label) for doc_id, fp, label in expected
    )
