"""Test that the multiset hash ignores order, counts duplicates and supports incremental updates."""

import hashlib
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit
from xxhash import xxh64_intdigest

from gallerypulse.llm import multiset_hash as hashing
from tests.llm import corpora
from tests.llm.corpora import (
    make_text_df,
    make_edge_case_documents,
    make_random_text,
    count_rows,
    with_clashing_columns,
)
from tests.support import get_final_plan


def reference_hex_digest(text: str | None) -> str:
    lanes = [0] * hashing.LANES
    lines = (text or "").encode().split(b"\n")
    for paragraph in filter(None, (line.strip(b" \t\r") for line in lines)):
        digest = b"".join(
            hashlib.sha512(salt + paragraph).digest() for salt in (b"0", b"1")
        )
        lanes[:32] = map(sum, zip(lanes, struct.unpack(">32I", digest)))
        sign_bits = xxh64_intdigest(paragraph, 42)
        for bit in range(64):
            lanes[32 + bit] += -1 if sign_bits >> bit & 1 else 1
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def of(*paragraphs: str):
    return hashing.fingerprint(lit("\n".join(paragraphs)))


def test_hashes_edge_cases_without_python_udfs_or_shuffle(spark):
    hashed_df = hashing.with_fingerprint(
        with_clashing_columns(make_text_df(spark, make_edge_case_documents()))
    )
    expected = Counter(
        (doc_id, reference_hex_digest(text))
        for doc_id, text in make_edge_case_documents()
    )
    assert (
        count_rows(hashed_df, "doc_id", hashing.to_hex(col("fingerprint"))) == expected
    )
    corpora.assert_keeps_columns(hashed_df, "fingerprint")
    assert not any(
        node in get_final_plan(hashed_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert hashing.with_fingerprint(make_text_df(spark, [])).collect() == []


def test_algebraic_properties(spark):
    properties = {
        "order": of("a", "b", "c") == of("c", "", " a\r", "b"),
        "repeats": of("a", "a", "b") != of("a", "b"),
        "boundaries": of("ab", "c") != of("a", "bc"),
        "insertion": hashing.add_paragraphs(of("a"), lit("b\nc")) == of("a", "b", "c"),
        "deletion": hashing.remove_paragraphs(of("a", "b", "a"), lit("a"))
        == of("b", "a"),
        "emptied": hashing.remove_paragraphs(of("a", "b"), lit("b\na")) == of(),
        "text": hashing.from_hex(hashing.to_hex(of("a", "b"))) == of("a", "b"),
    }
    result = (
        spark.range(1)
        .select(*(expr.alias(name) for name, expr in properties.items()))
        .first()
    )
    assert result.asDict() == dict.fromkeys(properties, True)


def test_aggregate_fingerprint_matches_concatenated_text(spark):
    docs = [
        (n, f"{make_random_text(n, 5)}\n{make_random_text(n % 3, 5)}")
        for n in range(20)
    ]
    agg_expr = hashing.to_hex(hashing.total(col("fingerprint")))
    actual = (
        hashing.with_fingerprint(make_text_df(spark, docs)).agg(agg_expr).first()[0]
    )
    assert actual == reference_hex_digest("\n".join(text for _, text in docs))


def test_similarity_approximates_paragraph_overlap(spark):
    lines = [make_random_text(n, 6) for n in range(80)]
    pairs = [
        (of(*lines[:40]), of(*lines[offset : 40 + offset]))
        for offset in (0, 10, 20, 40)
    ]
    pairs += [(of(), of()), (of(), of("a"))]
    similarities = (
        spark.range(1)
        .select(array(*(hashing.estimate_similarity(*pair) for pair in pairs)))
        .first()[0]
    )
    assert similarities[1:4] == pytest.approx([0.75, 0.5, 0], abs=0.2)
    assert [similarities[0], *similarities[4:]] == [1, 1, 0]


def test_unrelated_short_texts_have_low_similarity(spark):
    left, right = (hashing.fingerprint(concat(lit(prefix), "id")) for prefix in "ab")
    assert (
        spark.range(2_000)
        .agg(F.max(hashing.estimate_similarity(left, right)))
        .first()[0]
        < 0.6
    )
