"""Test that each pipeline stage affects only the documents injected to trigger it."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length

import corpus_pipeline
from gallerypulse.runtime import materialize_to_parquet
from tests.llm import corpora
from tests.llm.corpora import (
    make_text_df,
    make_edge_case_documents,
    make_random_text,
    count_rows,
    with_clashing_columns,
)

PASSAGE = make_random_text(900, 55)
ITEM = make_random_text(901, 20)
CLEAN_DOCS = {n: make_random_text(n, 60) for n in range(100, 200)}
# Synthetic toxic text.
TOXIC_DOCS = {
    n: f"{make_random_text(n, 30)} you stupid idiot {make_random_text(n + 100, 30)}"
    for n in range(200, 240)
}
INJECTED_DOCS = {
    500: CLEAN_DOCS[100],
    501: CLEAN_DOCS[101].upper(),
    510: f"{make_random_text(510, 200)} {PASSAGE}",
    511: f"{make_random_text(511, 200)}\n{PASSAGE}\n{make_random_text(512, 20)}",
    512: PASSAGE,
    520: f"{make_random_text(520, 100)} {ITEM}",
}


def make_documents_df(spark, rows):
    return make_text_df(spark, list(rows)).withColumn(
        "n_chars", length("text").cast("long")
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS]
    tables = {
        "documents": make_documents_df(
            spark, (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()
        ),
        "labels": spark.createDataFrame(labels, "doc_id LONG, toxic INT"),
        "benchmark": make_text_df(spark, [(1, ITEM)], "item_id text"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_stage_outputs_with_edge_case_rows_and_clashing_columns(spark, folder):
    edge_cases = [
        (doc_id, text) for doc_id, text in make_edge_case_documents() if doc_id != 11
    ]
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), *edge_cases]
        )
    )
    expected, input_dtypes = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS, docs.dtypes
    expected_changes = [
        (TOXIC_DOCS, {}),
        ({500, 501}, {}),
        ({512}, {511: f"{make_random_text(511, 200)}\n{make_random_text(512, 20)}"}),
        ({520}, {}),
    ]
    for (_, stage), (dropped_ids, updates) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize_to_parquet(stage(spark, docs, folder))
        expected = {
            n: text for n, text in (expected | updates).items() if n not in dropped_ids
        }
        assert docs.dtypes == input_dtypes
        actual = count_rows(
            docs.filter("doc_id BETWEEN 100 AND 999"), "doc_id", "text", "n_chars"
        )
        assert actual == Counter((n, text, len(text)) for n, text in expected.items())
    corpora.assert_keeps_columns(docs)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert count_rows(packed_df.filter("piece = 0"), "doc_id") == count_rows(
        docs, "doc_id"
    )


def test_training_sequences_match_packed_layout(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    sequences = materialize_to_parquet(
        corpus_pipeline.training_sequences(spark, folder)
    )
    expected_layout = count_rows(packed_df, "sequence_id", "offset", "doc_id", "piece")
    assert count_rows(sequences, "sequence_id", inline("parts")) == expected_layout
    num_tokens = packed_df.agg(F.sum("length")).first()[0]
    assert sequences.agg(F.sum(length("ids"))).first()[0] == 4 * num_tokens


def test_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{folder}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("sequence_id").collect() == []
    )
