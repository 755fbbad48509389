"""Tests for the quality and toxicity classifiers on held-out labels and edge-case input."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from gallerypulse.llm import corpus, jobs
from gallerypulse.llm.lexicon import NUM_FOLDS, learn_lexicons
from gallerypulse.llm.quality import QualityModel
from gallerypulse.llm.toxicity import ToxicityModel
from gallerypulse.llm.toxicity_features import FEATURES, toxicity_features
from gallerypulse.llm.training import sample_labelled_texts
from tests.llm import corpora
from tests.llm.corpora import (
    make_text_df,
    make_edge_case_documents,
    make_random_text,
    count_rows,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id LONG, label INT")


def make_text_with_marker(seed: int) -> str:
    # "zorblax" is a made-up insult that is not in any built-in word list.
    return f"{make_random_text(seed, 30)} zorblax {make_random_text(seed + 9_000, 30)} Zorblax!"


@pytest.fixture(scope="module")
def toxicity(spark):
    docs = make_text_df(
        spark,
        [
            (n, make_random_text(n, 60) if n % 4 else make_text_with_marker(n))
            for n in range(600)
        ],
    )
    return ToxicityModel.fit(
        docs, make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(600)])
    )


@pytest.fixture(scope="module")
def quality(spark):
    texts = [make_random_text(n, 80) for n in range(200)]
    texts[::2] = [text.upper().replace(" ", "!! ") for text in texts[::2]]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(200)])
    return QualityModel.fit(
        with_clashing_columns(make_text_df(spark, list(enumerate(texts)))), labels
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_and_calibration(spark, samples, job, column):
    data_dir = str(samples / "sf0.1")
    labels = corpus.read_table(spark, data_dir, "labels")
    eval_df = job(spark, data_dir).filter("held_out").join(labels, "doc_id")
    label, predicted, score = np.array(
        eval_df.select(column, "predicted", "score").collect()
    ).T
    assert np.mean(predicted == label) >= 0.96
    assert (
        min(np.mean(predicted[label == class_id] == class_id) for class_id in (0, 1))
        >= 0.85
    )
    assert abs(score.mean() - label.mean()) < 0.02


def test_training_labels_exclude_held_out_documents(spark, samples):
    training_labels = corpus.read_training_labels(
        spark, str(samples / "sf0.01"), "toxic"
    )
    assert not training_labels.isEmpty()
    assert training_labels.filter("crc32(string(doc_id)) % 3 = 1").isEmpty()


def test_sampling_limits_size_and_handles_invalid_or_conflicting_labels(spark):
    docs = make_text_df(
        spark, [(1, "same"), (2, "same"), (3, None), (4, "a"), (5, "b"), (None, "c")]
    )
    label_rows = [(1, 0), (2, 1), (3, 0), (3, 0), (4, None), (5, 7), (None, 1), (9, 1)]
    labels = make_labels_df(spark, label_rows)
    sample = sample_labelled_texts(docs, labels, 10, 2)
    assert count_rows(sample, "text", "label") == Counter([("same", 1), ("", 0)])
    assert sample_labelled_texts(docs, labels, 1, 2).count() <= 1


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scores_all_edge_case_rows(spark, request, name):
    model = request.getfixturevalue(name)
    scored_df = model.score(
        with_clashing_columns(make_text_df(spark, make_edge_case_documents()))
    )
    in_range_df = scored_df.filter("score BETWEEN 0 AND 1")
    assert count_rows(in_range_df, "doc_id", "text") == Counter(
        make_edge_case_documents()
    )
    corpora.assert_keeps_columns(scored_df, "score")
    assert model.score(make_text_df(spark, [])).select("score").collect() == []
    # Deliberately invalid UTF-8.
    assert (
        model.score(spark.sql("SELECT string(X'61FF20C3') AS text")).first().score >= 0
    )


@pytest.mark.parametrize(
    ("model", "unknown"), [(QualityModel, 0.5), (ToxicityModel, 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, model, unknown):
    docs = make_text_df(spark, [(n, make_random_text(n, 20)) for n in range(20)])
    no_label_model = model.fit(docs, make_labels_df(spark, []))
    assert set(count_rows(no_label_model.score(docs), "score")) == {(unknown,)}
    single_class_model = model.fit(
        docs, make_labels_df(spark, [(n, 1) for n in range(20)])
    )
    ((score,),) = count_rows(single_class_model.score(docs), "score")
    assert score > 0.9


def test_quality_score_uses_full_text(spark, quality):
    low_quality_text = make_random_text(801, 9_000).upper().replace(" ", "!! ")
    docs = make_text_df(
        spark,
        [
            (1, make_random_text(800, 900)),
            (2, f"{make_random_text(800, 900)} {low_quality_text}"),
        ],
    )
    scores = dict(quality.score(docs).select("doc_id", "score").collect())
    assert scores[1] > 0.5 > scores[2]


def test_detects_learned_toxic_term_when_obfuscated_or_at_end_of_text(spark, toxicity):
    texts = [
        make_random_text(700, 60),
        make_text_with_marker(701),
        make_text_with_marker(702).replace("orbla", "0rbl4"),
        None,
    ]
    texts.append(f"{make_random_text(703, 5_000)} {make_text_with_marker(704)}")
    filtered_df = toxicity.drop_toxic(
        with_clashing_columns(make_text_df(spark, list(enumerate(texts))))
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 3]
    corpora.assert_keeps_columns(filtered_df)


def test_near_duplicate_toxic_texts_do_not_dominate_lexicon(spark):
    texts = [
        make_random_text(n, 60) if n % 4 else make_text_with_marker(n)
        for n in range(400)
    ]
    texts += [f"{make_text_with_marker(777)} {n}" for n in range(200)]
    labels = make_labels_df(
        spark, [(n, int("zorblax" in text)) for n, text in enumerate(texts)]
    )
    sample = sample_labelled_texts(
        make_text_df(spark, list(enumerate(texts))), labels, 600, NUM_FOLDS
    )
    lexicon = learn_lexicons(sample, toxic_share=0.5, max_terms=1_000)[-1]
    assert {term[:4] for term in lexicon} == {"zorb"}


def test_toxicity_features_match_hand_computed_values(spark):
    # Synthetic toxic text.
    texts = ["YOU are a st00pid 1d10t, zorblaxes!!! fine blorp", "idiot", ""]
    docs = make_text_df(spark, list(enumerate(texts)))
    lexicon = {"zorbl *": 9.0, "blorp": 12.0}
    toxic, single_word, blank = (
        row[0] for row in docs.select(toxicity_features(lexicon)).collect()
    )
    assert toxic == [
        3,
        3 / 8,
        1 / 8,
        1 / 8,
        1 / 8,
        12,
        1 / 4,
        1 / 8,
        1 / 8,
        1 / 8,
        2 / 8,
        8,
    ]
    assert single_word[FEATURES.index("second_person_proximity")] == 0
    assert blank == [0] * len(FEATURES)


def test_scores_depend_only_on_text(spark, toxicity, quality):
    docs = make_text_df(
        spark, [(n, make_text_with_marker(5)) for n in range(9)]
    ).withColumn("source", col("doc_id"))
    assert all(
        len(count_rows(model.score(docs), "score")) == 1
        for model in (toxicity, quality)
    )
