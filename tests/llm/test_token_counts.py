"""Test token counts from the shared trie against reference segmentation implementations."""

import math
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from gallerypulse.llm import corpus, jobs
from gallerypulse.llm.token_counts import (
    WORD_BOUNDARY_MARKER,
    ScoredTrie,
    UnigramModel,
    count_tokens,
)
from gallerypulse.llm.words import CHUNK_BYTES, TokenizedTexts, chunk_ranges
from tests.llm import corpora
from tests.llm.corpora import (
    make_text_df,
    make_edge_case_documents,
    count_rows,
    with_clashing_columns,
    split_words,
)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(
        corpus.get_tokenizer_path(corpus.COUNTING_VOCABULARY)
    )


def expected_counts(model: UnigramModel, docs) -> Counter:
    byte_fallback = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    reference = Unigram(
        [("<unk>", 0.0), *byte_fallback, *model.scores.items()], 0, True
    )
    return Counter(
        (
            doc_id,
            len(words),
            sum(len(reference.tokenize(WORD_BOUNDARY_MARKER + word)) for word in words),
        )
        for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs)
    )


def find_optimal_token_counts(word: str, scores: dict[str, float]) -> set[int]:
    """Return the token counts of all highest-scoring segmentations, found by brute force."""
    candidates = []
    for splits in (
        combo
        for n in range(len(word))
        for combo in combinations(range(1, len(word)), n)
    ):
        pieces = [word[start:stop] for start, stop in pairwise([0, *splits, len(word)])]
        unk_scores = {
            piece: min(scores.values()) - 10 for piece in pieces if len(piece) == 1
        }
        score = sum((unk_scores | scores).get(piece, -math.inf) for piece in pieces)
        n_tokens = sum(
            1 if piece in scores else len(piece.encode()) for piece in pieces
        )
        candidates.append((score, n_tokens))
    return {count for score, count in candidates if score == max(candidates)[0]}


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé" + WORD_BOUNDARY_MARKER, min_size=1, max_size=3),
        st.integers(-9, -1),
        min_size=1,
    ),
    st.lists(st.text("abé", min_size=1, max_size=6), max_size=8),
    st.sampled_from([3, 1_000]),
)
def test_trie_finds_optimal_segmentation(scores, words, max_nodes):
    trie = ScoredTrie(scores, max_nodes)
    assert all(
        trie.count(word)
        in find_optimal_token_counts(WORD_BOUNDARY_MARKER + word, scores)
        for word in words
    )


def test_shared_prefix_is_scored_once(model):
    trie = ScoredTrie(model.scores, 100)
    for word in ("inter", "internal", "internet", "inter"):
        trie.count(word)
    assert len(trie) == len(f"{WORD_BOUNDARY_MARKER}internal") + len("et")


def test_sample_documents(spark, samples, model):
    docs = pq.read_table(samples / "sf0.001/documents.parquet").to_pydict()
    counts_df = jobs.token_counts(spark, str(samples / "sf0.001"))
    assert count_rows(counts_df, "*") == expected_counts(
        model, zip(docs["doc_id"], docs["text"])
    )


def test_edge_case_rows_and_clashing_columns(spark, model):
    counts_df = count_tokens(
        with_clashing_columns(make_text_df(spark, make_edge_case_documents())),
        model,
        500,
    )
    expected = expected_counts(model, make_edge_case_documents())
    assert count_rows(counts_df, "doc_id", "n_words", "n_tokens") == expected
    corpora.assert_keeps_columns(counts_df, "n_words")
    assert (
        count_tokens(make_text_df(spark, []), model).select("n_tokens").collect() == []
    )


@settings(deadline=None)
@given(st.lists(st.text("aé \t\n\x0b\x1c ", max_size=8), min_size=2, max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(texts)[1:])
    words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    actual = [words[start:stop] for start, stop in pairwise(tokenized.bounds)]
    assert actual == [split_words(text) for text in texts[1:]]


def test_chunking_does_not_split_texts():
    texts = pa.array(["", "a" * (3 * CHUNK_BYTES), "b", "c" * CHUNK_BYTES])
    assert list(chunk_ranges(texts)) == [slice(0, 1), slice(1, 3), slice(3, 4)]
