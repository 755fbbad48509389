"""Count tokens under a unigram model, reusing scores across words with a common prefix.

A pre-token is a run of characters delimited by ASCII whitespace and prefixed with the word boundary
marker. Each task inserts its distinct pre-tokens into a trie. A node stores the forward score and
token count of the best segmentation of its prefix, so a shared prefix is scored only once and a
word's token count is read from its last node. No shuffle is required.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from gallerypulse.llm.documents import valid_utf8_text, flatten_struct
from gallerypulse.llm.words import TokenizedTexts, to_list, map_text_chunks

WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
# Longer prefixes are still scored, but are not linked into the trie, to save memory.
_MAX_SHARED_PREFIX_LENGTH = 256


@dataclass(frozen=True)
class UnigramModel:
    """A unigram tokenizer model that maps each piece to its log probability.

    An out-of-vocabulary character scores below every piece and counts as one token per UTF-8 byte.
    """

    scores: Mapping[str, float]

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load a SentencePiece model, skipping control, unknown, byte and unused pieces.

        BPE models store ranks instead of probabilities. These are converted using Zipf's law, so
        the resulting counts only approximate those of the original tokenizer.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = [model.get_score(i) for i in piece_ids]
        if all(score.is_integer() for score in scores):
            ranks = np.argsort(np.argsort(-np.array(scores), kind="stable")) + 1
            scores = (-np.log(ranks * np.sum(1 / ranks))).tolist()
        return cls(dict(zip(map(model.id_to_piece, piece_ids), scores)))


def count_tokens(
    docs: DataFrame, model: UnigramModel, max_trie_nodes: int = 1_000_000
) -> DataFrame:
    """Add `n_words` (the number of pre-tokens) and `n_tokens`. Both are 0 for blank text.

    Each task resets its trie at `max_trie_nodes`, which bounds memory without affecting the counts.
    """
    scores = dict(model.scores)

    def count_chunk_tokens(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        trie = ScoredTrie(scores, max_trie_nodes)
        for texts in chunks:
            words = TokenizedTexts.of(texts)
            token_counts = np.fromiter(
                map(trie.count, to_list(words.vocabulary)), np.int64
            )
            columns = [words.counts, words.sums(token_counts[words.codes])]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_tokens"])

    return flatten_struct(
        docs,
        map_text_chunks(
            valid_utf8_text(), count_chunk_tokens, "n_words LONG, n_tokens LONG"
        ),
    )


class ScoredTrie:
    """A trie of pre-tokens whose nodes store the best score and token count of their prefix."""

    def __init__(self, scores: Mapping[str, float], max_nodes: int) -> None:
        # Index every piece suffix so that the backward scan can stop at the first lookup miss.
        suffixes = (piece[start:] for piece in scores for start in range(1, len(piece)))
        self._endings = dict.fromkeys(suffixes, -math.inf) | dict(scores)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        """Return the number of scored prefixes."""
        return len(self._scores) - 1

    def count(self, word: str) -> int:
        """Insert `word` and return its token count. Score ties favour the longer last piece."""
        if len(self._scores) > self._max_nodes:
            self._clear()
        word = WORD_BOUNDARY_MARKER + word
        children = self._children
        node = 0
        path = [0]
        for character in word:
            edge = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = self._add_node(word, path)
                if len(path) <= _MAX_SHARED_PREFIX_LENGTH:
                    children[edge] = node
            path.append(node)
        return self._counts[node]

    def _add_node(self, word: str, path: list[int]) -> int:
        """Score the prefix that extends `path` by one character and return its node id."""
        scores = self._scores
        suffix_scores = self._endings
        end = len(path)
        best_score = -math.inf
        prev_node = path[-1]
        num_tokens = 1
        if suffix_scores.get(word[end - 1], best_score) == best_score:
            best_score = scores[prev_node] + self._unknown
            num_tokens = len(word[end - 1].encode())
        for start in range(end - 1, -1, -1):
            score = suffix_scores.get(word[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if score >= best_score:
                best_score = score
                prev_node = path[start]
                num_tokens = 1
        scores.append(best_score)
        self._counts.append(self._counts[prev_node] + num_tokens)
        return len(scores) - 1

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])
