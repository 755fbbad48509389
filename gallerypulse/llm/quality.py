"""Score text quality with a compression-based classifier.

One zstandard dictionary is trained on good texts and another on bad texts. A text's margin is the
number of bytes the good dictionary saves over the bad one, per input byte. A dictionary only helps
near the start of its input, so each text is compressed in short passages.

The labelled texts are split into two folds, with a dictionary pair trained on each. Scoring
averages the two margins and converts the result to a probability with a logistic curve fitted on
the out-of-fold margins (Platt scaling).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, explode, lit, regexp_extract_all, xxhash64

from gallerypulse.llm.documents import text_or_empty
from gallerypulse.llm.training import MAX_EXAMPLES, sample_labelled_texts
from gallerypulse.llm.words import map_text_chunks, to_utf8_bytes
from gallerypulse.operators.frames import union_all

_COMPRESSION_LEVEL = 3
_PASSAGE_LENGTH = 512
# Smoothing term added to each text length, since a one-byte difference is noise in a short text.
_DAMPING_BYTES = 64


class CompressionDictionaries(NamedTuple):
    """A pair of zstandard dictionaries, trained on good and bad texts respectively."""

    good: bytes
    bad: bytes


@dataclass(frozen=True)
class QualityModel:
    """Dictionary pairs and the calibration that maps their margin to log odds of good quality."""

    pairs: Sequence[CompressionDictionaries]
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_passages: int = 8_000,
        dictionary_bytes: int = 16_384,
    ) -> QualityModel:
        """Train on at most `max_examples` rows of `labels` (`doc_id`, `label`), where 1 is good.

        Each dictionary uses at most `max_passages` passages, sampled from anywhere in its texts.
        If a class has no text, all documents get the same score; with no labels at all it is 0.5.
        """

        def train_dictionaries(fold_df: DataFrame) -> CompressionDictionaries:
            texts_by_class = (fold_df.filter(col("label") == label) for label in (1, 0))
            good, bad = (
                _train_dictionary(texts, max_passages, dictionary_bytes)
                for texts in texts_by_class
            )
            return (
                CompressionDictionaries(good, bad)
                if good and bad
                else CompressionDictionaries(b"", b"")
            )

        sample = sample_labelled_texts(docs, labels, max_examples, folds=2)
        fold_dfs = [sample.filter(col("fold") == fold) for fold in range(2)]
        pairs = [train_dictionaries(fold_df) for fold_df in fold_dfs]
        out_of_fold_margins = union_all(
            fold_df.select(_compression_margin([other_pair]).alias("margin"), "label")
            for fold_df, other_pair in zip(fold_dfs, reversed(pairs))
        )
        points = out_of_fold_margins.toArrow().sort_by(
            [("margin", "ascending"), ("label", "ascending")]
        )
        return cls(
            pairs,
            *_fit_platt_scaling(
                points["margin"].to_numpy(), points["label"].to_numpy()
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of good quality. An empty or null text has margin 0."""
        log_odds = _compression_margin(self.pairs) * self.slope + self.intercept
        return docs.withColumn("score", 1 / (1 + exp(-log_odds)))


def _train_dictionary(texts: DataFrame, max_passages: int, size: int) -> bytes:
    passage_array = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_LENGTH}}}"), 0)
    passages = texts.select(explode(passage_array).alias("passage"))
    shuffled = passages.withColumn("order", xxhash64("passage")).orderBy("order")
    samples = to_utf8_bytes(
        shuffled.limit(max_passages).toArrow()["passage"].combine_chunks()
    )
    if sum(map(len, samples)) <= size:
        # All samples fit, so skip training: zstandard also accepts raw content as a dictionary.
        return b"".join(samples)
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compression_margin(pairs: Sequence[CompressionDictionaries]) -> Column:
    def compute_chunk_margins(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            (_build_compressor(good), _build_compressor(bad)) for good, bad in pairs
        ]

        def compute_margin(text: bytes) -> float:
            starts = range(0, len(text), _PASSAGE_LENGTH)
            passages = (text[start : start + _PASSAGE_LENGTH] for start in starts)
            bytes_saved = sum(
                len(bad_compressor.compress(passage))
                - len(good_compressor.compress(passage))
                for passage in passages
                for good_compressor, bad_compressor in compressors
            )
            return bytes_saved / len(pairs) / (len(text) + _DAMPING_BYTES)

        for texts in chunks:
            yield pa.array(map(compute_margin, to_utf8_bytes(texts)), pa.float64())

    return map_text_chunks(text_or_empty(), compute_chunk_margins, "double")


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, compression_dict, write_dict_id=False
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by Platt scaling. Soft targets keep them finite on separable data."""
    n_good = labels.sum()
    n_bad = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design = np.column_stack((margins, np.ones(len(margins))))

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return np.sum(np.logaddexp(0, log_odds) - targets * log_odds)

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design
        step = np.linalg.pinv(hessian) @ design.T @ (targets - probabilities)
        while np.abs(step).max() > 1e-8 and loss(weights + step) >= loss(weights):
            step /= 2
        weights += step
    return tuple(weights.tolist())
