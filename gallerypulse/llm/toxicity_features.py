"""Extract dense text features for the toxicity classifier."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gallerypulse.llm.documents import valid_utf8_text
from gallerypulse.llm.lexicon import (
    INSULTS,
    STEM_LENGTHS,
    STEM_MARKER,
    Lexicon,
    normalize_words,
)
from gallerypulse.llm.words import TokenizedTexts, map_text_chunks

FEATURES = (
    "hits",
    "hit_density",
    "insult_density",
    "learnt_word_density",
    "learnt_stem_density",
    "strongest_evidence",
    "second_person_proximity",
    "second_person_rate",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "words",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself you're u ur
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros
""".split()


def toxicity_features(lexicon: Lexicon) -> Column:
    """Return the `FEATURES` of `text` as an array column.

    Densities and rates are per word, and 0 for a text with no words. A hit is a built-in insult or
    a word or stem in the lexicon. Proximity is the inverse of the minimum distance, in words,
    between a hit and a second-person pronoun.
    """

    def extract_features(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            features = _compute_features(TokenizedTexts.of(texts), lexicon)
            values = np.column_stack([features[name] for name in FEATURES]).ravel()
            yield pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(FEATURES), values
            )

    return map_text_chunks(valid_utf8_text(), extract_features, "ARRAY<DOUBLE>")


def _compute_features(words: TokenizedTexts, lexicon: Lexicon) -> dict[str, np.ndarray]:
    normalized, is_obfuscated = normalize_words(words.vocabulary)
    stems = {
        term.removesuffix(STEM_MARKER): lexicon[term]
        for term in lexicon
        if STEM_MARKER in term
    }
    word_weights = _look_up(normalized, lexicon)
    prefixes = (
        pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS
    )
    stem_weights = np.max([_look_up(prefix, stems) for prefix in prefixes], axis=0)
    weights = np.maximum(word_weights, stem_weights)
    is_insult = np.asarray(pc.is_in(normalized, pa.array(INSULTS)))
    is_pronoun = np.asarray(pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS)))
    is_hit = is_insult | (weights > 0)

    text_indices = words.text_numbers()
    hit_positions = np.flatnonzero(is_hit[words.codes])
    pronoun_positions = np.flatnonzero(is_pronoun[words.codes])

    def count_per_text(mask: np.ndarray | pa.Array) -> np.ndarray:
        return np.bincount(
            text_indices[np.asarray(mask)[words.codes]], minlength=len(words.counts)
        )

    def rate_per_text(mask: np.ndarray | pa.Array) -> np.ndarray:
        return count_per_text(mask) / np.maximum(words.counts, 1)

    def max_per_text(hit_values: np.ndarray) -> np.ndarray:
        values = np.zeros(len(words.counts))
        np.maximum.at(values, text_indices[hit_positions], hit_values)
        return values

    return {
        "hits": count_per_text(is_hit),
        "hit_density": rate_per_text(is_hit),
        "insult_density": rate_per_text(is_insult),
        "learnt_word_density": rate_per_text(word_weights > 0),
        "learnt_stem_density": rate_per_text(stem_weights > 0),
        "strongest_evidence": max_per_text(weights[words.codes[hit_positions]]),
        "second_person_proximity": max_per_text(
            _pronoun_proximity(hit_positions, pronoun_positions, text_indices)
        ),
        "second_person_rate": rate_per_text(is_pronoun),
        "capitals_rate": rate_per_text(pc.utf8_is_upper(words.vocabulary)),
        "punctuation_rate": rate_per_text(
            pc.match_substring_regex(words.vocabulary, "[!?]")
        ),
        "obfuscation_rate": rate_per_text(is_obfuscated),
        "words": words.counts,
    }


def _look_up(terms: pa.Array, lexicon: Lexicon) -> np.ndarray:
    indices = pc.index_in(terms, pa.array(lexicon.keys(), pa.string()))
    return np.array([*lexicon.values(), 0.0])[
        indices.fill_null(len(lexicon)).to_numpy()
    ]


def _pronoun_proximity(
    hit_positions: np.ndarray, pronoun_positions: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse distance to the nearest pronoun in the same text, or 0 if none."""
    if not len(pronoun_positions):
        return np.zeros(len(hit_positions))
    next_indices = pronoun_positions.searchsorted(hit_positions)
    neighbours = pronoun_positions[
        np.clip([next_indices - 1, next_indices], 0, len(pronoun_positions) - 1)
    ]
    return (
        (text_indices[neighbours] == text_indices[hit_positions])
        / np.maximum(np.abs(neighbours - hit_positions), 1)
    ).max(axis=0)
