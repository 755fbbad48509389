"""Toxicity lexicons: a short built-in word list, plus words and stems learned from labels."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from gallerypulse.functions.expressions import aliased_columns, total
from gallerypulse.llm.repeats import remove_repeats
from gallerypulse.llm.words import TokenizedTexts, to_list, iter_chunks
from gallerypulse.runtime import materialize_to_parquet

# Common insults and profanity in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch dumbass fuck fucking idiot idiots imbecile jerk loser losers moron morons
    scum scumbag shit stupid
    arschloch dummkopf mistkerl scheiße trottel vollidiot
    abruti connard crétin imbécile merde salaud
    cabrón estúpido gilipollas idiota imbécil mierda
""".split()

# Maps digits and symbols to the letters they replace in obfuscated words.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi", strict=True))

NUM_FOLDS = 5
STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARKER = " *"

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’‚“”„–—…"
_COPIED_WORDS = 5
_MIN_PRECISION = 0.8
_MIN_EVIDENCE = 8.0

Lexicon = dict[str, float]


def normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the words lowercased, punctuation-trimmed and deobfuscated, and an obfuscation mask."""
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    symbols = "".join(LEETSPEAK_MAP)
    is_obfuscated = pc.match_substring_regex(
        trimmed, rf"[{symbols}*]\pL|\pL[{symbols}]|(\pL[._-]){{3}}"
    )
    deobfuscated = pc.replace_substring_regex(
        trimmed.filter(is_obfuscated), "[*._-]", ""
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    return pc.replace_with_mask(trimmed, is_obfuscated, deobfuscated), is_obfuscated


def learn_lexicons(
    sample: DataFrame, toxic_share: float, max_terms: int
) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one learned from all folds.

    A term is a word, or a stem followed by `STEM_MARKER`. It is included if nearly all texts
    containing it are toxic. Its evidence is the log-likelihood ratio of its toxic rate against
    the base rate `toxic_share`. Passages are deduplicated first; otherwise every rare word in a
    frequently duplicated toxic text would be included.
    """
    deduplicated = remove_repeats(
        sample.withColumn("doc_id", xxhash64("text")), _COPIED_WORDS
    )
    training_texts = materialize_to_parquet(deduplicated.select(*sample.columns))
    counts = training_texts.mapInArrow(
        _count_terms, "term STRING, fold INT, label INT, texts LONG"
    )
    out_of_fold_counts = (
        f"struct({total('texts * label', f'fold != {fold}')} AS toxic, "
        f"{total('texts', f'fold != {fold}')} AS texts)"
        for fold in range(NUM_FOLDS + 1)
    )
    log_likelihood_ratio = (
        f"toxic * ln(toxic / texts / {toxic_share}D)"
        f" + IF(toxic = texts, 0, (texts - toxic) * ln((1 - toxic / texts) / {1 - toxic_share}D))"
    )
    terms = (
        counts.groupBy("term")
        .agg(*aliased_columns(tallies=f"array({', '.join(out_of_fold_counts)})"))
        .filter(f"tallies[{NUM_FOLDS}].toxic > 1")
        .selectExpr("term", "posexplode(tallies) AS (left_out, tally)")
        .select("term", "left_out", "tally.*")
        .filter(f"toxic > 1 AND toxic >= {_MIN_PRECISION} * texts")
        .selectExpr("term", "left_out", f"{log_likelihood_ratio} AS evidence")
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )
    lexicons = [{} for _ in range(NUM_FOLDS + 1)]
    max_rows = max_terms * len(lexicons)
    top_terms = terms.orderBy(desc("evidence"), "term", "left_out").limit(max_rows)
    for term, held_out_fold, evidence in top_terms.collect():
        lexicons[held_out_fold][term] = evidence
    return lexicons


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by fold and label within each chunk."""
    for chunk in iter_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        terms_by_code = [
            (
                word,
                *(
                    word[:length] + STEM_MARKER
                    for length in STEM_LENGTHS
                    if length <= len(word)
                ),
            )
            for word in to_list(normalize_words(words.vocabulary)[0])
        ]
        counters: dict[tuple[int, int], Counter] = {}
        group_keys = zip(chunk["fold"].to_pylist(), chunk["label"].to_pylist())
        for group_key, (start, stop) in zip(group_keys, pairwise(words.bounds)):
            doc_terms = {
                term
                for code in words.codes[start:stop].tolist()
                for term in terms_by_code[code]
            }
            counters.setdefault(group_key, Counter()).update(doc_terms - {""})
        for (fold, label), counter in counters.items():
            yield pa.record_batch(
                {
                    "term": pa.array(counter.keys(), pa.string()),
                    "fold": pa.repeat(pa.scalar(fold, pa.int32()), len(counter)),
                    "label": pa.repeat(pa.scalar(label, pa.int32()), len(counter)),
                    "texts": pa.array(counter.values(), pa.int64()),
                }
            )
