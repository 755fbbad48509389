"""Cluster near-duplicate documents by SimHash fingerprint (Charikar, 2002).

Texts are read once. Exact duplicates share a fingerprint, so a group of any size becomes a single
row in both the similarity search and the connected components step.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.llm.covering import MAX_BUCKET_ROWS, find_spanning_edges
from gallerypulse.llm.documents import identity, join_by_identity, text_or_empty
from gallerypulse.llm.words import map_text_chunks, to_utf8_bytes
from gallerypulse.operators.components import connected_components
from gallerypulse.operators.frames import join_on_key
from gallerypulse.runtime import materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of `text`: the bits set in over half of its XXH64 shingle hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than
    `shingle_words` forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_chunks(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            yield pa.array(
                _compute_fingerprint(text, shingle_words)
                for text in to_utf8_bytes(texts)
            )

    return map_text_chunks(text_or_empty(), fingerprint_chunks, "long")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's smallest id).

    Fingerprints are linked when their Hamming distance is at most `max_distance`. Empty and null
    texts are linked like any others. `component_id` is null only if all ids in the cluster are.
    """
    fingerprints_df = _fingerprint_documents(docs, shingle_words)
    clusters_df = _cluster_fingerprints(fingerprints_df, max_distance, max_bucket_rows)
    min_ids_df = clusters_df.groupBy("component").agg(
        *aliased_columns(component_id="min(first.doc_id)")
    )
    labels_df = join_on_key(clusters_df, min_ids_df, ["component"], "inner")
    return join_on_key(fingerprints_df, labels_df, ["fingerprint"], "inner").select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, preferring the smallest non-null id."""
    clusters_df = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words), max_distance, max_bucket_rows
    )
    representatives_df = clusters_df.groupBy("component").agg(
        *aliased_columns(identity=_min_identity("first"))
    )
    matched_df = join_by_identity(
        docs, materialize_to_parquet(representatives_df.select("identity")), "left_semi"
    )
    return matched_df.dropDuplicates(["identity"]).select("doc.*")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    columns = identity().alias("identity"), simhash(shingle_words).alias("fingerprint")
    return materialize_to_parquet(docs.select(*columns))


def _min_identity(identity_col: str) -> str:
    return (
        f"min_by({identity_col}, struct({identity_col}.doc_id IS NULL, {identity_col}))"
    )


def _cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` document and connected `component`."""
    distinct_df = materialize_to_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            *aliased_columns(first=_min_identity("identity"))
        )
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance, max_bucket_rows)
    )
    return distinct_df.join(
        components_df, col("fingerprint") == col("node"), "left"
    ).selectExpr(
        "fingerprint", "first", "coalesce(component, fingerprint) AS component"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
