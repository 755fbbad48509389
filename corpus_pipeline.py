"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory containing
the labels and benchmark tables. Every stage except the last preserves the input schema. Null and
empty texts, duplicate rows, extra columns and empty tables are handled in every stage as
described in `gallerypulse.llm`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from gallerypulse.llm import jobs
from gallerypulse.llm.corpus import SEQUENCE_TOKENS, ensure_min_partitions, read_table
from gallerypulse.llm.decontamination import drop_contaminated
from gallerypulse.llm.packing import assemble_sequences, pack_pieces
from gallerypulse.llm.repeats import remove_repeats
from gallerypulse.llm.simhash import drop_near_duplicates
from gallerypulse.runtime import materialize_to_parquet

# Long enough to preserve common phrases and leave most benchmark items intact for decontamination.
REPEATED_PASSAGE_WORDS = 50


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels."""
    return jobs.toxicity_model(spark, sf_dir).drop_toxic(ensure_min_partitions(docs))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long duplicate passages from all but the first document that contains them.

    Recomputes `n_chars` for modified documents. Documents that lose every word are dropped;
    those that had no words to begin with are kept.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("doc")
    )
    deduped_df = remove_repeats(
        nested_df, window=REPEATED_PASSAGE_WORDS, first_length=13
    )
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", expr("IF(n_removed > 0, length(text), doc.n_chars)")
        )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(doc.alias("doc")).select("doc.*")


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return jobs.packing_report(ensure_min_partitions(docs))


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result to Parquet."""
    return _apply_stages(spark, sf_dir, STAGES)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training sequences planned by `run`, including their token ids."""
    cleaned_df = ensure_min_partitions(_apply_stages(spark, sf_dir, STAGES[:-1]))
    return assemble_sequences(
        pack_pieces(jobs.token_pieces(cleaned_df), SEQUENCE_TOKENS)
    )


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Callable]]
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
