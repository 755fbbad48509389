"""Corpus table readers and settings shared by the built-in corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from gallerypulse.sources.tables import (
    has_fewer_partitions_than_cores,
    repartition_across_cores,
)

SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from `<corpus_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores.

    The shuffle is cheap compared with processing the text.
    """
    return (
        repartition_across_cores(docs)
        if has_fewer_partitions_than_cores(docs)
        else docs
    )


def held_out() -> Column:
    """Flag the holdout set: the third of documents whose labels must not be used for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from `labels`, excluding the holdout set."""
    labels_df = read_table(spark, corpus_dir, "labels")
    return labels_df.filter(~held_out()).select("doc_id", col(label_col).alias("label"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
