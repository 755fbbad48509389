"""Build a bounded sample of labelled texts for training the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from gallerypulse.llm.documents import valid_utf8_text
from gallerypulse.runtime import materialize_to_parquet

MAX_EXAMPLES = 20_000


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int, folds: int
) -> DataFrame:
    """Return each distinct `text` of up to `max_examples` labelled ids, with `label` and `fold`.

    `labels` has `doc_id` and `label`. Labels other than 0 or 1 are ignored, and conflicts resolve
    to 1. Sampling and fold assignment are hash-based, so neither depends on the partitioning, and
    duplicate texts cannot leak across folds.
    """
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("text").agg(F.max("label").alias("label"))
    fold = pmod(xxhash64("text"), lit(folds)).cast("int")
    return materialize_to_parquet(deduplicated_df.withColumn("fold", fold))
