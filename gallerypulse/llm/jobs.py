"""Predefined jobs that each apply one operator to a full table in a corpus folder.

Jobs output digests instead of texts and token ids. Call the operators directly for the full data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
    when,
)

from gallerypulse.llm import corpus, toxicity
from gallerypulse.llm.corpus import (
    ensure_min_partitions,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)
from gallerypulse.llm.decontamination import flag_contaminated
from gallerypulse.llm.documents import text_or_empty
from gallerypulse.llm.packing import pack_pieces
from gallerypulse.llm.pieces import tokenize_into_pieces
from gallerypulse.llm.quality import QualityModel
from gallerypulse.llm.repeats import remove_repeats
from gallerypulse.llm.sharding import shard_documents, stored_size
from gallerypulse.llm.simhash import cluster_near_duplicates
from gallerypulse.llm.token_counts import UnigramModel, count_tokens
from gallerypulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    create_rule_table,
    site_rule,
    unwanted_host_rules,
)

SITE_RULES = (
    site_rule(BLOCK, "net", "/"),
    site_rule(ALLOW, "example.net", "/en/"),
    site_rule(BLOCK, "example.com", "/de/"),
    site_rule(ALLOW, "org", "/fr/"),
)


def balanced_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    Shards are balanced by bytes, as recorded in `law`. Adding a shard moves every boundary, so
    `grown_shard` is always null.
    """
    docs = read_table(spark, folder, "documents")
    sized_docs = docs.withColumns(
        {"size": stored_size(), "text_crc32": crc32(text_or_empty())}
    )
    return shard_documents(sized_docs, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality with the compression classifier."""
    docs = read_table(spark, folder, "documents")
    model = QualityModel.fit(docs, read_training_labels(spark, folder, "quality"))
    return _select_predictions(model.score(ensure_min_partitions(docs)), threshold=0.5)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and the tokens in its optimal unigram segmentation."""
    vocabulary_path = get_tokenizer_path(corpus.COUNTING_VOCABULARY, tokenizer_dir)
    model = UnigramModel.from_sentencepiece(vocabulary_path)
    docs = ensure_min_partitions(read_table(spark, folder, "documents"))
    return count_tokens(docs, model).select("doc_id", "n_words", "n_tokens")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document by 13-gram deduplication, and hash the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return remove_repeats(docs, window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a `benchmark` item, with the best match and its location."""
    docs = ensure_min_partitions(read_table(spark, folder, "documents"))
    return flag_contaminated(docs, read_table(spark, folder, "benchmark"))


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        ensure_min_partitions(read_table(spark, folder, "documents"))
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by site `rule`, falling back to an `unwanted_word` in its host."""
    rules = create_rule_table(spark, [*SITE_RULES, *unwanted_host_rules()])
    is_site_rule = col("rule").isin([rule.name for rule in SITE_RULES])
    return apply_url_rules(read_table(spark, folder, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("unwanted_word"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the folder's labelled documents."""
    docs = read_table(spark, folder, "documents")
    return toxicity.ToxicityModel.fit(
        docs, read_training_labels(spark, folder, "toxic")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic with boosted trees."""
    docs = ensure_min_partitions(read_table(spark, folder, "documents"))
    return _select_predictions(
        toxicity_model(spark, folder).score(docs), toxicity.THRESHOLD
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_report(
        ensure_min_partitions(read_table(spark, folder, "documents")), tokenizer_dir
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split the token ids into pieces that fit in a sequence."""
    path = get_tokenizer_path(corpus.PACKING_TOKENIZER, tokenizer_dir)
    return tokenize_into_pieces(
        docs, path, corpus.SEQUENCE_TOKENS, corpus.END_OF_DOCUMENT
    )


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents into 2,048-token sequences, with a checksum for each piece's ids."""
    checksummed = (
        token_pieces(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(checksummed, corpus.SEQUENCE_TOKENS)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", corpus.held_out().alias("held_out"), "score", predicted
    )
