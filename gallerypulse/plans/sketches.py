"""Approximate queries using fixed-size sketches, where exact results would need a full shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators.bloom import BloomFilter
from gallerypulse.operators.validation import EVENT_KEY
from gallerypulse.plans.kiosks import DELAY_US
from gallerypulse.plans.messages import read_messages, valid_events
from gallerypulse.runtime import create_scratch_folder
from gallerypulse.schema import RATING
from gallerypulse.settings import EXTRACT_RULES, Rules
from gallerypulse.sources.parquet import publish
from gallerypulse.sources.tables import Source, open_tables

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# This size keeps a quantile's rank error near 0.1%.
_KLL_SIZE = 4_096
# Tracking this many payloads per potential heavy hitter bounds the count error at
# one eighth of the requested share.
_TRACKED_ITEMS_MULTIPLIER = 30
_MAX_SKETCH_SIZE = 1_000_000
# Payload sketches are partially merged across this many tasks before the final single-task merge.
_MERGE_BUCKETS = 64


def approx_distinct_presses(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRACT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct presses and active kiosks per site and week, with totals.

    The weekly HyperLogLog sketches are written to the `weekly_sketches` table in `work_dir`.
    """
    work_dir = work_dir or create_scratch_folder(spark, "sketches")
    # Keys are hashed first because the sketch would skip an empty string.
    kiosk_hash = "IF(kiosk_key IS NULL, NULL, xxhash64(kiosk_key))"
    sketch_aggs = aliased_columns(
        messages="count(*)",
        presses=f"hll_sketch_agg(xxhash64({', '.join(EVENT_KEY)}), {_HLL_BITS})",
        kiosks=f"hll_sketch_agg({kiosk_hash}, {_HLL_BITS})",
    )
    week_start = aliased_columns(week_start=utc.week_start("time_at"))
    weekly_df = (
        valid_events(spark, source, rules)
        .groupBy("site", *week_start)
        .agg(*sketch_aggs)
    )
    return estimate_distinct_totals(publish(weekly_df, f"{work_dir}/weekly_sketches"))


def estimate_distinct_totals(weekly_sketches_df: DataFrame) -> DataFrame:
    """Merge sketches from any runs into estimates per site and week, per site and overall."""
    measures = aliased_columns(
        messages="sum(messages)",
        presses="hll_sketch_estimate(hll_union_agg(presses))",
        kiosks="hll_sketch_estimate(hll_union_agg(kiosks))",
    )
    return weekly_sketches_df.rollup("site", "week_start").agg(*measures)


def approx_delay_quantiles(
    spark: SparkSession, source: Source, rules: Rules = EXTRACT_RULES
) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery delay per site and week of arrival.

    The KLL sketch retains integer input values, so each estimate is an observed delay.
    """
    quantiles = {
        f"p{percentile}_us": f"kll_sketch_get_quantile_bigint(delays, {percentile / 100}D)"
        for percentile in (50, 90, 99)
    }
    return (
        valid_events(spark, source, rules)
        .filter("received_at IS NOT NULL")
        .groupBy("site", *aliased_columns(week_start=utc.week_start("received_at")))
        .agg(
            *aliased_columns(
                messages="count(*)",
                delays=f"kll_sketch_agg_bigint({DELAY_US}, {_KLL_SIZE})",
            )
        )
        .select("site", "week_start", "messages", *aliased_columns(**quantiles))
    )


def approx_frequent_payloads(
    spark: SparkSession, source: Source, share: float = 0.0015
) -> DataFrame:
    """Find payloads estimated to make up at least `share` of the feed, using bounded memory.

    The sketch grows as `share` decreases. A share that would exceed Spark's maximum sketch size
    raises ValueError.
    """
    if not _TRACKED_ITEMS_MULTIPLIER / _MAX_SKETCH_SIZE <= share <= 1:
        raise ValueError(
            f"the share must be from {_TRACKED_ITEMS_MULTIPLIER / _MAX_SKETCH_SIZE} to 1"
        )
    max_items_tracked = round(_TRACKED_ITEMS_MULTIPLIER / share)
    payload_key = "concat(sha2(payload, 256), ' ', octet_length(payload))"
    sketch_expr = f"approx_top_k_accumulate({payload_key}, {max_items_tracked})"
    partial_aggs = aliased_columns(n="count(*)", counts=sketch_expr)
    final_aggs = aliased_columns(
        total_rows="sum(n)", counts=f"approx_top_k_combine(counts, {max_items_tracked})"
    )
    top_k = math.ceil(2 / share)
    return (
        read_messages(spark, source)
        .filter("payload IS NOT NULL")
        .selectExpr("payload", f"spark_partition_id() % {_MERGE_BUCKETS} AS lane")
        .groupBy("lane")
        .agg(*partial_aggs)
        .groupBy(*aliased_columns(whole_feed="true"))
        .agg(*final_aggs)
        .selectExpr("total_rows", f"inline(approx_top_k_estimate(counts, {top_k}))")
        .filter(f"count >= {share} * total_rows")
        .selectExpr(
            "split_part(item, ' ', 1) AS payload_sha256",
            "bigint(split_part(item, ' ', 2)) AS payload_bytes",
            "count AS estimated_rows",
            "total_rows",
        )
    )


def approx_already_stored(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Check staged ratings against a Bloom filter of stored ratings.

    There are no false negatives, so only possible matches need checking against the history.
    The filter is written to the `stored_ratings_filter` table in `work_dir` for later loads.
    """
    tables = open_tables(spark, source)
    work_dir = work_dir or create_scratch_folder(spark, "sketches")
    key_columns = RATING.natural_key
    bloom_filter = BloomFilter.build(
        tables.read(RATING.stored).filter("time_at IS NOT NULL"), key_columns
    )
    saved_filter = BloomFilter.from_blocks(
        publish(bloom_filter.blocks, f"{work_dir}/stored_ratings_filter"), key_columns
    )
    staged_df = tables.read(RATING.staging).select(*key_columns).dropna().distinct()
    return saved_filter.screen(staged_df, "maybe_stored")
