"""Land the raw feed unmodified, so that it can be replayed after broker retention expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gallerypulse.operators.validation import drop_broker_errors
from gallerypulse.runtime import create_scratch_folder
from gallerypulse.schema import KIOSK_MESSAGES
from gallerypulse.sources.feed import Feed, FolderFeed
from gallerypulse.sources.tables import DataFolder


def build_landing_writer(feed: Feed, target: DataFolder) -> DataStreamWriter:
    """Build a stream writer for the target's `kiosk_messages` table, excluding broker errors.

    Spark's file sink logs each batch's files, so writes are exactly-once even on batch retries.
    """
    return (
        drop_broker_errors(feed.stream())
        .writeStream.format("parquet")
        .option("path", target.path_of(KIOSK_MESSAGES))
        .option("checkpointLocation", f"{target.path}/landing_position")
    )


def stream_source(
    spark: SparkSession, source: str, work_dir: str | None = None
) -> DataFrame:
    """Land a data folder's feed in `work_dir` and return message metadata with payload hashes."""
    target = DataFolder(spark, work_dir or create_scratch_folder(spark, "landing"))
    writer = build_landing_writer(FolderFeed.of_extract(spark, source), target)
    writer.trigger(availableNow=True).start().awaitTermination()
    return target.read(KIOSK_MESSAGES).selectExpr(
        "message_id",
        "kiosk_key",
        "received_at",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_sha256",
    )
