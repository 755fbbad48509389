"""Scratch storage, checkpointing and caching helpers that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gallerypulse.sources.files import Location

_FOLDER_LOCK = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None:
                if not sc.master.startswith("local"):
                    raise RuntimeError(
                        "set spark.checkpoint.dir to a folder the cluster shares"
                    )
                checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="gallerypulse-")
                Location(spark, checkpoint_dir).remove_on_exit()
            sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    folder = Location(spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.make_folder()
    folder.remove_on_exit()
    return folder.path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing Parquet to the shared folder and reading it back.

    Use this inside loops. A checkpoint inherits its plan's size estimate, which joins multiply.
    After a dozen iterations the estimate has millions of digits and query planning stalls.
    A Parquet table reports its actual size.
    """
    folder = create_scratch_folder(rows.sparkSession, "step")
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
