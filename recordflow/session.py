"""Spark session configuration and shared scratch storage. The caller's session configuration is preserved."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from recordflow.storage import join_path, resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with its views and functions and apply `settings`. Return `spark` itself if they already match."""
    if all(spark.conf.get(key, None) == value for key, value in settings.items()):
        return spark
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def create_job_session(spark: SparkSession) -> SparkSession:
    """Return a session tuned for drop folder ingestion and streaming. User-defined settings take precedence."""
    defaults = {
        # By default, Spark launches one listing task per matched file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # Parsing text costs far more per byte than Spark assumes. The defaults cause skew: one task parses a large
        # upload, while hundreds of others each parse a few small ones and write a tiny output file.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.files.maxPartitionBytes": "32m",
        # Cap the partition count so that very large inputs produce larger tasks instead of more tasks.
        "spark.sql.files.maxPartitionNum": "200000",
        # Use RocksDB because the event IDs held in state outgrow the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return clone_session(
        spark, {key: spark.conf.get(key, value) for key, value in defaults.items()}
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new location in the shared folder that `spark.checkpoint.dir` names."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return join_path(checkpoint_dir, "recordflow", f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it on exit."""
    location = new_scratch_path(spark, purpose)
    try:
        yield location
    finally:
        file_system, path = resolve_hadoop_path(spark, location)
        file_system.delete(path, True)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run an independent Spark job per item in a thread pool, so that small jobs don't leave the cluster idle.

    Jobs inherit the caller's job group and scheduler pool. Pending jobs are cancelled when a failure is raised.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
