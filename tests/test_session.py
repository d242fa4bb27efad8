from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from recordflow.frames import (
    MAX_CACHE_BYTES_KEY,
    cached,
    cache_or_materialize,
    materialize,
    cache_if_small,
    temporary_table,
)
from recordflow.functions.times import seconds_between, to_instant, to_utc_time
from recordflow.session import (
    clone_session,
    create_job_session,
    overridden,
    new_scratch_path,
    run_concurrently,
)
from tests.support import make_df, march_datetime

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_temporary_table_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialize(spark.range(3), "test")
    paths_before = set(checkpoint_dir.glob("*/*"))
    with pytest.raises(KeyError), temporary_table(spark.range(3), "test") as temp_df:
        assert temp_df.count() == 3
        raise KeyError
    assert set(checkpoint_dir.glob("*/*")) == paths_before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_job_session_inherits_caller_config_without_modifying_it(spark):
    assert create_job_session(spark).conf.get(LISTING_PARALLELISM_KEY) == str(
        spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(LISTING_PARALLELISM_KEY, None) is None
    assert (
        create_job_session(
            clone_session(spark, {LISTING_PARALLELISM_KEY: "3"})
        ).conf.get(LISTING_PARALLELISM_KEY)
        == "3"
    )


def test_overridden_settings_are_restored(spark):
    with overridden(
        spark, {LISTING_PARALLELISM_KEY: "3", "spark.sql.shuffle.partitions": "3"}
    ):
        assert spark.conf.get(LISTING_PARALLELISM_KEY) == "3"
    assert (
        spark.conf.get(LISTING_PARALLELISM_KEY, None),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (None, "8")


def test_cached_does_not_unpersist_already_cached_input(spark):
    with cached(spark.range(7)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_cache_if_small_respects_size_limit(spark):
    limited_session = clone_session(spark, {MAX_CACHE_BYTES_KEY: "1000"})
    with cache_if_small(limited_session.range(10)) as small_df, cache_if_small(
        limited_session.range(1000)
    ) as large_df, cache_if_small(spark.range(10**13)) as huge_df:
        assert [df.storageLevel.useMemory for df in (small_df, large_df, huge_df)] == [
            True,
            False,
            False,
        ]


def test_input_over_size_limit_is_materialized_instead_of_cached(spark):
    limited_session = clone_session(spark, {MAX_CACHE_BYTES_KEY: "1000"})
    with cache_or_materialize(
        limited_session.range(10), "test"
    ) as small_df, cache_or_materialize(
        limited_session.range(1000), "test"
    ) as large_df:
        assert small_df.storageLevel.useMemory and not small_df.inputFiles()
        assert (
            not large_df.storageLevel.useMemory
            and large_df.inputFiles()
            and large_df.count() == 1000
        )


def test_concurrent_jobs_inherit_caller_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        groups = run_concurrently(
            spark, lambda _item: context.getLocalProperty("spark.jobGroup.id"), [1, 2]
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert groups == ["nightly"] * 2


def test_time_functions_ignore_session_dst_transitions(spark):
    timestamps_df = make_df(
        spark,
        [(march_datetime(9, 1, 30), march_datetime(9, 2, 30, 0, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    elapsed_seconds, round_trip = timestamps_df.select(
        seconds_between(F.col("a"), F.col("b")), to_utc_time(to_instant(F.col("b")))
    ).first()
    assert (str(elapsed_seconds), round_trip) == (
        "3600.000001",
        march_datetime(9, 2, 30, 0, 1),
    )
