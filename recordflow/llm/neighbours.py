"""Approximate nearest neighbour search by inner product, using one collision-counting index per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.collision_index import CollisionIndex
from recordflow.llm.tasks import ddl_to_arrow_schema, prepare_workers, to_batch
from recordflow.llm.words import run_start_mask

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_MAX_ROWS_PER_PART = 2**15


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.9,
    part_values: int = 2**21,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top `k` matches: `query_id`, 1-based `rank`, `vec_id` and the exact inner product `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each vector is indexed in one shard, and each
    query block is searched against every shard. A shard or block holds about `part_values` vector elements. Rows are
    hash-partitioned by id, so duplicate vectors spread evenly. Each true neighbour is found with probability at least
    `recall`.

    A query never matches its own id, and ties go to the smaller id. If there are fewer than `k` candidates, all are
    returned. Candidates must have the query's dimension. Rows are skipped if their id is null, or their vector is null,
    empty or zero, or has a null or non-finite element. Rows that share an id are deduplicated deterministically.
    """
    if k < 1 or not 0 < recall < 1:
        raise ValueError("k must be positive, and recall between 0 and 1")
    prepare_workers(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    valid_queries = _filter_valid_vectors(queries)
    schema = ddl_to_arrow_schema(_NEIGHBOUR_SCHEMA)
    num_shards = _compute_partition_count(vectors, part_values)
    num_blocks = _compute_partition_count(queries, part_values)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return schema.empty_table()
        query_ids, query_vectors = _to_ids_and_matrix(block)
        ids, scores = zip(
            *CollisionIndex(*_to_ids_and_matrix(shard), recall, seed).search(
                query_ids, query_vectors, k
            )
        )
        columns = (
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        )
        return pa.Table.from_batches([to_batch(columns, schema)])

    group_keys = ("dimensions", "block", "shard")
    grouped_queries = _partition_and_replicate(
        valid_queries, "block", num_blocks, "shard", num_shards
    ).groupBy(*group_keys)
    grouped_vectors = _partition_and_replicate(
        valid_vectors, "shard", num_shards, "block", num_blocks
    ).groupBy(*group_keys)
    candidates = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_shard, _NEIGHBOUR_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity and nulls first.
    max_abs = F.greatest(
        F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))
    )
    has_no_nulls = F.get(F.sort_array("embedding"), 0).isNotNull()
    is_valid = (
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return df.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _compute_partition_count(df: DataFrame, part_values: int) -> int:
    num_vectors, num_values = df.agg(
        F.count("embedding"), F.sum(F.array_size("embedding"))
    ).first()
    return max(num_vectors // _MAX_ROWS_PER_PART, (num_values or 0) // part_values) + 1


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition rows by id, and replicate each row for every partition on the other side of the cogroup."""
    return df.select(
        F.col("vec_id").alias("id"),
        F.col("embedding").alias("vector"),
        F.xxhash64("embedding").alias("lot"),
        F.array_size("embedding").alias("dimensions"),
        F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_table = table.sort_by([("id", "ascending"), ("lot", "ascending")])
    ids = sorted_table["id"].to_numpy()
    matrix = (
        sorted_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ids), -1)
    )
    is_first = run_start_mask(ids)
    return ids[is_first], matrix[is_first].astype(np.float64)
