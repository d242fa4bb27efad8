from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from recordflow.llm import queries
from recordflow.llm.collision_index import CollisionIndex
from recordflow.llm.neighbours import nearest_neighbours
from tests.support import assert_same_rows, data_dir, database, make_df

SCHEMA = "vec_id long, embedding array<float>, score string, shard string"


def table(spark, rows):
    return make_df(spark, [(*row, "extra", "extra") for row in rows], SCHEMA)


def brute_force_knn(ids, vectors, query_index, k):
    order = np.lexsort((ids, -(vectors * vectors[query_index]).sum(axis=1)))
    return ids[order[order != query_index][:k]]


def generate_vectors(shape: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6_000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return {
        "sphere": vectors,
        "clusters": vectors[np.arange(6_000) % 47] + 0.3 * vectors,
        "mixed lengths": vectors * rng.lognormal(size=(6_000, 1)),
        "plane": vectors[:, :2],
    }[shape]


@pytest.mark.parametrize("shape", ["sphere", "clusters", "mixed lengths", "plane"])
def test_index_has_high_recall_with_few_verified_candidates(shape):
    vectors = generate_vectors(shape)
    ids = np.arange(len(vectors))
    index = CollisionIndex(ids, vectors, recall=0.9, seed=0)
    results = index.search(ids[::20], vectors[::20], 20)
    recalls = [
        np.isin(brute_force_knn(ids, vectors, query_id, 20), hit_ids).mean()
        for query_id, (hit_ids, _) in zip(ids[::20], results)
    ]
    assert np.mean(recalls) >= 0.95
    assert shape == "mixed lengths" or index.verified < 0.15 * len(results) * len(
        vectors
    )


def test_breaks_ties_by_id_across_shards_and_blocks(spark):
    vectors = generate_vectors("sphere")[:300].astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), k=4, part_values=3_000
    )
    duplicate_ids = range(0, 300, 3)
    expected = [
        (query_id, *hit)
        for query_id in duplicate_ids
        for hit in enumerate([id_ for id_ in duplicate_ids if id_ != query_id][:4], 1)
    ]
    assert_same_rows(neighbours_df.drop("score"), expected)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 0.5]),
        (3, [1.0, 1.0, 1.0]),
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    expected = [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
        (1, 1, 0, -2.0),
        (1, 2, 2, -5.5),
        (2, 1, 0, 3.0),
        (2, 2, 1, -5.5),
    ]
    assert_same_rows(nearest_neighbours(vectors_df, vectors_df), expected)
    assert nearest_neighbours(table(spark, []), vectors_df).collect() == []
    assert nearest_neighbours(vectors_df, table(spark, [])).collect() == []


def test_neighbours_query_has_exact_scores_and_at_least_90_percent_recall(spark):
    folder = data_dir("sf0.1")
    ids, vectors = map(
        np.array,
        zip(
            *database(folder).sql("SELECT vec_id, embedding FROM embeddings").fetchall()
        ),
    )
    index_by_id = {id_: index for index, id_ in enumerate(ids)}
    hits_by_query = defaultdict(list)
    for row in sorted(queries.embedding_neighbours(spark, folder).collect()):
        hits_by_query[row.query_id].append(row.vec_id)
        assert row.rank == len(hits_by_query[row.query_id])
        assert row.score == pytest.approx(
            vectors[index_by_id[row.query_id]] @ vectors[index_by_id[row.vec_id]],
            abs=1e-14,
        )
    assert {
        query_id: len(hit_ids) for query_id, hit_ids in hits_by_query.items()
    } == dict.fromkeys(ids[ids % 20 == 0], 20)
    assert (
        np.mean(
            [
                np.isin(
                    brute_force_knn(ids, vectors, index_by_id[query_id], 20), hit_ids
                )
                for query_id, hit_ids in hits_by_query.items()
            ]
        )
        >= 0.9
    )
