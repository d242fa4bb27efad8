from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.llm import jaccard_join, queries
from recordflow.llm.components import connected_components
from recordflow.llm.jaccard_join import drop_near_duplicates, similar_groups
from recordflow.llm.prefix_blocks import Similarity
from recordflow.llm.signature_tree import SignatureTree
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows, database, make_df


def shingles(text, width):
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def meets_jaccard_threshold(left, right, percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def label_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def reference_groups(rows, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    indices_with_id = [i for i, (doc_id, _) in enumerate(rows) if doc_id is not None]
    pairs = [
        (a, b)
        for a, b in combinations(indices_with_id, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], similarity.percent)
    ]
    labels = label_connected_components([(rows[a][0], rows[b][0]) for a, b in pairs])
    link_counts = Counter(i for pair in pairs for i in pair)
    return [
        (doc_id, len(shingle_sets[i]), labels.get(doc_id, doc_id), link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def apply_random_edits(text, num_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["", "x", f"y{seed}"])
    return " ".join(tokens)


def make_near_duplicate_rows():
    """Return near-duplicates above and below the threshold, an edit chain, exact duplicates and a shared passage."""
    base_text = generate_text(1, 90)
    passage = generate_text(2, 40)
    edit_chain = [generate_text(3, 120)]
    for step in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, step))
    texts = [
        *(apply_random_edits(base_text, i % 5, i) for i in range(90)),
        *edit_chain,
        *[base_text.upper()] * 12,
        *(f"{passage} {generate_text(i, i % 14)}" for i in range(40)),
        *(
            "a",
            "A ",
            "a b",
            "a b c",
            "a b c a b c a b",
            "b c a b c a b c",
            "ÉCOLE",
            "école",
        ),
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, base_text),
        (9005, base_text),
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=70),
    st.integers(1, 100),
)
def test_signature_tree_pairs_match_brute_force(token_sets, percent):
    tokens = np.array(
        [
            token * 20 + offset
            for token_set in token_sets
            for token in token_set
            for offset in range(20)
        ]
    )
    tree = SignatureTree(
        tokens, np.array([20 * len(token_set) for token_set in token_sets])
    )
    pairs = [
        tuple(sorted(pair))
        for left, right in tree.similar_pairs(percent)
        for pair in zip(left, right)
    ]
    assert sorted(pairs) == [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if meets_jaccard_threshold(token_sets[a], token_sets[b], percent)
    ]


@pytest.mark.parametrize("percent", [1, 10, 50, 80, 90, 100])
def test_prefixes_meet_min_overlap_when_differing_tokens_sort_first(percent):
    similarity = Similarity(1, percent)
    left_sizes, right_sizes = np.divmod(np.arange(300**2), 300) + np.ones((2, 1), int)
    overlap = -(-percent * (left_sizes + right_sizes) // (100 + percent))
    prefix_overlaps = [
        np.minimum(overlap, similarity.prefix_lengths(size) - (size - overlap))
        for size in (left_sizes, right_sizes)
    ]
    meets_min_overlap = np.minimum(
        *prefix_overlaps
    ) >= similarity.least_shared_in_prefix(left_sizes)
    assert meets_min_overlap[overlap <= np.minimum(left_sizes, right_sizes)].all()


@pytest.mark.parametrize(
    "similarity, lane_weight", [(Similarity(3, 90), 4_000), (Similarity(5, 80), 2**19)]
)
def test_groups_and_link_counts_match_brute_force(spark, similarity, lane_weight):
    groups_df = similar_groups(
        documents(spark, make_near_duplicate_rows()),
        similarity,
        count_links=True,
        lane_weight=lane_weight,
    )
    assert_same_rows(
        groups_df, reference_groups(make_near_duplicate_rows(), similarity)
    )


def test_large_near_duplicate_group_scales_linearly(large_scale, monkeypatch):
    tile_sizes = []
    original_join_tiles = jaccard_join._join_tiles

    def join_tiles_spy(texts, similarity, tiles_df, *args):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("anchor", "tile").count().collect()
        )
        return original_join_tiles(texts, similarity, tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles_spy)
    rows = [(i, f"{generate_text(1, 100)} own{i}") for i in range(600)]
    groups_df = similar_groups(documents(large_scale, rows), lane_weight=7_000)
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert max(tile_sizes) < 80 and sum(tile_sizes) <= 3 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 1, 0)),
        (5, other_text),
        (5, other_text),
        (6, other_text),
        (7, None),
        (8, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduplicated_df,
        [(*rows[i], *CONFLICTING_COLUMN_NAMES) for i in (1, 2, 5, 6, 7)],
    )


def test_empty_input_returns_no_groups(spark):
    assert similar_groups(documents(spark, [])).collect() == []


def test_connected_components_labels_chain_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:100], nodes[1:101]),
        *((nodes[101], leaf) for leaf in nodes[102:260]),
    ]
    edges += zip(nodes[260::2], nodes[261::2])
    edges_df = make_df(spark, edges, "a long, b long").select(
        F.col("a").alias("left"), F.col("b").alias("right")
    )
    assert_same_rows(
        connected_components(edges_df, links_per_task=50),
        label_connected_components(edges).items(),
    )


def test_report_matches_brute_force(spark, sample):
    rows = database(sample).sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [row[:3] for row in reference_groups(rows, Similarity(3, 90))]
    assert_same_rows(queries.ngram_jaccard_join(spark, sample), expected)
