"""Group near-duplicate documents using an exact n-gram Jaccard self-join.

Identical shingle sets are deduplicated first, and the distinct sets are blocked by prefix. Large blocks are split into
hash buckets of bounded weight ("lanes"). Each join group of one or two lanes (a "tile") is self-joined with a signature
tree. A tile emits at most one edge per document instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.frames import materialize, temporary_table
from recordflow.llm.components import connected_components, union_components
from recordflow.llm.documents import row_key, text_or_empty, anti_join_by_key
from recordflow.llm.prefix_blocks import (
    Similarity,
    compute_blocking_keys,
    build_set_profiles,
)
from recordflow.llm.sieve import apply_bloom_filter
from recordflow.llm.signature_tree import SignatureTree
from recordflow.llm.tasks import Columns, map_groups
from recordflow.llm.words import Shingles, distinct_by_text
from recordflow.operators.skew import lookup

# Added to a set's size, so that a lane's weight also bounds its number of sets.
_BASE_SET_WEIGHT = 256
_EDGE_SCHEMA = "`left` long, `right` long"

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
_PairAggregator = Callable[[pa.Table, _Pairs], Columns]


def similar_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = False,
    lane_weight: int = 2**19,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for each row.

    A large group of near duplicates takes linear work, since lanes that are already connected aren't compared.
    `count_links` adds `n_links`, the number of other rows similar to each row, which requires comparing all lane pairs
    in a block. `lane_weight` is the approximate number of shingles per lane and doesn't affect the result.

    A null or blank text has no shingles and no edges. A row with a null id has no edges and a null component. Rows that
    share an id keep their own `n_shingles`, but form a single graph node. Other columns are ignored.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    with ExitStack() as stack:

        def stage_table(df: DataFrame, purpose: str) -> DataFrame:
            return stack.enter_context(temporary_table(df, purpose))

        def run_tile_join(
            tiles: DataFrame, report: _PairAggregator, ddl: str
        ) -> DataFrame:
            return _join_tiles(
                texts, similarity, stage_table(tiles, "tiles"), report, ddl
            )

        profiles = stage_table(
            build_set_profiles(texts, similarity), "shingle-sets"
        ).select("*", "key.*")
        eligible = profiles.filter((F.col("size") > 0) & F.col("doc_id").isNotNull())
        deduplicated = eligible.groupBy("digest", "size").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
        sets = stage_table(deduplicated, "distinct-sets").select("*", "key.*")
        members = _build_block_members(
            stage_table(
                sets.join(compute_blocking_keys(eligible), "content"), "anchored-sets"
            ),
            lane_weight,
        )

        canonical_ids = sets.filter(F.col("copies") > 1).select(
            "digest", F.col("doc_id").alias("right")
        )
        duplicates = lookup(
            eligible.select("digest", F.col("doc_id").alias("left")),
            canonical_ids,
            ["digest"],
            "inner",
        )
        edges = run_tile_join(
            _build_spanning_tiles(members), _build_spanning_forest, _EDGE_SCHEMA
        ).unionByName(duplicates.drop("digest"))
        components = connected_components(edges)
        if not (large_block_members := members.filter(F.col("lanes") > 2)).isEmpty():
            extra_edges = run_tile_join(
                _build_remaining_tiles(large_block_members, components, lane_weight),
                _build_spanning_forest,
                _EDGE_SCHEMA,
            )
            components = connected_components(extra_edges.union(components))

        groups = profiles.join(components.toDF("doc_id", "component"), "doc_id", "left")
        columns = [
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
        ]
        if count_links:
            match_counts = run_tile_join(
                _build_all_pairs_tiles(members),
                _count_similar_rows,
                "digest binary, n long",
            )
            totals = (
                match_counts.union(sets.select("digest", F.col("copies") - 1))
                .groupBy("digest")
                .agg(F.sum("n"))
            )
            groups = lookup(groups, totals.toDF("digest", "n"), ["digest"])
            columns.append(
                F.coalesce(
                    F.when(F.col("doc_id").isNotNull(), F.col("n")), F.lit(0)
                ).alias("n_links")
            )
        return materialize(groups.select(*columns), "similar-groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Rows with a null id are all kept."""
    groups = similar_groups(docs, similarity).filter(F.col("doc_id").isNotNull())
    id_counts = groups.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("leads")
    ).count()
    unique_docs = anti_join_by_key(
        docs,
        F.col("doc_id"),
        id_counts.filter(~F.col("leads") | (F.col("count") > 1)).select("doc_id"),
    )
    tied_ids = id_counts.filter(F.col("leads") & (F.col("count") > 1))
    if tied_ids.isEmpty():
        return unique_docs
    candidates = docs.select(
        "doc_id", F.xxhash64("text").alias("lot"), F.struct("*").alias("row")
    )
    resolved_ties = (
        candidates.join(tied_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by("row", "lot").alias("row"))
    )
    return unique_docs.union(resolved_ties.select("row.*"))


def _compute_lane_count(weight: Column, set_count: Column, lane_weight: int) -> Column:
    return F.least(F.ceil(weight / lane_weight), set_count)


def _assign_lane(lane_count_col: str) -> Column:
    return F.pmod(F.xxhash64("digest"), F.col(lane_count_col))


def _build_block_members(keyed_sets: DataFrame, lane_weight: int) -> DataFrame:
    """Return one row per set and block, with the block's lane count in `lanes`. Singleton blocks are dropped."""
    exploded = keyed_sets.withColumns(
        {"weight": F.col("size") + _BASE_SET_WEIGHT, "anchor": F.explode("anchors")}
    )
    lane_count = _compute_lane_count(F.sum("weight"), F.count("*"), lane_weight)
    blocks = exploded.groupBy("anchor").agg(
        F.count("*").alias("sets"), lane_count.alias("lanes")
    )
    return lookup(
        exploded, blocks.filter(F.col("sets") > 1).drop("sets"), ["anchor"], "inner"
    )


def _build_spanning_tiles(members: DataFrame) -> DataFrame:
    """Assign lanes `n` and `n // 2` to tile `n`. This spans all lanes and covers every pair in a two-lane block."""
    lane = _assign_lane("lanes")
    tiles = F.explode(F.array_distinct(F.array(lane, 2 * lane, 2 * lane + 1)))
    return (
        members.withColumn("tile", tiles)
        .filter(F.col("tile") < F.col("lanes"))
        .select("anchor", "tile", "key")
    )


def _pair_lanes(members: DataFrame, lane: Column, partners: Column) -> DataFrame:
    """Replicate each member to the tiles that pair its lane with each of the first `partners` lanes."""
    paired = members.withColumn("lane", lane).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), partners - 1))
    )
    tile = F.struct(
        F.least("lane", "partner").alias("low"),
        F.greatest("lane", "partner").alias("high"),
    )
    return paired.withColumn("tile", tile)


def _build_all_pairs_tiles(members: DataFrame) -> DataFrame:
    tiles = _pair_lanes(members, _assign_lane("lanes"), F.col("lanes"))
    return tiles.select("anchor", "tile", "key", "lane", "digest", "copies", "anchors")


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, lane_weight: int
) -> DataFrame:
    """Build tiles that cover all pairs in a block, except those within its largest component by weight."""
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    component_stats = labelled.groupBy("anchor", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("sets")
    )
    largest = F.max(F.struct("weight", "sets", "component"))
    layouts = component_stats.groupBy("anchor").agg(
        largest["component"].alias("main"),
        _compute_lane_count(largest["weight"], largest["sets"], lane_weight).alias(
            "settled"
        ),
        _compute_lane_count(
            F.sum("weight") - largest["weight"],
            F.sum("sets") - largest["sets"],
            lane_weight,
        ).alias("open"),
    )
    in_largest = F.col("component") == F.col("main")
    return _pair_lanes(
        lookup(labelled, layouts.filter(F.col("open") > 0), ["anchor"], "inner"),
        lane=F.when(in_largest, F.col("open") + _assign_lane("settled")).otherwise(
            _assign_lane("open")
        ),
        partners=F.col("open") + F.when(in_largest, 0).otherwise(F.col("settled")),
    ).select("anchor", "tile", "key")


def _join_tiles(
    texts: DataFrame,
    similarity: Similarity,
    tiles: DataFrame,
    report: _PairAggregator,
    ddl: str,
) -> DataFrame:
    """Join tiles to their texts, find the similar pairs in each tile, and aggregate the pairs with `report`."""

    def process_tile(tile: pa.Table) -> Columns:
        hashes, _, counts = Shingles.of(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        sets = distinct_by_text(hashes, counts)
        tree = SignatureTree(np.concatenate(sets), np.array(list(map(len, sets))))
        return report(tile, tree.similar_pairs(similarity.percent))

    candidate_texts = apply_bloom_filter(texts, tiles, "key").dropDuplicates(["key"])
    return map_groups(
        tiles.join(candidate_texts, "key"), ["anchor", "tile"], process_tile, ddl
    )


def _build_spanning_forest(tile: pa.Table, pairs: _Pairs) -> Columns:
    """Link each document to the smallest id in its connected component within the tile.

    The output is independent of row order, so edges from a retried task are consistent with those already fetched.
    """
    doc_ids, nodes = np.unique(
        tile["key"].combine_chunks().field("doc_id"), return_inverse=True
    )
    labels = np.arange(len(doc_ids))
    for left, right in pairs:
        union_components(labels, nodes[left], nodes[right])
    has_parent = doc_ids != doc_ids[labels]
    return doc_ids[has_parent], doc_ids[labels[has_parent]]


def _count_similar_rows(tile: pa.Table, pairs: _Pairs) -> Columns:
    """Count the rows similar to each set. A pair counts only in its first shared block, in its own lane pair's tile."""
    blocking_key = tile["anchor"][0].as_py()
    lanes = tile["tile"][0].as_py()
    lane = tile["lane"].to_numpy()
    copies = tile["copies"].to_numpy()
    earlier_keys = np.array(
        [
            {key for key in keys if key < blocking_key}
            for keys in tile["anchors"].to_pylist()
        ]
    )
    counts = np.zeros(len(tile), np.int64)
    for left, right in pairs:
        should_count = (lane[left] + lane[right] == sum(lanes.values())) & ~(
            earlier_keys[left] & earlier_keys[right]
        ).astype(bool)
        np.add.at(counts, left[should_count], copies[right[should_count]])
        np.add.at(counts, right[should_count], copies[left[should_count]])
    return tile["digest"].combine_chunks().filter(counts > 0), counts[counts > 0]
