"""Build verified clusters of similar texts from LSH band collisions, without enumerating the pairs in each bucket.

1. Texts with identical shingle sets are linked directly and deduplicated to one representative.
2. Buckets are merged into candidate groups, each keyed by its hub: the member with the most collisions. A text is then
   shuffled once per hub instead of once per band.
3. A task compares the full shingle sets in a group and emits only the edges needed to span its clusters. An oversized
   group is split into blocks that each include the hub, which connects many near-duplicates in linear time.
4. If an oversized group still has multiple clusters, members outside the largest cluster are compared against every
   block. Each pair of blocks forms a tile.

A candidate pair is skipped only if its texts are already connected or provably below the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinsift.llm.arrays import Ragged, union_components
from twinsift.llm.batches import map_text_batches, iter_text_batches
from twinsift.llm.groups import map_groups, with_group_aggregates
from twinsift.llm.minhash import MinHashConfig
from twinsift.llm.set_overlaps import find_similar_pairs
from twinsift.operators.graphs import connected_components
from twinsift.operators.joins import broadcast_if_small, null_safe_lookup
from twinsift.sources.scratch import written

BLOCK_MEMBERS = 128

# When estimating block load, this many shingles count as one additional member.
_SHINGLES_PER_MEMBER = 1024
# Tiling replicates each text once per block, so tile blocks are larger by this factor.
_TILE_SCALE = 4
# Above this block count, blocks grow up to the tile size, leaving fewer members outside the largest cluster.
_SMALL_BLOCKS = 16
# With at least this many blocks outside the largest cluster, counting shingles is cheaper than replicating into tiles.
_BLOCKS_WORTH_PRUNING = 6


def cluster_sets(
    sketches: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: MinHashConfig,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return each ``id`` connected to a smaller id, with the minimum id of its connected component as ``root``.

    ``sketches`` is a materialised table with ids of any orderable type and the ``SKETCH_FIELDS``. Null ids and empty
    sets never match. ``fetch_texts`` adds the ``text`` column to a DataFrame of ids. ``block_members`` limits the work
    per task; all candidate pairs are covered regardless of its value.
    """
    distinct, duplicate_edges = _deduplicate_sets(
        sketches.where("size > 0 AND id IS NOT NULL")
    )
    load_expr = f"least((1 + size / {_SHINGLES_PER_MEMBER}) / {block_members}, {_TILE_SCALE}) AS load"
    set_stats = distinct.selectExpr("address", "first AS id", "size", load_expr)
    members = written(
        null_safe_lookup(_group_lsh_buckets(distinct), set_stats, ["address"], "inner")
    )
    texts = written(fetch_texts(members.select("id").distinct()))
    oversized_groups = _find_oversized_groups(members)

    block_edges = _verified_links(
        _assign_blocks(members, oversized_groups), texts, similarity
    )
    roots = connected_components(block_edges.unionByName(duplicate_edges)).toDF(
        "id", "root"
    )
    if oversized_groups.isEmpty():
        return roots

    root = F.coalesce("root", "id")
    oversized_members = null_safe_lookup(
        null_safe_lookup(members, oversized_groups, ["hub"], "left_semi"), roots, ["id"]
    )
    tiles = _assign_tiles(
        written(
            oversized_members.withColumns({"root": root, "cluster": F.xxhash64(root)})
        ),
        texts,
        similarity,
    )
    if tiles is None:
        return roots
    merged_roots = connected_components(_verified_links(tiles, texts, similarity))
    remapped = null_safe_lookup(roots, merged_roots.toDF("root", "lower"), ["root"])
    return remapped.selectExpr("id", "coalesce(lower, root) AS root").union(
        merged_roots
    )


def _deduplicate_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct set, with its minimum id as ``first``, and edges from duplicates to that id."""
    set_key = ["address", "check", "size"]
    min_id = F.min("id").alias("first")
    distinct = written(
        sketches.groupBy(*set_key, "bands").agg(min_id, F.count("*").alias("copies"))
    )
    duplicates = broadcast_if_small(
        distinct.where("copies > 1").select(*set_key, "first")
    )
    return distinct, null_safe_lookup(
        sketches, duplicates, set_key, "inner"
    ).selectExpr("id AS a", "first AS b")


def _group_lsh_buckets(distinct: DataFrame) -> DataFrame:
    """Map each colliding ``address`` to one or more ``hub`` values, so that all members of a bucket share a hub.

    Buckets with the same minimum address are grouped together. Their hub is the member with the most collisions.
    """
    buckets = distinct.select("address", F.explode("bands").alias("bucket"))
    collision_counts = written(
        with_group_aggregates(
            buckets, ["bucket"], lowest=F.min("address"), sets=F.count("*")
        )
        .where("sets > 1")
        .repartition("address")
        .groupBy("address", "lowest")
        .agg(F.expr("sum(sets - 1) AS collisions"))
        .withColumn(
            "collisions", F.sum("collisions").over(Window.partitionBy("address"))
        )
    )
    hubs = collision_counts.groupBy("lowest").agg(
        F.expr("max(struct(collisions, address)).address AS hub")
    )
    return (
        null_safe_lookup(collision_counts, hubs, ["lowest"], "inner")
        .select("hub", "address")
        .distinct()
    )


def _find_oversized_groups(members: DataFrame) -> DataFrame:
    """Return the hubs whose groups need more than one block, with the block count as ``blocks``."""
    num_blocks_expr = f"ceil(greatest(least(sum(load), {_SMALL_BLOCKS}, count(*) - 1), sum(load) / {2 * _TILE_SCALE}))"
    return written(
        members.groupBy("hub")
        .agg(F.expr(f"{num_blocks_expr} AS blocks"))
        .where("blocks > 1")
    )


def _assign_blocks(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    """Assign each member to a block (the ``tile`` column), replicating the hub to every block in its group."""
    tile_expr = "explode(if(address = hub, sequence(0L, blocks - 1), array(pmod(address, blocks)))) AS tile"
    return (
        null_safe_lookup(members, oversized_groups, ["hub"])
        .fillna({"blocks": 1})
        .selectExpr("hub", tile_expr, "id", "id AS root")
    )


def _assign_tiles(
    crowded: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame | None:
    """Replicate the members of oversized groups to each ``tile`` needed for cross-cluster comparison.

    Return None if every group already consists of a single cluster.
    """
    group_stats = _summarize_multi_cluster_groups(crowded)
    if group_stats.isEmpty():
        return None
    groups_to_prune = group_stats.where(f"outer_blocks >= {_BLOCKS_WORTH_PRUNING}")
    if not groups_to_prune.isEmpty():
        pruned = _prune_unlinkable_members(
            written(null_safe_lookup(crowded, groups_to_prune, ["hub"], "left_semi")),
            texts,
            similarity,
        )
        crowded = written(
            null_safe_lookup(
                crowded, groups_to_prune, ["hub"], "left_anti"
            ).unionByName(pruned)
        )
        group_stats = _summarize_multi_cluster_groups(crowded)

    # Members outside the largest cluster fill the first blocks, which are paired with every block. The largest
    # cluster is already connected, so its blocks do not need to be compared with each other.
    return (
        null_safe_lookup(crowded, group_stats, ["hub"], "inner")
        .selectExpr(
            "*",
            "if(cluster = largest, outer_blocks + pmod(address, inner_blocks), pmod(address, outer_blocks)) AS own",
            "explode(sequence(0L, outer_blocks + if(cluster = largest, 0, inner_blocks) - 1)) AS other",
        )
        .selectExpr(
            "hub",
            "greatest(own, other) * outer_blocks + least(own, other) AS tile",
            "id",
            "root",
        )
    )


def _summarize_multi_cluster_groups(crowded: DataFrame) -> DataFrame:
    """Return each multi-cluster group's ``largest`` cluster and the block counts inside and outside that cluster."""
    cluster_loads = crowded.groupBy("hub", "cluster").agg(
        F.expr(f"sum(load) / {_TILE_SCALE} AS load")
    )
    return written(
        cluster_loads.groupBy("hub")
        .agg(
            F.max_by("cluster", "load").alias("largest"),
            F.expr("ceil(max(load)) AS inner_blocks"),
            F.expr("ceil(sum(load) - max(load)) AS outer_blocks"),
        )
        .where("outer_blocks > 0")
    )


def _prune_unlinkable_members(
    crowded: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Drop members that share too few shingles with other clusters to match even the smallest set in their group.

    This eliminates, in linear time, large groups of dissimilar texts that collide only because of a shared template.
    """
    numerator, denominator = similarity.exact_threshold.as_integer_ratio()

    def list_shingles(batch: Ragged) -> pa.Array:
        sets = similarity.sets_of(batch)
        return Ragged(sets.values.view(np.int64), sets.offsets).as_lists()

    member_texts = null_safe_lookup(
        crowded.select("id", "cluster").distinct(), texts, ["id"], "inner"
    )
    shingles = member_texts.withColumn(
        "shingle", F.explode(map_text_batches(list_shingles, "text", "array<long>"))
    ).drop("text")
    shingle_stats = with_group_aggregates(
        written(shingles), ["shingle"], low=F.min("cluster"), high=F.max("cluster")
    )
    shared_counts = (
        shingle_stats.where("low < high")
        .groupBy("id")
        .agg(F.count("*").alias("shared"))
    )
    min_sizes = crowded.groupBy("hub").agg(F.min("size").alias("smallest"))
    member_stats = null_safe_lookup(
        null_safe_lookup(crowded, min_sizes, ["hub"]), shared_counts, ["id"], "inner"
    )
    can_match = f"shared * {denominator} >= (size + greatest(smallest - shared, 0)) * {numerator}"
    return member_stats.where(can_match).select(crowded.columns)


def _verified_links(
    tiles: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return edges ``(a, b)`` from each text's current ``root`` to the minimum root of its cluster within a tile."""

    def link_tiles(
        members: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        sets = Ragged.joined(
            map(similarity.sets_of, iter_text_batches(members["text"]))
        )
        root_indices = np.arange(len(members))
        threshold = similarity.exact_threshold
        for start, end in pairwise(offsets):
            root_indices[start:end] = start + union_components(
                np.arange(end - start),
                *find_similar_pairs(sets.rows(start, end), threshold),
            )
        yield pa.record_batch(
            {"a": members["root"], "b": members["root"].take(root_indices)}
        )

    members = null_safe_lookup(
        texts, broadcast_if_small(written(tiles)), ["id"], "inner"
    ).drop("id")
    schema = tiles.selectExpr("root AS a", "root AS b").schema
    return map_groups(
        members, ["hub", "tile"], link_tiles, schema, order=["root"]
    ).where("a != b")
