"""Exact set similarity join within regions of Jaccard space, using recursive Voronoi partitioning.

A region is partitioned around pivots sampled from its members, and each member is assigned to the
cell of its nearest pivot. By the triangle inequality, it can match a member of another cell only if
that cell's pivot is at most twice the radius further away. Within that margin, it is replicated to
the higher-numbered cell. Cells are split recursively: by Spark until they fit in a task, then
locally within the task.

Two kinds of skewed region cannot be split this way. Texts that only share a passage are all
equidistant, so they are partitioned by the shingles that are rare among them. A dense cluster of
near-duplicates is divided into blocks, and each pair of blocks is compared with one matrix product.
Matching pairs never leave a task; it returns only link counts and connected components.

A pair can appear in several partitions but must be counted once. To deduplicate pairs, members
carry ``marks``: two members that share a mark are skipped because they are compared elsewhere.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    octet_length,
    pmod,
    posexplode,
    transform,
    when,
    xxhash64,
)

from headwater.llm import ragged
from headwater.llm.corpus import stored
from headwater.llm.shingle_regions import assign_shingle_regions
from headwater.llm.shingles import ShingleSets, JaccardSimilarity
from headwater.llm.tasks import sliced_udf, struct_array
from headwater.operators.checkpoints import MeasuredFrame, measure
from headwater.operators.rows import union_all

SHINGLES_PER_TASK = 1 << 21
_MEMBER_COLUMNS = ["region", "node", "copies", "marks", "shingles"]
# Each member counts as at least this many shingles, which also bounds the matrix sizes in a task.
_MIN_WEIGHT = 1 << 10
_MIN_CAPACITY = 128 * _MIN_WEIGHT
_PIVOTS = 8
_LEAF_SIZE = 32
# Split only if at most this fraction of the candidate pairs remains afterwards.
_SPLIT_RATIO_THRESHOLD = 0.75
_ROUNDING_TOLERANCE = 1e-9


def join_regions(
    members: DataFrame, similarity: JaccardSimilarity, capacity: int = SHINGLES_PER_TASK
) -> DataFrame:
    """Return ``(node, root, links)`` rows for all members that have a match within a region.

    ``members`` has ``region``, ``node``, ``copies``, ``marks`` and sorted, packed ``shingles``; it
    is read several times. A node is connected to each of its roots, and its ``links`` sum to the
    total ``copies`` of its matches. A region is split if it has more than ``capacity`` shingles, or
    more than the average per shuffle partition.
    """

    def join_region(region: pa.Table) -> pa.Table:
        return _join_in_task(region, similarity)

    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    avg_load = (
        int(members.agg(F.sum(_member_weight())).first()[0] or 0) // num_partitions
    )
    capacity = min(capacity, max(avg_load, _MIN_CAPACITY))
    splits = (
        split.select(_MEMBER_COLUMNS)
        for split in _split_oversized_regions(members, similarity, capacity)
    )
    regions = union_all(splits).repartition(num_partitions, "region").groupBy("region")
    return regions.applyInArrow(join_region, "node bigint, root bigint, links bigint")


def voronoi_cells(
    sets: ShingleSets, pivots: ShingleSets, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home cell and a set-by-cell membership matrix that includes replicas."""
    distances = np.stack([sets.distances_to(pivot) for pivot in pivots.each()], axis=1)
    home_cells = distances.argmin(axis=1)
    in_margin = (
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * radius + _ROUNDING_TOLERANCE
    )
    return home_cells, in_margin & (
        np.arange(distances.shape[1]) >= home_cells[:, None]
    )


def _member_weight() -> Column:
    return greatest(octet_length("shingles") / 8, lit(_MIN_WEIGHT))


def _find_oversized_regions(members: DataFrame, capacity: int) -> MeasuredFrame:
    """Return each ``region`` over capacity, with its ``load`` and required number of ``blocks``."""
    num_blocks = least(ceil(2 * col("load") / capacity), "members").alias("blocks")
    return measure(
        members.groupBy("region")
        .agg(F.sum(_member_weight()).alias("load"), count("*").alias("members"))
        .filter((col("load") > capacity) & (col("members") > 2))
        .select("region", "load", num_blocks)
    )


def _assign_blocks(members: DataFrame, oversized: MeasuredFrame) -> DataFrame:
    block = pmod(xxhash64("region", "node"), "blocks")
    return members.join(oversized.join_side, "region").withColumn("block", block)


def _split_oversized_regions(
    members: DataFrame, similarity: JaccardSimilarity, capacity: int
) -> Iterator[DataFrame]:
    unsplittable = []
    while (oversized := _find_oversized_regions(members, capacity)).rows:
        yield members.join(oversized.join_side, "region", "anti")
        placed = stored(
            _with_cells(_assign_blocks(members, oversized), similarity.radius)
        )
        splittable = measure(
            placed.withColumn("cell", explode("cells"))
            .groupBy("region", "cell")
            .agg(F.sum(_member_weight() / col("load")).alias("share"))
            .groupBy("region")
            .agg(expr("sum(share * share) AS pairs_left"))
            .filter(col("pairs_left") <= _SPLIT_RATIO_THRESHOLD)
        )
        unsplittable.append(
            placed.join(splittable.join_side, "region", "anti").select(_MEMBER_COLUMNS)
        )
        members = _in_cells(placed.join(splittable.join_side, "region", "semi"))
    yield members
    if unsplittable:
        members = _split_by_rare_shingles(union_all(unsplittable), similarity)
        oversized = _find_oversized_regions(members, capacity)
        yield members.join(oversized.join_side, "region", "anti")
        yield _in_tiles(_assign_blocks(members, oversized))


def _split_by_rare_shingles(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Split regions with ``assign_shingle_regions``, counting full shingle sets per region."""

    def unpack_shingles(packed: pa.Array) -> pa.Array:
        values, offsets = ragged.unpack(packed, np.int64)
        min_overlap = similarity.least_overlap(np.diff(offsets))
        return struct_array(
            whole=ragged.to_list_array(values, offsets), owed=min_overlap
        )

    unpacked = sliced_udf(unpack_shingles, "whole array<bigint>, owed bigint")(
        "shingles"
    )
    indexed = stored(
        members.withColumn("own", unpacked).selectExpr(
            *_MEMBER_COLUMNS,
            "monotonically_increasing_id() AS row",
            "transform(own.whole, shingle -> xxhash64(region, shingle)) AS pivots",
            "own.owed",
        )
    )
    subregions = transform(
        "regions", lambda key: xxhash64("region", key, lit("shingle"))
    )
    return (
        stored(
            indexed.join(assign_shingle_regions(indexed), "row").select(
                *_MEMBER_COLUMNS[1:], subregions.alias("inner")
            )
        )
        .select("*", posexplode("inner").alias("place", "region"))
        .withColumn("marks", concat("marks", F.slice("inner", 1, "place")))
    )


def _with_cells(members: DataFrame, radius: float) -> DataFrame:
    """Add each member's ``home`` and ``cells``, replicating a region's pivots to all its blocks."""

    def assign_cells(block: pa.Table, pivots: pa.Table) -> pa.Table:
        pivot_sets = ShingleSets.unpack(pivots.sort_by("cell")["pivot"])
        home_cells, membership = voronoi_cells(
            ShingleSets.unpack(block["shingles"]), pivot_sets, radius
        )
        cells = ragged.to_list_array(
            np.nonzero(membership)[1], ragged.lengths_to_offsets(membership.sum(axis=1))
        )
        return block.append_column("home", [home_cells]).append_column("cells", cells)

    member_hash = xxhash64("region", "node")
    pivots = (
        members.groupBy(
            "region", "blocks", pmod(member_hash, lit(_PIVOTS)).alias("cell")
        )
        .agg(min_by("shingles", member_hash).alias("pivot"))
        .selectExpr(
            "region AS owner",
            "explode(sequence(0, blocks - 1)) AS part",
            "cell",
            "pivot",
        )
    )
    cogrouped = members.groupBy("region", "block").cogroup(
        pivots.groupBy("owner", "part")
    )
    schema = f"{members.schema.toDDL()}, home bigint, cells array<bigint>"
    return cogrouped.applyInArrow(assign_cells, schema)


def _in_cells(placed: DataFrame) -> DataFrame:
    cells = placed.withColumn("cell", explode("cells"))
    return _reassign_region(
        cells, xxhash64("region", "cell"), expr("if(cell <> home, 0, NULL)")
    )


def _in_tiles(placed: DataFrame) -> DataFrame:
    tiles = placed.withColumn("other", expr("explode(sequence(0, blocks - 1))"))
    tile_id = xxhash64("region", least("block", "other"), greatest("block", "other"))
    return _reassign_region(tiles, tile_id, nullif("block", "other"))


def _reassign_region(
    members: DataFrame, region: Column, exclusion_key: Column
) -> DataFrame:
    """Move members to a new region where pairs sharing a non-null ``exclusion_key`` are skipped."""
    with_mark = array_append("marks", xxhash64(region, exclusion_key))
    marks = when(exclusion_key.isNull(), col("marks")).otherwise(with_mark)
    return members.withColumns({"region": region, "marks": marks}).select(
        _MEMBER_COLUMNS
    )


def _join_in_task(region: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    sets = ShingleSets.unpack(region["shingles"])
    marks = region["marks"].combine_chunks()
    excluded = (
        ShingleSets(marks.flatten().to_numpy(), marks.offsets.to_numpy()).overlaps() > 0
    )
    adjacency = _build_adjacency_matrix(sets, np.triu(~excluded, 1), similarity)
    adjacency |= adjacency.T
    matched = np.flatnonzero(adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(matched, matched)]
    nodes, copies = (region[name].to_numpy()[matched] for name in ("node", "copies"))
    return pa.table(
        {
            "node": nodes,
            "root": _find_component_roots(adjacency, nodes),
            "links": adjacency @ copies,
        }
    )


def _build_adjacency_matrix(
    sets: ShingleSets, candidates: np.ndarray, similarity: JaccardSimilarity
) -> np.ndarray:
    """Return which pairs in the strictly upper-triangular ``candidates`` mask are matches."""
    num_sets = len(candidates)
    if not candidates.any():
        return candidates
    if num_sets > _LEAF_SIZE:
        pivots = sets.take(
            np.random.default_rng(num_sets).choice(num_sets, _PIVOTS, replace=False)
        )
        home_cells, membership = voronoi_cells(sets, pivots, similarity.radius)
        if (membership.mean(axis=0) ** 2).sum() <= _SPLIT_RATIO_THRESHOLD:
            adjacency = np.zeros_like(candidates)
            for cell in np.unique(home_cells):
                indices = np.flatnonzero(membership[:, cell])
                is_home = home_cells[indices] == cell
                pairs = np.ix_(indices, indices)
                cell_candidates = candidates[pairs] & (is_home | is_home[:, None])
                adjacency[pairs] |= _build_adjacency_matrix(
                    sets.take(indices), cell_candidates, similarity
                )
            return adjacency
    sizes = sets.sizes
    rows = zip(sets.overlaps(), sizes)
    return candidates & [
        similarity.holds(overlap, sizes + size - overlap) for overlap, size in rows
    ]


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = nodes.copy()
    unvisited = np.ones(len(nodes), bool)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
