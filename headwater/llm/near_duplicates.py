"""Exact Jaccard similarity self-join and near-duplicate removal for documents.

Identical shingle sets are deduplicated before the join. ``assign_shingle_regions`` partitions the
distinct sets into initial regions using a short prefix of each. ``voronoi_join`` splits those
regions by pivot documents and runs the exact join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from headwater.llm import ragged
from headwater.llm.corpus import (
    collect_top_k,
    prepare_join_keys,
    filter_by_keys,
    stored,
    text_hash,
    sanitize_text,
)
from headwater.llm.shingle_regions import assign_shingle_regions
from headwater.llm.shingles import JaccardSimilarity
from headwater.llm.tasks import map_slices, share, sliced_udf, struct_array
from headwater.llm.voronoi_join import SHINGLES_PER_TASK, join_regions
from headwater.operators.components import connected_components
from headwater.operators.skew import lookup_join

_COMMON_SHINGLES = 1 << 17
_MIN_REPORTED_FREQUENCY = 3
_FILTER_MASK = (1 << 22) - 1


def cluster_by_jaccard(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    capacity: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return each row's cluster under ``similarity`` and the number of rows it matches.

    The columns are ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component), ``n_links`` and ``is_first``, which flags the document with that id.

    Text that is null or has no words matches nothing. Duplicate rows match each other. Null ids
    sort last, and ties on id are broken by text hash. Texts are never truncated, and empty input
    gives empty output.
    """
    signatures = stored(_build_signatures(documents, similarity))
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    non_empty = signatures.filter("n_shingles > 0")
    nodes = stored(
        non_empty.groupBy("digest").agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
    )
    duplicates = (
        non_empty.join(nodes.filter("copies > 1"), "digest")
        .filter("row <> node")
        .select("row")
    )
    node_regions = assign_shingle_regions(
        non_empty.join(prepare_join_keys(duplicates), "row", "anti")
    )
    members = _build_region_members(
        documents, node_regions.toDF("node", "regions").join(nodes, "node"), similarity
    )
    clusters = _assign_clusters(
        nodes, stored(join_regions(members, similarity, capacity))
    )

    representative = coalesce("first", sort_key)
    return signatures.join(clusters, "digest", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        representative.doc_id.alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (representative == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id per ``cluster_by_jaccard`` cluster, with all its columns."""
    matched = cluster_by_jaccard(documents, similarity).filter("n_links > 0")
    key_counts = matched.groupBy("doc_id", "text_hash", "is_first").count()
    duplicate_keys = stored(key_counts.filter("NOT is_first OR count > 1"))
    deduplicated = filter_by_keys(
        documents, duplicate_keys.filter("is_first")
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_keys(documents, duplicate_keys, "anti").union(deduplicated)


@dataclass(frozen=True)
class _ShingleFrequencies:
    """Approximate frequencies of the most common shingles; they affect pivot order, not results."""

    shingles: np.ndarray
    levels: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame, similarity: JaccardSimilarity) -> Self:
        def count_frequent_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shingles, doc_counts = np.unique(
                    similarity.sets_of(batch[0]).flat, return_counts=True
                )
                is_frequent = doc_counts >= _MIN_REPORTED_FREQUENCY
                yield pa.record_batch(
                    [shingles[is_frequent], doc_counts[is_frequent]],
                    ["shingle", "holders"],
                )

        partial_counts = map_slices(
            texts.select("text"),
            "text",
            count_frequent_shingles,
            "shingle long, holders long",
        )
        totals = partial_counts.groupBy("shingle").agg(
            F.sum("holders").alias("holders")
        )
        top = collect_top_k(stored(totals), "holders", "shingle", _COMMON_SHINGLES)
        top = top.sort_by("shingle")
        return cls(
            top["shingle"].to_numpy(),
            np.log2(top["holders"].to_numpy()).astype(np.uint8),
        )

    def of(self, shingles: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._may_be_listed[shingles & _FILTER_MASK])
        indices = np.searchsorted(self.shingles[:-1], shingles[candidates])
        log_counts = np.zeros(len(shingles), np.uint8)
        log_counts[candidates] = self.levels[indices] * (
            self.shingles[indices] == shingles[candidates]
        )
        return log_counts

    @cached_property
    def _may_be_listed(self) -> np.ndarray:
        bitmap = np.zeros(_FILTER_MASK + 1, bool)
        bitmap[self.shingles & _FILTER_MASK] = True
        return bitmap


def _build_signatures(documents: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute the digest, size and prefix (``pivots``) of each row's shingle set.

    The prefix is slightly longer than prefix filtering requires, so matching sets share at least
    ``owed`` pivots rather than just one. This prunes candidates that only share a common phrase.
    """
    texts = documents.select("doc_id", text_hash(), sanitize_text().alias("text"))
    frequencies = share(
        documents.sparkSession, _ShingleFrequencies.count(texts, similarity)
    )

    def prefix_margin(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(4 + sizes // 32, similarity.least_overlap(sizes))

    def compute_signatures(batch: pa.Array) -> pa.Array:
        sets = similarity.sets_of(batch)
        log_counts = frequencies.value.of(sets.flat)
        min_overlap = similarity.least_overlap(sets.sizes)
        prefix_lengths = sets.sizes - min_overlap + prefix_margin(sets.sizes)
        prefixes = [
            start + np.argsort(log_counts[start:stop], kind="stable")[:length]
            for (start, stop), length in zip(pairwise(sets.bounds), prefix_lengths)
        ]
        return struct_array(
            digest=[xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets.each()],
            n_shingles=sets.sizes,
            owed=prefix_margin(min_overlap),
            pivots=ragged.to_list_array(
                sets.flat[np.concatenate(prefixes)],
                ragged.lengths_to_offsets(prefix_lengths),
            ),
        )

    schema = "digest binary, n_shingles bigint, owed bigint, pivots array<bigint>"
    return texts.withColumn(
        "profile", sliced_udf(compute_signatures, schema)("text")
    ).select(
        "doc_id", "text_hash", monotonically_increasing_id().alias("row"), "profile.*"
    )


def _build_region_members(
    documents: DataFrame, node_regions: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Attach full shingle sets to ``node_regions``; a pair is compared in its first shared region."""

    def pack_shingle_sets(batch: pa.Array) -> pa.Array:
        sets = similarity.sets_of(batch)
        return ragged.pack(sets.flat, sets.bounds)

    join_key = struct("first.doc_id", "first.text_hash").alias("key")
    node_lookup = prepare_join_keys(
        node_regions.select(join_key, "node", "copies", "regions")
    )
    keyed = documents.select(struct("doc_id", text_hash()).alias("key"), "text")
    texts = keyed.join(node_lookup, "key").dropDuplicates(["node"])
    shingles = sliced_udf(pack_shingle_sets, "binary")(sanitize_text()).alias(
        "shingles"
    )
    return (
        stored(texts.select("node", "copies", "regions", shingles))
        .selectExpr("*", "posexplode(regions) AS (place, region)")
        .selectExpr(
            "region", "node", "copies", "slice(regions, 1, place) AS marks", "shingles"
        )
    )


def _assign_clusters(nodes: DataFrame, joined: DataFrame) -> DataFrame:
    """Return each ``digest`` with its cluster representative (``first``) and its ``n_links``."""
    components = connected_components(
        joined.filter("node <> root").select("node", "root")
    )
    link_counts = joined.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = stored(
        nodes.join(components, "node", "left").join(link_counts, "node", "left")
    )
    clustered = clustered.withColumn("component", coalesce("component", "node"))
    representatives = clustered.groupBy("component").agg(F.min("first").alias("first"))
    return lookup_join(
        clustered.drop("first"), representatives, ["component"]
    ).selectExpr("digest", "first", "copies - 1 + coalesce(links, 0) AS n_links")
