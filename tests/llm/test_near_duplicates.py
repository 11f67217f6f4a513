"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from headwater.llm import near_duplicates, queries, ragged, voronoi_join
from headwater.llm.corpus import WORD_PATTERN
from headwater.llm.near_duplicates import drop_near_duplicates, cluster_by_jaccard
from headwater.llm.shingles import JaccardSimilarity
from headwater.llm.statements import SIMILAR_DOCUMENTS
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    TextGenerator,
    documents,
    collect_doc_ids,
    make_numbered_documents,
    make_edge_case_rows,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def shingles(text: str | None, width: int) -> set:
    words = re.findall(WORD_PATTERN, (text or "").lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(
    texts: list[str | None], similarity: JaccardSimilarity
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    component_ids, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged_ids = {component_ids[a], component_ids[b]}
            component_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in component_ids
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, degrees)
    )


def make_near_duplicate_chain(generator: TextGenerator, count: int) -> list[str]:
    """Return texts where consecutive pairs are near-duplicates but the first and last are not."""
    words = generator.words(100 + 3 * count)
    return [" ".join(words[3 * i : 3 * i + 100]) for i in range(count)]


def make_overlapping_texts() -> list[str | None]:
    generator = TextGenerator(1)
    original = generator.text(120)
    boilerplate = generator.text(60)
    texts = [
        *(generator.edited(original, i % 6) for i in range(150)),
        *make_near_duplicate_chain(generator, 80),
        *(f"{generator.text(i % 25)} {boilerplate}" for i in range(100)),
        *(generator.text(1 + i % 7) for i in range(100)),
        *(generator.text(200) for _ in range(30)),
        *[None, "", original.upper(), original.replace(" ", "\n\t")],
    ]
    generator.random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, capacity",
    [
        (JaccardSimilarity(4, 85), 1 << 21),
        (JaccardSimilarity(5, 80), 40_000),
        (JaccardSimilarity(2, 50), 1 << 21),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, as_if_large, similarity, capacity
):
    texts = make_overlapping_texts()
    clusters_df = cluster_by_jaccard(
        make_numbered_documents(texts), similarity, capacity
    )
    assert_rows_equal(
        clusters_df.select(*RESULT_COLUMNS),
        brute_force_near_duplicates(texts, similarity),
    )


def test_oversized_region_is_split_recursively_without_losing_links(spark):
    generator = TextGenerator(2)
    similarity = JaccardSimilarity(1, 95)
    vocabulary = generator.vocabulary
    texts = [" ".join(vocabulary[i : i + 300]) for i in range(300)]
    shingle_sets = similarity.sets_of(pa.array(texts))
    table = pa.table(
        {
            "node": range(len(texts)),
            "shingles": ragged.pack(shingle_sets.flat, shingle_sets.bounds),
        }
    )
    members_df = spark.createDataFrame(table).selectExpr(
        "*", "0L AS region", "1L AS copies", "cast(array() AS array<bigint>) AS marks"
    )
    expected = [
        (row[0], row[3]) for row in brute_force_near_duplicates(texts, similarity)
    ]
    with patch.object(
        voronoi_join, "_in_cells", wraps=voronoi_join._in_cells
    ) as split_spy:
        for capacity in (1 << 21, 90 << 10):
            joined_df = voronoi_join.join_regions(members_df, similarity, capacity)
            assert_rows_equal(joined_df.groupBy("node").sum("links"), expected)
    assert split_spy.call_count >= 2


def test_texts_sharing_only_a_passage_skip_tiled_comparison(spark):
    generator = TextGenerator(6)
    passage = generator.text(100)
    texts = [f"{passage} {generator.text(60)}" for _ in range(400)]
    texts += [generator.edited(text, 1) for text in texts[:40]]
    with (
        patch.object(near_duplicates, "_COMMON_SHINGLES", 0),
        patch.object(
            voronoi_join, "_in_tiles", wraps=voronoi_join._in_tiles
        ) as tile_spy,
    ):
        clusters_df = cluster_by_jaccard(
            make_numbered_documents(texts), capacity=50 << 10
        )
    assert_rows_equal(
        clusters_df.select(*RESULT_COLUMNS),
        brute_force_near_duplicates(texts, JaccardSimilarity()),
    )
    assert tile_spy.call_args.args[0].isEmpty()


def test_voronoi_cells_colocate_all_similar_pairs():
    similarity = JaccardSimilarity(2, 80)
    shingle_sets = similarity.sets_of(
        pa.array(make_near_duplicate_chain(TextGenerator(3), 60))
    )
    primary_cells, membership = voronoi_join.voronoi_cells(
        shingle_sets, shingle_sets.take(np.arange(5, 60, 12)), 0.2
    )
    overlaps = shingle_sets.overlaps()
    pairs = np.argwhere(
        similarity.holds(
            overlaps, shingle_sets.sizes + shingle_sets.sizes[:, None] - overlaps
        )
    )
    assert len(pairs) > 60 and membership.mean() < 0.5
    assert all(
        membership[[a, b], max(primary_cells[a], primary_cells[b])].all()
        for a, b in pairs
    )


def test_similarity_threshold_is_inclusive(spark):
    words = TextGenerator().vocabulary
    texts = [
        " ".join(words[start:stop])
        for start, stop in ((0, 23), (0, 20), (50, 73), (50, 69))
    ]
    clusters_df = cluster_by_jaccard(
        make_numbered_documents(texts), JaccardSimilarity(4, 85)
    ).select(*RESULT_COLUMNS)
    assert_rows_equal(
        clusters_df, [(0, 20, 0, 1), (1, 17, 0, 1), (2, 20, 2, 0), (3, 16, 3, 0)]
    )


def test_deduplicates_edge_case_rows_to_one_per_component(spark):
    docs_df = documents(make_edge_case_rows())
    assert collect_doc_ids(cluster_by_jaccard(docs_df)) == collect_doc_ids(
        make_edge_case_rows()
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_doc_ids(deduplicated_df) == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
    ]


def test_handles_empty_input(spark):
    assert cluster_by_jaccard(documents([])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SIMILAR_DOCUMENTS).to_arrow_table()
    assert_rows_equal(queries.similar_documents(spark, sample_dir), expected)
