"""Test alignment and SVD against reference algorithms, and detection of injected contamination."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headwater.llm import ragged
from headwater.llm.alignment import BitParallelPattern
from headwater.llm.decontamination import (
    MatchCriteria,
    build_contamination_report,
    drop_contaminated,
    find_contamination,
)
from headwater.llm.latent_space import TERMS_PER_PASSAGE, LatentSpace
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    TextGenerator,
    documents,
    collect_doc_ids,
    make_numbered_documents,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.rows import frame

ITEM_SCHEMA = "item_id bigint, text string, answer string"
TERMS = st.lists(st.integers(1, 4), max_size=12)


def compute_lcs_lengths(left: list[int], right: list[int]) -> tuple[int, int]:
    """Compute the longest common subsequence and substring lengths by dynamic programming."""
    subsequence, substring = np.zeros((2, len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        is_match = left[i] == right[j]
        substring[i + 1, j + 1] = (substring[i, j] + 1) * is_match
        candidates = (
            subsequence[i, j] + is_match,
            subsequence[i, j + 1],
            subsequence[i + 1, j],
        )
        subsequence[i + 1, j + 1] = max(candidates)
    return subsequence[-1, -1], substring.max()


@settings(max_examples=200, deadline=None, derandomize=True)
@given(TERMS, TERMS)
def test_alignment_matches_dynamic_programming(item, text):
    pattern = BitParallelPattern(item)
    assert (
        pattern.common_subsequence(text),
        pattern.common_run(text),
    ) == compute_lcs_lengths(item, text)
    window_lcs_lengths = (
        compute_lcs_lengths(item, text[i : i + 5])[0] for i in range(len(text) + 1)
    )
    assert pattern.compact_subsequence(text, 5) == max(window_lcs_lengths)


def test_distributed_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    topic_offsets = rng.integers(0, 5, (630, 1)) * 12
    passages = (
        1 + topic_offsets + rng.integers(0, 12, (630, TERMS_PER_PASSAGE))
    ).astype(np.uint16)
    corpus, queries = passages[:600], passages[600:]
    packed = ragged.pack(
        corpus.ravel(), np.arange(0, corpus.size + 1, 3 * TERMS_PER_PASSAGE)
    )
    terms_df = spark.createDataFrame(pa.table({"terms": packed})).repartition(3)
    space = LatentSpace.fit(terms_df, queries, terms=60, rank=5, passes=3)

    term_counts = np.array([np.bincount(row, minlength=61) for row in passages])[:, 1:]
    matrix = term_counts * (1 + np.log(630 / (term_counts > 0).sum(axis=0))) ** 2
    _, singular_values, basis = np.linalg.svd(
        matrix / np.sqrt([[600]] * 600 + [[30]] * 30)
    )
    assert space.singular_values == pytest.approx(singular_values[:5], rel=1e-3)
    assert np.abs(basis[:5] @ space.basis[1:]).diagonal() == pytest.approx(1, abs=1e-2)


@pytest.mark.parametrize("block_bytes", [MatchCriteria.block_bytes, 30_000])
def test_detects_copies_paraphrases_and_excerpts_without_false_positives(
    spark, block_bytes
):
    generator = TextGenerator(1)
    items = [generator.text(20 + i % 40) for i in range(200)]

    def insert_filler_words(item: str) -> str:
        return " ".join(
            word + " well" * (i % 5 == 4) for i, word in enumerate(item.split())
        )

    perturbations = [
        str,
        lambda item: item.upper().replace(" ", ",\n"),
        lambda item: generator.edited(item, len(item.split()) // 5),
        insert_filler_words,
        lambda item: " ".join(item.split()[2:20]),
    ]
    injected_items = [perturbations[i % 5](item) for i, item in enumerate(items)]
    reordered_items = [" ".join(sorted(item.split())) for item in items[:30]]
    texts = [
        f"{generator.text(doc_id * 7 % 300)} {snippet} {generator.text(doc_id % 50)}"
        for doc_id, snippet in enumerate(
            [*injected_items, *reordered_items, *[""] * 300]
        )
    ]
    criteria = replace(MatchCriteria(), block_bytes=block_bytes)
    matches_df = find_contamination(
        make_numbered_documents(texts), frame(ITEM_SCHEMA, enumerate(items)), criteria
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id"), [(i, i) for i in range(200)]
    )


def test_detects_copied_common_word_spans_surrounded_by_rare_words_from_other_items(
    spark,
):
    generator = TextGenerator(3)
    common_words = generator.vocabulary[:40]
    rare_words = generator.vocabulary[-1500:]
    common_word_items = [
        generator.random.sample(common_words, size)
        for size in (5, 8, 12, 13, 30, 40) * 5
    ]
    items = [
        *common_word_items,
        *(generator.random.sample(rare_words, 30) for _ in range(300)),
    ]
    contexts = (
        generator.random.sample(rare_words, 20 + i)
        for i in range(len(common_word_items))
    )
    texts = [
        " ".join([*context[10:], *item[-13:], *context[:10]])
        for context, item in zip(contexts, common_word_items)
    ]
    # These texts raise the words' document frequency but are too short to match an item by chance.
    texts += [" ".join(generator.random.sample(common_words, 4)) for _ in range(3000)]
    benchmark_df = frame(ITEM_SCHEMA, enumerate(map(" ".join, items)))
    matches_df = find_contamination(
        make_numbered_documents(texts), benchmark_df
    ).filter("cosine BETWEEN -1 AND 1")
    assert_rows_equal(
        matches_df.select("doc_id", "item_id"),
        [(i, i) for i in range(len(common_word_items))],
    )


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    generator = TextGenerator(2)
    question = generator.vocabulary[-30:]
    paraphrase = " ".join(
        word if i < 8 or i % 3 == 0 else "other" for i, word in enumerate(question)
    )
    texts = [
        f"{generator.text(40)} {paraphrase} {ending}"
        for ending in ("It is Forty-Two.", "Who knows?")
    ]
    benchmark_df = frame(ITEM_SCHEMA, [(9, " ".join(question), "forty two")])
    matches_df = find_contamination(
        make_numbered_documents(texts),
        benchmark_df,
        MatchCriteria(answer_column="answer"),
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "overlap", "has_answer"),
        [(0, 9, 0.5, True)],
    )


def test_decontamination_handles_edge_cases_and_empty_inputs(spark, at_any_size):
    documents_df = documents(make_edge_case_rows())
    long_text_suffix = make_edge_case_rows()[3][1][-200:]
    duplicate_text = make_edge_case_rows()[6][1]
    null_id_text = make_edge_case_rows()[9][1]
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, long_text_suffix),
        (4, duplicate_text),
        (4, duplicate_text),
    ]
    benchmark_df = add_conflicting_columns(
        frame(ITEM_SCHEMA, [*items, (5, null_id_text)])
    )
    report = build_contamination_report(documents_df, benchmark_df).collect()
    assert collect_doc_ids(report) == collect_doc_ids(make_edge_case_rows())
    assert collect_doc_ids(row for row in report if row.contaminated) == [None, 4, 7, 7]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert (
        clean_df.columns == documents_df.columns and clean_df.count() == len(report) - 4
    )
    assert drop_contaminated(documents_df, frame(ITEM_SCHEMA, [])).count() == len(
        report
    )
    assert build_contamination_report(documents([]), benchmark_df).isEmpty()
