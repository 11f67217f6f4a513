"""Test maximal segments against brute force and toxicity on unseen texts. The insults are made-up words."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headwater.llm import queries
from headwater.llm.corpus import read_table
from headwater.llm.segments import ExtremeValueDistribution, maximal_segments
from headwater.llm.toxic_terms import FOLDS, TermCounts
from headwater.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.corpora import (
    TextGenerator,
    documents,
    collect_doc_ids,
    make_numbered_documents,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.rows import frame

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grxhound", "blorfy", "snarkwit", "snarkwits", "snarkface", "snarkish"]
TEXT_GENERATOR = TextGenerator(5)


def make_toxic_text(num_words: int, num_insults: int) -> str:
    words = TEXT_GENERATOR.words(num_words)
    for _ in range(num_insults):
        words.insert(
            TEXT_GENERATOR.random.randrange(num_words),
            TEXT_GENERATOR.random.choice(INSULTS),
        )
    return " ".join(words)


def find_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (start, end)
        for end in range(len(scores) + 1)
        for start in range(end)
        if sum(scores[start:end]) > 0
    ]
    if not spans:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best_segment = (offset + start, offset + end - 1, sum(scores[start:end]))
    return [
        *find_maximal_segments(scores[:start], offset),
        best_segment,
        *find_maximal_segments(scores[end:], offset + end),
    ]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    duplicate_text = f"{make_toxic_text(30, 3)} harmless {TEXT_GENERATOR.text(5)}"
    toxic_texts = [make_toxic_text(150, 3) for _ in range(60)] + [duplicate_text] * 200
    texts = toxic_texts + [TEXT_GENERATOR.text(150) for _ in range(600)]
    labels_df = frame(
        LABEL_SCHEMA,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    return ToxicityModel.fit(make_numbered_documents(texts), labels_df)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 5]), max_size=24))
def test_maximal_segments_match_brute_force(scores):
    segments = maximal_segments(
        [(position, score) for position, score in enumerate(scores) if score > 0], -2
    )
    assert [
        (segment.first, segment.last, segment.score) for segment in segments
    ] == find_maximal_segments(scores)


def test_extreme_value_distribution_predicts_random_segment_count():
    scores = 2 + np.random.default_rng(0).exponential(1 / 0.7, 20_000)
    distribution = ExtremeValueDistribution.fit(scores, positions=10**6, floor=2)
    expected = np.exp(-distribution.surprise(np.array([7.0]), np.array([10**6])))
    assert expected[0] == pytest.approx((scores >= 7).sum(), rel=0.15)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    texts = pa.array([make_toxic_text(80, 3), TEXT_GENERATOR.text(80), ""])
    assert ToxicityModel.load(spark, str(tmp_path)).rate(texts) == model.rate(texts)


def test_classifies_unseen_texts(model):
    texts = [make_toxic_text(200, 3) for _ in range(50)] + [
        TEXT_GENERATOR.text(200) for _ in range(200)
    ]
    assert collect_doc_ids(model.drop_toxic(make_numbered_documents(texts))) == list(
        range(50, 250)
    )


def test_locates_all_toxic_passages_in_long_text(model):
    toxic_passages = ["Grxhound, é blorfy", "SNARKWIT grxhound blorfy"]
    text = f"😀 {TEXT_GENERATOR.text(20_000)} {toxic_passages[0]}! {TEXT_GENERATOR.text(20_000)} ({toxic_passages[1]})"
    (row,) = model.score(make_numbered_documents([text])).collect()
    assert row.score > 0.9
    assert [
        text[passage.start : passage.end] for passage in row.passages
    ] == toxic_passages


def test_stems_generalise_and_duplicates_do_not_bias_term_scores(model):
    scored_rows = model.score(
        make_numbered_documents(["snarkling snarkdom", "harmless harmless harmless"])
    ).collect()
    assert [row.score >= THRESHOLD for row in sorted(scored_rows)] == [True, False]


def test_duplicates_count_once_for_terms_with_many_contexts(spark):
    toxic_texts = [f"w{n} harmless w{n} blorfy w{n} blorfs" for n in range(900)]
    toxic_texts += ["harmless blorfy " * 50] * 400
    clean_texts = [f"w{n} harmless" for n in range(900)] + [
        f"w{n} blorfy" for n in range(20)
    ]
    clean_texts += ["la " * 100] * 400
    rows = [
        (text, i % FOLDS, int(i < len(toxic_texts)))
        for i, text in enumerate(toxic_texts + clean_texts)
    ]
    labelled_df = frame("text string, fold int, toxic int", rows).repartition(3)
    lexicon = TermCounts(labelled_df).lexicons()[-1]
    token_counts = np.array(
        [len(" ".join(texts).split()) + 1 for texts in (toxic_texts, clean_texts)]
    )
    odds = np.array([901, 20]) / (token_counts / token_counts.sum()) + 1
    scores = lexicon.scores(pa.array(["harmless", "blorfing"]))
    assert scores == pytest.approx([0, np.log(odds[0] / odds[1])])


def test_handles_edge_case_rows_invalid_labels_and_empty_input(spark, model):
    docs_df = documents(make_edge_case_rows())
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (4, 0),
        (7, 0),
        (7, 1),
        (None, 1),
        (5, None),
        (6, 3),
        (404, 1),
    ]
    for labels, limit in ((edge_case_labels, 100), (edge_case_labels, 2), ([], 100)):
        fitted_model = ToxicityModel.fit(
            docs_df, add_conflicting_columns(frame(LABEL_SCHEMA, labels)), limit
        )
        assert collect_doc_ids(
            fitted_model.score(docs_df).filter("score BETWEEN 0 AND 1")
        ) == collect_doc_ids(make_edge_case_rows())
    for filtered_df in (fitted_model.drop_toxic(docs_df), model.drop_toxic(docs_df)):
        assert filtered_df.columns == docs_df.columns and collect_doc_ids(
            filtered_df
        ) == collect_doc_ids(make_edge_case_rows())
    assert model.score(documents([])).isEmpty()


def test_f1_score_on_held_out_labels(spark, larger_sample_dir):
    scores_df = queries.toxicity_scores(spark, larger_sample_dir).filter("held_out")
    joined_df = scores_df.join(read_table(spark, larger_sample_dir, "labels"), "doc_id")
    assert (
        joined_df.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.9
    )
