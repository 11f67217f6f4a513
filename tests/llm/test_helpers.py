"""Tests for tokenization, array expressions, and task and corpus helpers."""

import operator
import re
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from headwater.llm import corpus, tasks
from headwater.llm.expressions import prefix_scan
from headwater.llm.words import TokenizedTexts, split_terms, split_words, term_spans
from tests.comparison import assert_rows_equal, get_executed_plan
from tests.llm.corpora import documents, collect_doc_ids, make_edge_case_rows
from tests.rows import frame

TEXTS = st.lists(st.text("aBÉé漢 \t\n\x0b\x1c .,’。", max_size=12), max_size=5)


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        tokens[start:stop]
        for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_only(texts):
    expected = [
        re.findall(corpus.WORD_PATTERN, text.replace("B", "b")) for text in texts
    ]
    assert decode_words(split_words(pa.array(["cut off", *texts])[1:])) == expected


@settings(max_examples=200, deadline=None, derandomize=True)
@given(TEXTS)
def test_terms_are_normalized_and_spans_map_to_source_text(texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    assert decode_words(split_terms(pa.array(["cut off", *texts])[1:])) == expected
    assert [
        [text[start:stop].lower() for start, stop in term_spans(text)] for text in texts
    ] == expected


def test_prefix_scan_computes_running_totals(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 3, 8, 9, 1000)]
    totals_df = frame("a array<int>", zip(arrays)).select(
        prefix_scan(col("a"), operator.add)
    )
    assert_rows_equal(totals_df, [(list(accumulate(values)),) for values in arrays])


@patch.object(tasks, "_FAN_IN", 2)
def test_sum_arrays_with_tree_aggregation(spark):
    def compute_partial_sums(batches):
        return (np.full((300, 200), len(batch)) for batch in batches)

    texts_df = spark.range(0, 100, 1, 7).selectExpr("string(id) AS text")
    assert (tasks.sum_arrays(texts_df, compute_partial_sums, (300, 200)) == 100).all()
    assert not tasks.sum_arrays(
        texts_df.limit(0), compute_partial_sums, (300, 200)
    ).any()


def test_top_k_breaks_ties_in_ascending_order(spark):
    df = spark.range(1, 1000).selectExpr("id", "id div 10 + 1 AS uses")
    top_k = corpus.collect_top_k(df, "uses", "id", 13)
    assert top_k["id"].to_pylist() == [*range(990, 1000), 980, 981, 982]


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_df = spark.sql("SELECT string(unhex('61E2')) AS text")
    assert invalid_df.select(F.hex(corpus.sanitize_text())).first()[0] == "61EFBFBD"


def test_filter_by_keys_matches_id_and_text_with_or_without_broadcast(
    spark, at_any_size
):
    documents_df = documents(make_edge_case_rows())
    keys_df = documents_df.filter("text IS NULL OR length(text) > 1000").select(
        "doc_id", corpus.text_hash()
    )
    assert collect_doc_ids(corpus.filter_by_keys(documents_df, keys_df)) == [
        None,
        1,
        4,
        5,
    ]
    unmatched_df = corpus.filter_by_keys(documents_df, keys_df, "anti")
    assert (
        unmatched_df.columns == documents_df.columns
        and unmatched_df.count() == len(make_edge_case_rows()) - 4
    )
    broadcast_enabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    assert ("BroadcastHashJoin" in get_executed_plan(unmatched_df)) == broadcast_enabled
