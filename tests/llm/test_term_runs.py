"""Tests for the n-gram index against a brute-force search of every position."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from headwater.llm import ragged
from headwater.llm.term_runs import NgramIndex

SEQUENCES = st.lists(st.lists(st.integers(1, 2), max_size=9), max_size=5)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(SEQUENCES, SEQUENCES)
def test_finds_all_shared_ngrams_without_crossing_text_boundaries(items, texts):
    expected = {
        (text_idx, position, item_idx)
        for item_idx, item in enumerate(items)
        if (size := min(len(item), 4)) >= 2
        for start in range(len(item) - size + 1)
        for text_idx, text in enumerate(texts)
        for position in range(len(text))
        if text[position : position + size] == item[start : start + size]
    }
    index = NgramIndex([np.array(item, np.uint16) for item in items], run=4, fewest=2)
    terms = np.array([term for text in texts for term in text], np.uint16)
    match_batches = index.find(
        terms, ragged.lengths_to_offsets([len(text) for text in texts])
    )
    assert sorted(match for batch in match_batches for match in zip(*batch)) == sorted(
        expected
    )
