"""Test closed syncmers against a reference implementation, and fingerprint-based matching."""

import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from headwater.llm import fingerprints
from headwater.llm.fingerprints import SyncmerSelector, fingerprint_documents
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    TextGenerator,
    documents,
    collect_doc_ids,
    make_numbered_documents,
    make_edge_case_rows,
)
from tests.rows import frame


def hash_ngram(words: list[str]) -> int:
    """Hash words like Spark's ``xxhash64``, using each hash as the seed for the next word."""
    hash_value = 42
    for word in words:
        hash_value = xxh64_intdigest(word, hash_value)
    return (hash_value ^ 1 << 63) - (1 << 63)


def find_closed_syncmer_positions(text: str, k: int, s: int) -> list[int]:
    words = [""] * (k - 1) + text.split() + [""] * (k - 1)
    positions = []
    for start in range(len(words) - k + 1):
        smer_hashes = [
            hash_ngram(words[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            positions.append(start - (k - 1))
    return positions


def compare_pairs(compare_fn, *pairs: tuple[str | None, str | None]) -> list:
    anchor_cols = (SyncmerSelector().anchors(col(name)) for name in "ab")
    return [
        row[0]
        for row in frame("a string, b string", pairs)
        .select(compare_fn(*anchor_cols))
        .collect()
    ]


@pytest.mark.parametrize("k, s", [(8, 2), (5, 1), (4, 3)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, k, s):
    texts = [TextGenerator(size).text(size) for size in (1, 2, 9, 400)] + ["la " * 30]
    for doc_id, anchors in fingerprint_documents(
        make_numbered_documents(texts), SyncmerSelector(k, s)
    ).collect():
        positions = [anchor.position for anchor in anchors]
        assert positions and positions == find_closed_syncmer_positions(
            texts[doc_id], k, s
        )
        assert all(
            current - previous <= k - s for previous, current in pairwise(positions)
        )


def test_shared_passages_are_detected_after_reordering(spark):
    generator = TextGenerator(1)
    first = generator.text(80)
    second = generator.text(60)
    left = f"{generator.text(10)} {first} {generator.text(30)} {second} {generator.text(9)}"
    right = f"{generator.text(25)} {second} {generator.text(100)} {first} {generator.text(9)}"
    (matches,) = compare_pairs(fingerprints.shared_passages, (left, right))
    assert [match.right_start - match.left_start for match in matches] == [175, -95]
    for match, (start, num_words) in zip(matches, [(10, 80), (120, 60)]):
        assert abs(match.left_start - start) <= 6 and abs(match.words - num_words) <= 12


def test_duplicate_passage_is_detected_at_both_positions(spark):
    generator = TextGenerator(3)
    passage = generator.text(60)
    two_copies = f"{generator.text(10)} {passage} {generator.text(30)} {passage} {generator.text(9)}"
    one_copy = f"{generator.text(25)} {passage} {generator.text(9)}"
    results = compare_pairs(
        fingerprints.shared_passages,
        (two_copies, one_copy),
        (one_copy, two_copies),
        (two_copies, two_copies),
    )
    offsets = [
        [match.right_start - match.left_start for match in matches]
        for matches in results
    ]
    assert offsets == [[15, -75], [-15, 75], [0]]
    assert all(abs(match.words - 60) <= 12 for match in results[0] + results[1])


@pytest.mark.parametrize("period", [1, 32])
def test_periodic_text_is_covered_by_exact_matches(spark, period):
    left = TextGenerator(4).words(period) * (160 // period)
    right = left[:120] + TextGenerator(5).words(40)
    pairs = [(" ".join(left), " ".join(right)), (None, "word"), ("", "")]
    matches, *empty_text_results = compare_pairs(fingerprints.shared_passages, *pairs)
    assert empty_text_results == [[], []]
    assert matches[0].left_start == matches[0].right_start <= 0
    assert matches[0].left_start + matches[0].words >= 114 and len(matches) <= 4
    padded_left, padded_right = ([""] * 7 + words + [""] * 7 for words in (left, right))
    for left_start, right_start, num_words in matches:
        assert (
            padded_left[left_start + 7 :][:num_words]
            == padded_right[right_start + 7 :][:num_words]
        )
    covered_positions = {
        i for start, _, num_words in matches for i in range(start, start + num_words)
    }
    assert covered_positions >= set(range(154))


def test_similarity_reflects_text_overlap(spark):
    generator = TextGenerator(2)
    prefix = generator.text(3000)
    left_suffix = generator.text(1000)
    right_suffix = generator.text(1000)
    similarities = compare_pairs(
        fingerprints.likeness,
        (f"{prefix} {left_suffix}", f"{prefix} {right_suffix}"),
        (left_suffix, right_suffix),
        (left_suffix, left_suffix.upper().replace(" ", "\n ")),
        (None, " "),
        ("word", None),
    )
    assert similarities == pytest.approx([0.6, 0, 1, 1, 0], abs=0.04)


def test_scripts_without_spaces_are_tokenized_by_character(spark):
    text = "".join(chr(0x4E00 + 7 * i % 997) for i in range(400))
    assert compare_pairs(fingerprints.likeness, (text, text[3:]))[0] > 0.9


def test_handles_edge_cases_and_empty_input_without_python_udfs(spark):
    fingerprints_df = fingerprint_documents(
        documents(make_edge_case_rows()).repartition(2)
    )
    assert collect_doc_ids(fingerprints_df) == collect_doc_ids(make_edge_case_rows())
    assert collect_doc_ids(
        fingerprints_df.filter(fingerprints.format_fingerprint(col("anchors")) == "")
    ) == [None, 1, 2, 3]
    assert not re.search("Python|InArrow", get_physical_plan(fingerprints_df))
    assert fingerprint_documents(documents([])).isEmpty()
