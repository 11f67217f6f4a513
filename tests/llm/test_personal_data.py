"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import inline, size

from headwater.llm import queries
from headwater.llm.personal_data import (
    CORE_RECOGNIZERS,
    find_personal_data,
    mask_spans,
    find_pii_spans,
)
from tests.comparison import assert_column_outputs, assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    documents,
    collect_doc_ids,
    make_numbered_documents,
    make_edge_case_rows,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 16 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def mask(text):
    return mask_spans(text, find_pii_spans(text))


def test_core_spans_match_reference_regexes(spark):
    fragments = [
        *"a@.-_+ ()1😀é\n",
        CARD_NUMBER,
        "+49 30 1234",
        *"1.2.3.4 255 256 007 x@y.z order".split(),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    result_df = find_personal_data(make_numbered_documents(texts), CORE_RECOGNIZERS)
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_spans(text)
    ]
    assert {row[1] for row in expected} == set(REFERENCE_DETECTORS)
    assert_rows_equal(
        result_df.select("doc_id", inline("spans")).drop("score"), expected
    )


def test_checksums_and_context_filter_false_positives(spark):
    non_pii_texts = [
        "GB82 WEST 1234 5698 7654 33",
        "4111 1111 1111 1112",
        "ref 378282246310005",
        "part 123-45-6789",
        "ssn 666-45-6789",
        "code 202-555-0143",
        "call about order 202-555-0143",
        "",
        None,
    ]
    cases = {
        "to GB82 WEST 1234 5698 7654 32 now": "to <iban> now",
        "é DE89370400440532013000.": "é <iban>.",
        "Amex 378282246310005": "Amex <short_card>",
        "123-45-6789 is my SSN": "<ssn> is my SSN",
        "Tel: (202) 555-0143": "Tel: <local_phone>",
        f"😀 a@1.2.3.4 {CARD_NUMBER}!": "😀 <email> 4111 1111 1111 1111!",
        f"😀 a@1.2.3.4, {CARD_NUMBER}!": "😀 <email>, <card>!",
    }
    assert_column_outputs(mask, cases | {text: text for text in non_pii_texts})


def test_context_adjusts_score_without_dropping_core_spans(spark):
    cases = {"10.0.0.1": 0.7, "server 10.0.0.1": 1.0, "version 10.0.0.1": 0.5}
    assert_column_outputs(lambda text: find_pii_spans(text)[0].score, cases)


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = ["1" * 300_000, "1 " * 200_000, "a" * 300_000 + " @", "a@" + "b." * 100_000]
    result_df = find_personal_data(
        make_numbered_documents([*texts, "é a@b.example " * 50_000])
    )
    assert_rows_equal(
        result_df.select("doc_id", size("spans")), enumerate([0, 0, 0, 1, 50_000])
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = find_personal_data(documents(make_edge_case_rows()))
    assert collect_doc_ids(result_df.filter("size(spans) = 0")) == collect_doc_ids(
        make_edge_case_rows()
    )
    assert find_personal_data(documents([])).isEmpty()


def test_query_hashes_core_spans_without_shuffle_or_python_udf(spark, tmp_path):
    text = "+1 202 555 0143; é@x a@b.example DE89370400440532013000"
    make_numbered_documents([text, None]).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.personal_data(spark, str(tmp_path))
    core_spans = "email:21:32,phone:0:15"
    assert_rows_equal(
        result_df,
        [
            (
                0,
                1,
                0,
                0,
                1,
                hashlib.sha256(core_spans.encode()).hexdigest(),
                f"{core_spans},iban:33:55",
            ),
            (1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        ],
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
