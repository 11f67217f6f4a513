"""PII detection and masking using only native Spark expressions.

A regex finds candidate spans, a validator checks them, and context words raise or lower their
scores. Everything runs in the scan stage, with no shuffle and no Python UDFs.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    format_string,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from headwater.llm.corpus import sanitize_text
from headwater.llm.expressions import let, prefix_scan

MIN_SCORE = 0.5
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.3, 0.2
# Context words suggesting that a number or address is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "dummy",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "version",
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    values = transform(split(reverse(digits), ""), luhn_value)
    return aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid check digits (ISO 7064, mod 97-10)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: let(
        _extract_digits(match),
        lambda digits: length(digits).between(min_digits, max_digits)
        & passes_luhn(digits),
    )


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_iban(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return length(iban).between(15, 34) & passes_mod97(iban)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    ``pattern`` finds leftmost, non-overlapping matches and must not match the empty string. Matches
    rejected by ``confirm`` are dropped, and their substrings are not retried. Valid matches get
    ``score`` as their base score. Every match must contain a character from the regex character
    class ``needs``, which is used to prefilter texts.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: tuple[str, ...]
    confirm: Callable[[Column], Column] = isnotnull
    needs: str = "0-9"


# Lookbehinds and possessive quantifiers keep matching linear and stack-safe, with the same results.
_DIGIT_RUN = r"[0-9](?:[\x20-]?[0-9])++"
_CARD_CONTEXT_WORDS = ("amex", "card", "credit", "debit", "mastercard", "visa")
_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# PII types identifiable by format alone: context never lowers their score below ``MIN_SCORE``.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail", "write"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        ("address", "client", "host", "ip", "server"),
        _is_ip_address,
    ),
    Recognizer(
        "card", _DIGIT_RUN, 0.8, _CARD_CONTEXT_WORDS, _make_card_validator(16, 19)
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        lambda match: length(_extract_digits(match)).between(8, 15),
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3})?)\b",
        0.9,
        ("account", "bank", "iban", "transfer"),
        _is_iban,
    ),
    # These are prone to false positives, so they need supporting context to reach ``MIN_SCORE``.
    Recognizer(
        "short_card", _DIGIT_RUN, 0.4, _CARD_CONTEXT_WORDS, _make_card_validator(13, 15)
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("social security", "ssn", "taxpayer"),
        lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return all PII spans as ``(kind, start, end, score)``, ordered by recognizer, then by start.

    Offsets are zero-based code point positions, and ends are exclusive. Spans of different kinds
    may overlap. Null or empty text gives an empty array.
    """
    required_chars = "".join(
        dict.fromkeys(recognizer.needs for recognizer in recognizers)
    )
    candidates = concat(
        *(_score_matches(text, recognizer) for recognizer in recognizers)
    )
    accepted = F.filter(candidates, lambda span: span.score >= min_score)
    return when(text.rlike(f"[{required_chars}]"), accepted).otherwise(_empty_spans())


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``find_pii_spans`` for each row, duplicates included.

    Texts are never truncated. Null ids are preserved, and empty input gives empty output.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    spans = find_pii_spans(col("text"), recognizers, min_score)
    return texts.select("doc_id", spans.alias("spans"))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<kind>``, merging overlapping spans. Null text stays null."""

    def build_masked_text(
        sorted_spans: Column, max_ends: Column, chars: Column
    ) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_fragment(span: Column, index: Column) -> Column:
            fragment = format_string(
                "%s<%s>", substring(max_ends[index], span.start), span.kind
            )
            return when(span.start >= max_ends[index], fragment)

        suffix = substring(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, build_fragment), ""), suffix)

    def mask(sorted_spans: Column) -> Column:
        running_max_ends = array_prepend(prefix_scan(sorted_spans.end, greatest), 0)
        return let(
            running_max_ends,
            lambda max_ends: let(
                split(text, ""),
                lambda chars: build_masked_text(sorted_spans, max_ends, chars),
            ),
        )

    def to_sort_key(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    return let(
        sort_array(transform(spans, to_sort_key)),
        lambda sorted_spans: when(size(sorted_spans) > 0, mask(sorted_spans)).otherwise(
            text
        ),
    )


def _score_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for every match, with a null score if the match fails validation.

    Spark returns matches without offsets, so offsets and context come from the gaps between them.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            score = _score_with_context(recognizer, gaps[index], gaps[index + 1])
            return struct(
                lit(recognizer.kind).alias("kind"),
                (end - length(matches[index])).alias("start"),
                end.alias("end"),
                when(recognizer.confirm(matches[index]), score).alias("score"),
            )

        offset_deltas = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return transform(prefix_scan(offset_deltas, operator.add), build_span)

    def to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(_empty_spans())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), to_spans)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context = concat_ws(
        " ", right(before, lit(_CHARS_BEFORE)), left(after, lit(_CHARS_AFTER))
    )

    def contains_any(words: Sequence[str]) -> Column:
        pattern = rf"(?iu)\b(?:{'|'.join(words)})\b"
        return context.rlike(pattern).cast("int") if words else lit(0)

    adjustment = (
        contains_any(recognizer.supporting_words) * _SUPPORT
        - contains_any(_NEGATIVE_CONTEXT_WORDS) * _DOUBT
    )
    return F.round(least(adjustment + recognizer.score, lit(1.0)), 2)


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)
