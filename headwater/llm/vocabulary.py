"""Count corpus tokens and encode texts as the symbols that a network predicts.

Tokens are the words from ``split_words`` plus an end token. Each frequent word has a dedicated
symbol; all other words share a symbol by word shape. Within a shared symbol, words are weighted by
their add-one smoothed counts, with mass reserved for one unknown word. The counts cover the whole
corpus, so they are looked up with a join; only the most frequent words are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from headwater.llm import ragged
from headwater.llm.corpus import collect_top_k, stored, sanitize_text
from headwater.llm.recurrent_network import SYMBOLS
from headwater.llm.tasks import map_slices, share, sliced_udf, struct_array
from headwater.llm.words import (
    TokenizedTexts,
    lookup_distinct_indices,
    lookup_indices,
    split_words,
)

END_SYMBOL, SYMBOL_TYPE = 0, np.int16
# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""
_ENCODED_SCHEMA = """
    symbols binary, n_tokens bigint, n_known bigint,
    log_counts double, log_masses double, rare array<string>"""


def word_shapes(words: pa.Array) -> pa.Array:
    """Return each word's first two characters, plus its last one if that is not alphanumeric."""
    last_char = pc.utf8_slice_codeunits(words, -1)
    suffix = pc.if_else(pc.utf8_is_alnum(last_char), "", last_char)
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, 2), suffix, " "
    )


@dataclass(frozen=True)
class Alphabet:
    """Symbol table: the end token, frequent words, frequent shapes, and a fallback for the rest.

    ``masses`` holds the sum of the add-one smoothed word counts for each symbol.
    """

    words: pa.Array
    shapes: pa.Array
    masses: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, top_words: pa.Table, total_mass: int) -> Self:
        """Build the alphabet from ``counts`` and its ``top_words``, sorted by descending count."""
        end_count = sum(
            counts.filter(col("word") == _END_TOKEN).toArrow()["uses"].to_pylist()
        )
        dedicated = top_words.filter(pc.field("word") != _END_TOKEN)[
            : SYMBOLS // 2 - 1
        ].to_pydict()
        words = [_END_TOKEN, *dedicated["word"]]
        word_counts = np.array([end_count, *dedicated["uses"]])
        mass_by_shape = (
            counts.filter(~col("word").isin(words))
            .select(sliced_udf(word_shapes, "string")("word").alias("shape"), "uses")
            .groupBy("shape")
            .agg(expr("sum(uses + 1) AS mass"))
        )
        top_shapes = collect_top_k(
            stored(mass_by_shape), "mass", "shape", SYMBOLS - len(words) - 1
        )
        shape_masses = top_shapes["mass"].to_numpy()
        fallback_mass = (
            total_mass - (word_counts + (word_counts > 0)).sum() - shape_masses.sum()
        )
        masses = np.concatenate([word_counts, shape_masses, [fallback_mass]]) + 1.0
        return cls(pa.array(words), top_shapes["shape"].combine_chunks(), masses)

    def stream(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat symbol array, with an end symbol after each text, and the text offsets."""
        word_ids = lookup_indices(words.vocabulary, self.words)
        shape_ids = lookup_indices(word_shapes(words.vocabulary), self.shapes)
        shape_symbols = len(self.words) + np.where(
            shape_ids < 0, len(self.shapes), shape_ids
        )
        symbols = np.where(word_ids < 0, shape_symbols, word_ids).astype(SYMBOL_TYPE)[
            words.codes
        ]
        return np.insert(
            symbols, words.bounds[1:], END_SYMBOL
        ), ragged.lengths_to_offsets(words.lengths + 1)


@dataclass(frozen=True)
class _Encoder:
    """Broadcast state that tasks need to encode texts, excluding the counts of rare words."""

    alphabet: Alphabet
    common_words: pa.Array
    common_uses: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        symbols, offsets = self.alphabet.stream(words)
        log_masses = np.log10(self.alphabet.masses)
        common_indices = lookup_distinct_indices(words.vocabulary, self.common_words)
        counts = np.append(self.common_uses, 0)[common_indices]
        rare_indices = np.flatnonzero((counts == 0)[words.codes])
        rare_offsets = np.searchsorted(rare_indices, words.bounds)
        end_log_mass = log_masses[END_SYMBOL]
        return struct_array(
            symbols=ragged.pack(symbols, offsets),
            n_tokens=np.diff(offsets),
            n_known=words.lengths - np.diff(rare_offsets) + (end_log_mass > 0),
            log_counts=ragged.sum_sequences(
                np.log10(counts + 1)[words.codes], words.bounds
            )
            + end_log_mass,
            log_masses=ragged.sum_sequences(log_masses[symbols], offsets),
            rare=ragged.to_list_array(
                words.vocabulary.take(words.codes[rare_indices]), rare_offsets
            ),
        )


@dataclass(frozen=True)
class Vocabulary:
    """The corpus frequency (``uses``) of each ``word``, with total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    common: pa.Table

    @classmethod
    def count(cls, documents: DataFrame, broadcast_words: int = 1 << 18) -> Self:
        """Count the tokens in ``text``, treating nulls as empty and including duplicate rows."""
        texts = documents.select(sanitize_text().alias("text"))
        partial_counts = map_slices(
            texts, "text", _count_tokens, "word string, uses bigint"
        )
        counts = stored(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
        return cls.of(counts, broadcast_words)

    @classmethod
    def of(cls, counts: DataFrame, broadcast_words: int) -> Self:
        """Build a vocabulary from materialised ``counts``; symbol assignment is deterministic."""
        num_tokens, num_distinct = counts.selectExpr(
            "coalesce(sum(uses), 0)", "count(*)"
        ).first()
        top_words = collect_top_k(counts, "uses", "word", broadcast_words)
        return cls(
            counts,
            num_tokens,
            num_distinct,
            Alphabet.of(counts, top_words, num_tokens + num_distinct),
            top_words,
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Materialise the ``doc_id``, packed ``symbols`` and ``n_tokens`` of every row.

        Texts are tokenized once here, and both training and scoring reuse the result. A null or
        empty text is encoded as just the end token.
        """
        words = self.common["word"].combine_chunks()
        counts = self.common["uses"].to_numpy()
        encoder = share(documents.sparkSession, _Encoder(self.alphabet, words, counts))
        encode_udf = sliced_udf(
            lambda texts: encoder.value.encode(texts), _ENCODED_SCHEMA
        )
        encoded = documents.select("doc_id", encode_udf(sanitize_text()).alias("own"))
        return stored(
            encoded.select(
                "doc_id", monotonically_increasing_id().alias("row"), "own.*"
            )
        )

    def with_rare_words(self, df: DataFrame, encoded: DataFrame) -> DataFrame:
        """Add the contribution of rare words to ``n_known`` and ``log_counts`` in ``df``.

        ``df`` must be derived from ``encoded``. ``n_known`` is the number of in-vocabulary tokens,
        and ``log_counts`` is the sum of the logs of the add-one smoothed counts.
        """
        rare_totals = (
            encoded.selectExpr("row", "explode(rare) AS word")
            .join(self.counts.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                expr("count(*) AS more_n_known"),
                expr("sum(log10(uses + 1)) more_log_counts"),
            )
        )
        total_columns = ("n_known", "log_counts")
        return df.join(rare_totals, "row", "left").withColumns(
            {
                name: col(name) + coalesce(f"more_{name}", lit(0))
                for name in total_columns
            }
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"])
        tokens = pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])])
        counts = np.append(np.bincount(words.codes), len(batch))
        yield pa.record_batch([tokens, counts], ["word", "uses"])
