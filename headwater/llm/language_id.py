"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, length, lit, substring, when

from headwater.llm import ragged
from headwater.llm.byte_network import ByteNetwork, split_byte_windows
from headwater.llm.corpus import SEEDED_HASH_BITS, seeded_hash, sanitize_text
from headwater.llm.model_files import read_model, write_model
from headwater.llm.tasks import sliced_udf, struct_array
from headwater.operators.checkpoints import measure

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_EXCERPT_CHARS = 256
_MODEL_FORMAT = "language-id/1"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier consisting of a network and its class labels."""

    languages: tuple[str, ...]
    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 20_000,
        steps_per_language: int = 200,
        seed: int = 0,
    ) -> Self:
        """Train on ``text`` and ``lang``, ignoring rows with no label or no letters.

        Samples at most ``max_examples`` rows, with an equal quota per language, and takes an
        excerpt from each at a random offset. For a given seed, sampling depends only on row
        contents.
        """
        examples = _sample_examples(labelled_df, max_examples, seed).toArrow()
        languages = examples["lang"].combine_chunks().dictionary_encode()
        network = ByteNetwork(len(languages.dictionary), seed)
        if examples.num_rows:
            windows, _, offsets = split_byte_windows(
                examples["excerpt"].combine_chunks()
            )
            labels = languages.indices.to_numpy()[ragged.owners(offsets)]
            network.fit(windows, labels, steps_per_language * len(languages.dictionary))
        return cls(tuple(languages.dictionary.to_pylist()), network)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that does not already contain one."""
        weights = self.network.weights.flat.tolist()
        write_model(
            spark, path, _MODEL_FORMAT, languages=self.languages, weights=weights
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``. Its predictions match the original's exactly."""
        saved = read_model(spark, path, _MODEL_FORMAT)
        network = ByteNetwork(len(saved["languages"]))
        network.weights.flat[:] = saved["weights"]
        return cls(tuple(saved["languages"]), network)

    def predict(self, documents_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row, including duplicates.

        Every window of the text is classified. The score is the language's mean probability over
        all bytes, with ties broken by the order of ``languages``. Null texts and texts without
        letters get ``und`` and a score of 0, as do all texts if the model had no training data.
        Null ids are preserved.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        network = self.network

        def predict_batch(texts: pa.Array) -> pa.Array:
            windows, sizes, offsets = split_byte_windows(texts)
            class_scores = np.zeros((len(labels), len(texts)))
            if len(labels) > 1:
                weighted_probs = network.probabilities(windows) * sizes
                class_scores[:-1] = [
                    ragged.sum_sequences(row, offsets) for row in weighted_probs
                ]
            totals = class_scores.sum(axis=0)
            best_class = np.where(
                totals > 0, class_scores.argmax(axis=0), len(labels) - 1
            )
            score = class_scores.max(axis=0) / np.where(totals > 0, totals, 1)
            return struct_array(lang_pred=labels.take(best_class), score=score)

        text = col("text")
        prediction = sliced_udf(predict_batch, "lang_pred string, score double")(
            when(text.rlike(_LETTER_PATTERN), text).otherwise("")
        )
        texts_df = documents_df.select("doc_id", sanitize_text().alias("text"))
        return texts_df.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )


def _sample_examples(labelled_df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` distinct excerpts. Duplicate rows share a hash and count once."""
    valid_df = labelled_df.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    lang_counts = measure(valid_df.groupBy("lang").count())
    text = col("text")
    text_hash = seeded_hash(seed, "text")
    rank = text_hash / 2.0**SEEDED_HASH_BITS * col("count")
    start = text_hash % greatest(length(text) - _EXCERPT_CHARS + 1, lit(1))
    excerpt = substring(text, start.cast("int") + 1, _EXCERPT_CHARS)
    return (
        valid_df.join(lang_counts.join_side, "lang")
        .filter(
            when(rank <= limit / max(lang_counts.rows, 1), text.rlike(_LETTER_PATTERN))
        )
        .select(rank.alias("rank"), "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("rank", "lang", "excerpt")
        .limit(limit)
    )
