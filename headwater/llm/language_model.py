"""Document scoring with a word-level recurrent language model and a unigram baseline.

Both training and scoring take documents encoded by ``Vocabulary.encode``::

    vocabulary = Vocabulary.count(reference_df)
    model = LanguageModel.fit(vocabulary, vocabulary.encode(reference_df))
    scores_df = model.score(vocabulary.encode(crawl_df))
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from headwater.llm import ragged
from headwater.llm.corpus import seeded_hash
from headwater.llm.learning import Adam
from headwater.llm.model_files import read_model, write_model
from headwater.llm.recurrent_network import SYMBOLS, RecurrentNetwork
from headwater.llm.tasks import sum_arrays
from headwater.llm.vocabulary import END_SYMBOL, SYMBOL_TYPE, Vocabulary

# Training runs one epoch, in steps. Each step has a data share (in sixteenths) and a learning rate.
_STEP_SHARES = (1, 3, 4, 8)
_STEP_RATES = (0.02, 0.015, 0.008, 0.003)
_UNUSED_MASS = 1e-9
_MODEL_FORMAT = "language-model/1"


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the recurrent network that predicts its symbols."""

    vocabulary: Vocabulary
    network: RecurrentNetwork

    @classmethod
    def fit(cls, vocabulary: Vocabulary, encoded_df: DataFrame, seed: int = 0) -> Self:
        """Train on all encoded texts. With empty input, the network predicts unigram frequencies.

        Each step uses a new subset of the texts. Every task trains on its own partition, and the
        weights are then averaged. The network therefore depends slightly on input partitioning,
        unlike the word counts.
        """
        priors = np.full(SYMBOLS, _UNUSED_MASS)
        priors[: len(vocabulary.alphabet.masses)] = vocabulary.alphabet.masses
        network = RecurrentNetwork.untrained(priors, END_SYMBOL, seed)
        texts_df = encoded_df.select("symbols")
        bucket = seeded_hash(seed, "symbols") % sum(_STEP_SHARES)
        bucket_ranges = pairwise(ragged.lengths_to_offsets(_STEP_SHARES).tolist())
        for (low, high), lr in zip(bucket_ranges, _STEP_RATES):
            network = _train_and_average(
                network, texts_df.filter(bucket.between(low, high - 1)), lr
            )
        return cls(vocabulary, network)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the network and word count table to a directory with no existing model."""
        self.vocabulary.counts.write.parquet(f"{path}/counts")
        weights = self.network.weights.flat.tolist()
        num_common = len(self.vocabulary.common)
        write_model(
            spark, path, _MODEL_FORMAT, weights=weights, broadcast_words=num_common
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``. Use its ``vocabulary`` to encode documents to score."""
        saved = read_model(spark, path, _MODEL_FORMAT)
        vocabulary = Vocabulary.of(
            spark.read.parquet(f"{path}/counts"), saved["broadcast_words"]
        )
        network = RecurrentNetwork.untrained(np.ones(SYMBOLS), END_SYMBOL)
        network.weights.flat[:] = saved["weights"]
        return cls(vocabulary, network)

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Return the log10 probability of each row's full text under both models.

        The output columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``base_score`` (unigram model with add-one smoothing) and ``score`` (the network). A null or
        empty text is scored as just the end token. Duplicate rows and null ids are preserved, and
        empty input gives empty output.
        """
        network = self.network
        vocabulary = self.vocabulary

        # Use full batches rather than slices, so that long texts can be processed together.
        @arrow_udf("double")
        def score_symbols(symbols: pa.Array) -> pa.Array:
            log_likelihoods = network.log_likelihoods(
                *ragged.unpack(symbols, SYMBOL_TYPE)
            )
            return pa.array(log_likelihoods / np.log(10))

        scored_df = encoded_df.withColumn("log_symbols", score_symbols("symbols"))
        log_total = float(np.log10(vocabulary.tokens + vocabulary.distinct_tokens + 1))
        return vocabulary.with_rare_words(scored_df, encoded_df).select(
            "doc_id",
            "n_tokens",
            "n_known",
            (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
            expr("log_symbols + log_counts - log_masses AS score"),
        )


def _train_and_average(
    network: RecurrentNetwork, texts_df: DataFrame, lr: float
) -> RecurrentNetwork:
    """Train a copy of the network in each task and average the copies, weighted by token count."""
    initial = network.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        local_network = replace(network, weights=initial.holding(initial.flat.copy()))
        optimizer = Adam(local_network.weights)
        num_tokens = 0
        for batch in batches:
            symbols, _ = ragged.unpack(batch["symbols"], SYMBOL_TYPE)
            local_network.learn(symbols, optimizer, lr)
            num_tokens += len(symbols)
        yield np.append(local_network.weights.flat.astype(float), 1) * num_tokens

    total = sum_arrays(texts_df, train_partition, len(initial.flat) + 1)
    if not total[-1]:
        return network
    return replace(
        network, weights=initial.holding((total[:-1] / total[-1]).astype(np.float32))
    )
