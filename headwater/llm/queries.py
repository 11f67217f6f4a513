"""Entry points that run each operator on a directory of tables with production settings."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from headwater import workspace
from headwater.llm.corpus import in_fold, read_table
from headwater.llm.decontamination import build_contamination_report
from headwater.llm.html_extraction import extract_main_text
from headwater.llm.language_id import LanguageIdentifier
from headwater.llm.language_model import LanguageModel
from headwater.llm.mixing import cyclic_weights, plan_mix
from headwater.llm.near_duplicates import cluster_by_jaccard
from headwater.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from headwater.llm.shingles import JaccardSimilarity
from headwater.llm.token_files import TokenFiles
from headwater.llm.toxicity import THRESHOLD, ToxicityModel
from headwater.llm.vocabulary import Vocabulary

SOURCE_WEIGHTS = cyclic_weights([5, 2, 1])
TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by at least 85% Jaccard similarity on four-word shingles."""
    clusters = cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), JaccardSimilarity(4, 85)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a third of them held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a digest for the core PII types."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans([kind])).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        to_json("passages").alias("passages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    decisions = plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).decisions()
    return decisions.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination."""
    documents = read_table(spark, data_dir, "documents")
    return build_contamination_report(
        documents, read_table(spark, data_dir, "benchmark")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out a seventh of them from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    vocabulary = Vocabulary.count(documents.filter(~held_out))
    encoded = vocabulary.encode(documents)
    model = LanguageModel.fit(vocabulary, encoded.filter(~held_out))
    return model.score(encoded).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and return per-document metadata read back from the files."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and return their ``token_positions``.

    Output defaults to the shared scratch directory, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    files = TokenFiles(spark, output_dir or workspace.new_scratch_path(spark, "tokens"))
    files.write(documents, tokenizer_path, END_OF_DOCUMENT)
    return token_positions(files)


def token_positions(files: TokenFiles) -> DataFrame:
    """Return each document's offset, token count and token id checksum from completed token files."""
    return files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
