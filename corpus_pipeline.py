"""Corpus preparation pipeline: toxicity filtering, dedup, decontamination, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves its input columns, regardless of their names.

Null and empty texts are never flagged as toxic, duplicate or contaminated, and are encoded as a
single EOS token. Texts are never truncated. Duplicate rows that contain words are reduced to one,
and ties on id are broken by the lowest text hash. Null ids and sources are kept, and empty input
produces empty output.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from headwater import workspace
from headwater.llm.corpus import read_table
from headwater.llm.decontamination import drop_contaminated
from headwater.llm.mixing import plan_mix
from headwater.llm.near_duplicates import drop_near_duplicates
from headwater.llm.queries import SOURCE_WEIGHTS, export_tokens, token_positions
from headwater.llm.stage_tables import StageTables
from headwater.llm.token_files import TokenFiles
from headwater.llm.toxicity import ToxicityModel
from headwater.session import build_session

# Spark config key: a new output directory for the token files. Defaults to the shared directory.
OUTPUT_SETTING = "spark.headwater.tokenFolder"
# Spark config key: the directory for stage outputs. Reuse the same directory to resume a run.
WORK_SETTING = "spark.headwater.stageFolder"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``documents`` and ``labels`` tables."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return ToxicityModel.fit(training_docs, labels).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return plan_mix(docs, SOURCE_WEIGHTS).rows()


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's position; resumed runs reuse complete output."""
    output_dir, work_dir = (
        spark.conf.get(key, None) for key in (OUTPUT_SETTING, WORK_SETTING)
    )
    if (
        output_dir
        and work_dir
        and (token_files := TokenFiles(spark, output_dir)).is_complete()
    ):
        return token_positions(token_files)
    return export_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output for the next stage.

    A new run fails fast if the output directory already contains token files. A resumed run skips
    completed stages, so the input tables must not change between attempts.
    """
    output_dir, work_dir = (
        spark.conf.get(key, None) for key in (OUTPUT_SETTING, WORK_SETTING)
    )
    tables = StageTables(
        spark, work_dir or workspace.new_scratch_path(spark, "pipeline")
    )
    if output_dir and not tables.is_started():
        TokenFiles(spark, output_dir).require_unused()
    docs = read_table(spark, sf_dir, "documents")
    tables.claim({"data": sf_dir, "output": output_dir or None})
    for name, stage in STAGES:
        docs = tables.result(name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    parser.add_argument(
        "--work", help="folder for the stages' results; name it again to resume"
    )
    options = parser.parse_args()
    spark = build_session(options.master, {OUTPUT_SETTING: options.output})
    tables = StageTables(
        spark, options.work or workspace.new_scratch_path(spark, "pipeline")
    )
    spark.conf.set(WORK_SETTING, tables.folder)
    (token_count,) = (
        run(spark, options.data).selectExpr("coalesce(sum(n_tokens), 0)").first()
    )
    for name, _ in STAGES:
        print(f"{tables.finished(name).count():>15,} documents after {name}")
    print(f"{token_count:>15,} tokens in {options.output}")


if __name__ == "__main__":
    main()
