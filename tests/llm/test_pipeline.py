"""End-to-end pipeline tests on a corpus with injected defects. The toxic term is a made-up word."""

import pytest

import corpus_pipeline
from headwater.llm.corpus import read_table, stored
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    TextGenerator,
    documents,
    collect_doc_ids,
    make_edge_case_rows,
)
from tests.rows import frame


def write_corpus(corpus_dir, rows, labels=(), benchmark_items=()) -> str:
    documents(rows).write.parquet(f"{corpus_dir}/documents.parquet")
    frame("doc_id bigint, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    frame("item_id bigint, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def run_stages(spark, corpus_dir: str) -> list:
    results = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], corpus_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert collect_doc_ids(results[-1]) == collect_doc_ids(results[-2])
    return results[1:]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    generator = TextGenerator(4)
    clean = [generator.text(150) for _ in range(200)]
    benchmark_text = generator.text(30)
    contaminated = [
        f"{generator.text(100)} {benchmark_text} {generator.text(100)}"
        for _ in range(10)
    ]
    duplicates = [generator.edited(text, i % 2) for i, text in enumerate(clean[:20])]
    toxic = [" grxhound ".join(generator.text(30) for _ in range(4)) for _ in range(40)]
    texts = [*clean, *contaminated, *duplicates, *toxic]
    rows = [
        (doc_id, text, "xx", "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id >= 230)) for doc_id in range(0, len(rows), 2)]
    corpus_dir = write_corpus(tmp_path, rows, labels, [(1, benchmark_text)])

    *filtered_dfs, mixed_df, tokens_df = run_stages(spark, corpus_dir)
    assert [collect_doc_ids(df) for df in filtered_dfs] == [
        list(range(size)) for size in (230, 210, 200)
    ]
    assert_rows_equal(
        mixed_df.select("source").groupBy("source").count(), zip("abc", (125, 50, 25))
    )
    assert_rows_equal(corpus_pipeline.run(spark, corpus_dir), tokens_df)


def test_failed_run_resumes_without_rerunning_completed_stages(
    spark, tmp_path, configure, monkeypatch
):
    calls = []

    def fail_on_first_call(name, stage):
        def wrapper(*args):
            calls.append(name)
            df = stage(*args)
            return (
                df.filter("raise_error('stop') IS NULL")
                if calls.count(name) == 1
                else df
            )

        return name, wrapper

    def filter_documents(spark, docs_df, corpus_dir):
        return docs_df.filter("doc_id > 1")

    stages = {"filter": filter_documents, "tokens": corpus_pipeline.write_token_ids}
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [fail_on_first_call(*item) for item in stages.items()],
    )
    corpus_dir = write_corpus(tmp_path, [(1, "a"), (2, "b"), (3, "c")])
    configure({corpus_pipeline.OUTPUT_SETTING: f"{corpus_dir}/tokens"})
    configure({corpus_pipeline.WORK_SETTING: f"{corpus_dir}/work"})
    for _ in stages:
        with pytest.raises(Exception, match="stop"):
            corpus_pipeline.run(spark, corpus_dir)
    assert collect_doc_ids(corpus_pipeline.run(spark, corpus_dir)) == [2, 3]
    assert calls == ["filter", "filter", "tokens", "tokens"]

    with pytest.raises(ValueError, match="another run"):
        corpus_pipeline.run(spark, write_corpus(tmp_path / "other", []))
    configure({corpus_pipeline.WORK_SETTING: f"{corpus_dir}/new-work"})
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, corpus_dir)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, tmp_path, as_if_large, rows
):
    results = run_stages(
        spark, write_corpus(tmp_path, rows, [(None, None)], [(None, None)])
    )
    assert results[-1].isEmpty() == (not rows)
