"""Tests for language identification: byte network gradients and accuracy on unseen text."""

import numpy as np
import pyarrow as pa
import pytest

from headwater.llm import queries
from headwater.llm.byte_network import ByteNetwork, split_byte_windows
from headwater.llm.corpus import read_table
from headwater.llm.language_id import LanguageIdentifier
from headwater.llm.toxicity import ToxicityModel
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    TextGenerator,
    documents,
    collect_doc_ids,
    make_numbered_documents,
    make_edge_case_rows,
)
from tests.llm.gradients import assert_gradient

LANGUAGES = {
    "aa": TextGenerator(1, "ka lo mi nu pe ra"),
    "bb": TextGenerator(2, "ak ol im un ep ar"),
    "cc": TextGenerator(3, "жа ко ли ну ре"),
}


def make_labelled_rows(**counts: int) -> list[tuple]:
    labels = [lang for lang, count in counts.items() for _ in range(count)]
    return [
        (doc_id, LANGUAGES[lang].text(40), lang) for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        documents(make_labelled_rows(aa=600, bb=40, cc=20)), max_examples=150
    )


def test_gradient_matches_finite_differences():
    network = ByteNetwork(3)
    network.weights = network.weights.holding(network.weights.flat.astype(float))
    windows, _, _ = split_byte_windows(
        pa.array([generator.text(30) for generator in LANGUAGES.values()])
    )
    labels = np.arange(len(windows)) % 3

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[labels, np.arange(len(labels))]
        ).mean()

    param_names = ("embedding", "filters", "filter_bias", "output", "output_bias")
    assert_gradient(
        network.weights, network.gradient(windows, labels), compute_loss, *param_names
    )


def test_save_load_round_trip_rejects_overwrite_and_wrong_model_type(
    spark, identifier, tmp_path
):
    model_dir = str(tmp_path)
    docs_df = documents(make_labelled_rows(aa=3, bb=3, cc=3))
    identifier.save(spark, model_dir)
    assert_rows_equal(
        LanguageIdentifier.load(spark, model_dir).predict(docs_df),
        identifier.predict(docs_df),
    )
    with pytest.raises(FileExistsError):
        identifier.save(spark, model_dir)
    with pytest.raises(ValueError, match="language-id"):
        ToxicityModel.load(spark, model_dir)


def test_learns_rare_languages_from_bounded_sample(identifier):
    unseen_rows = make_labelled_rows(aa=30, bb=30, cc=30)
    predictions_df = identifier.predict(documents(row[:2] for row in unseen_rows))
    assert_rows_equal(
        predictions_df.drop("score"),
        [(doc_id, lang) for doc_id, _, lang in unseen_rows],
    )


def test_prediction_uses_full_text(identifier):
    text = f"{LANGUAGES['aa'].text(2000)} {LANGUAGES['bb'].text(6000)}"
    ((_, lang, score),) = collect_sorted_rows(
        identifier.predict(make_numbered_documents([text]))
    )
    assert lang == "bb" and score == pytest.approx(0.75, abs=0.1)


def test_texts_without_letters_are_undetermined(identifier):
    predictions_df = identifier.predict(
        make_numbered_documents([None, "", " 12, 3! 😀"])
    ).drop("doc_id")
    assert_rows_equal(predictions_df, [("und", 0.0)] * 3)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(make_edge_case_rows())
    model = LanguageIdentifier.fit(docs_df)
    assert sorted(model.languages) == ["xx", "yy"]
    assert collect_doc_ids(
        model.predict(docs_df).filter("score BETWEEN 0 AND 1")
    ) == collect_doc_ids(make_edge_case_rows())
    assert model.predict(documents([])).isEmpty()
    untrained_predictions_df = LanguageIdentifier.fit(documents([])).predict(docs_df)
    assert_rows_equal(
        untrained_predictions_df.drop("doc_id").distinct(), [("und", 0.0)]
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
