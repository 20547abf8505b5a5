import random

import numpy as np
import pytest

from quadrille.llm.byte_network import ByteConvNet
from quadrille.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import get_physical_plan

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"aa": "ka lo mi tu", "bb": "ak ol im ut", "cc": "ша ло ми ту"}


def make_labelled_rows(seed, n_words):
    rng = random.Random(seed)
    return [
        (i, generate_text(rng, n_words, SYLLABLES[lang]), lang)
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(0, 60),
        (None, None, "zz"),
        (1, "123", "zz"),
        (2, "unlabelled", None),
    ]
    return LanguageModel.fit(documents(spark, rows, "lang string"), steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteConvNet(
        *[w.astype(np.float64) for w in ByteConvNet.untrained(3, 2, rng).weights]
    )
    windows = rng.integers(0, 256, (5, 20)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(5), labels]).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        loss_before = compute_loss()
        weights += 1e-6 * gradient
        assert (compute_loss() - loss_before) / 1e-6 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_saved_model_preserves_predictions_and_cannot_be_overwritten(
    spark, model, tmp_path
):
    docs = documents(spark, [row[:2] for row in make_labelled_rows(2, 8)])
    for name, original in {
        "trained": model,
        "untrained": LanguageModel((), None),
    }.items():
        path = f"{tmp_path}/{name}.json"
        original.save(spark, path)
        loaded = LanguageModel.load(spark, path)
        assert (
            identify_languages(docs, loaded).collect()
            == identify_languages(docs, original).collect()
        )
        with pytest.raises(FileExistsError):
            original.save(spark, path)


def test_identifies_language_of_unseen_texts(spark, model):
    predictions = identify_languages(
        documents(spark, make_labelled_rows(1, 8), "lang string"), model
    ).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.97


def test_prediction_uses_entire_text(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 5_000, SYLLABLES['aa'])} {generate_text(rng, 15_000, SYLLABLES['bb'])}"
    [row] = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.75, abs=0.03))


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 34 = €46 😀")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [(row.doc_id, row.text) for row in predictions] == rows
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == (0 < row.score <= 1) == has_letter


def test_training_ignores_ids_row_order_and_duplicates(spark, model):
    rows = [
        (None, text, lang) for _, text, lang in reversed(make_labelled_rows(0, 60) * 2)
    ]
    retrained_model = LanguageModel.fit(
        documents(spark, rows, "lang string").repartition(3), steps=150
    )
    np.testing.assert_allclose(
        retrained_model.network.filters, model.network.filters, atol=1e-4
    )


def test_filter_keeps_rows_unchanged_and_runs_inference_once(spark, model):
    docs = documents(
        spark,
        [*make_labelled_rows(3, 20), (100, None, "aa"), (101, "?!", "aa")],
        "lang string",
    )
    filtered_df = filter_by_language(docs, model, languages=["aa", "cc"])
    assert (
        filtered_df.collect() == docs.filter("lang <> 'bb' AND doc_id < 100").collect()
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained_model = LanguageModel.fit(documents(spark, [], "lang string"))
    docs = documents(spark, [(1, "words"), (2, "1")])
    assert {
        row.lang_pred for row in identify_languages(docs, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language(docs, untrained_model).collect()
    ] == [1]
    assert identify_languages(documents(spark, []), untrained_model).count() == 0
