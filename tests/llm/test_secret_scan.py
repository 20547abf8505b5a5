"""All keys, tokens and passwords in this module are fake test data."""

import random
import string

import pytest
from pyspark.sql.functions import lit

from quadrille.llm.markov import RandomnessModel, generate_labeled_samples
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

TEXT_FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "secret",
        "ſecret",
        "TOKEN",
        "api_key",
        "apiKey",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
    ],
    *[
        "AKIA",
        "AKIA0123456789A",
        "B",
        "abcdef0123456789",
        "0",
        "hunter2",
        "x.y/z+",
        "😀",
        "é",
        "\n",
    ],
]
IDENTIFIERS = [
    "getUserAccountBalance",
    "MAXIMUM_RETRY_ATTEMPTS",
    "internationalization",
    "my-holiday-photos-2024",
    "usr/share/documentation",
    "AbstractSingletonProxyFactoryBean",
    "4111111111111111",
    "2024-01-31-23-59-59",
    "------------------------",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = documents(
        spark, [(i, generate_text(rng, 80)) for i in range(50)] + make_edge_case_rows()
    )
    return RandomnessModel.fit(generate_labeled_samples(docs))


def test_model_learns_randomness_from_labels(spark):
    samples = [
        ("abababab", True),
        ("cdcdcdcd", False),
        (None, True),
        ("ab", None),
        ("é", False),
    ] * 200
    fitted_model = RandomnessModel.fit(
        spark.createDataFrame(samples, "value string, is_random boolean")
    )
    random_score, non_random_score = (
        spark.range(1)
        .select(*[fitted_model.log_ratio(lit(x)) for x in ("abab", "cdcd")])
        .first()
    )
    assert random_score > 5 and non_random_score < -5


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    assert RandomnessModel.load(spark, f"{tmp_path}/model.json") == model
