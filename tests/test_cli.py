"""End-to-end CLI tests. All input data is synthetic."""

import json

import pytest

from quadrille import cli
from quadrille.jobs.incremental import CurrentRatings
from quadrille.jobs.serving import UserFactors
from quadrille.operators.recommend.factors import FactorModel
from quadrille.sources.formats import read_word_counts
from quadrille.streaming.readings import AlertStream
from tests.odd_tables import write_rows
from tests.support import as_dict, make_timestamp, write_text_file


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_word_count_fails_if_output_exists(spark, run, tmp_path, capsys):
    command = (
        "word-count",
        write_text_file(tmp_path / "in", ["a, a"]),
        tmp_path / "out",
        "--drop-empty",
    )
    assert (run(*command), run(*command)) == (0, 1)
    assert "already exists" in capsys.readouterr().err
    assert as_dict(read_word_counts(spark, str(tmp_path / "out"))) == {"a": 2}


def test_missing_input_error_includes_filename(run, tmp_path, capsys):
    assert run("word-count", tmp_path / "absent.txt", tmp_path / "out") == 1
    assert "absent.txt" in capsys.readouterr().err


def test_page_rank(spark, run, tmp_path):
    pages_path = write_text_file(tmp_path / "in", ["a: b", "b: a, c"])
    assert run("page-rank", pages_path, 1, tmp_path / "out") == 0
    ranks = as_dict(spark.read.parquet(str(tmp_path / "out")))
    assert ranks == pytest.approx({"a": 0.575, "b": 1, "c": 0.575})


def test_strict_load_writes_nothing_on_malformed_input(run, tmp_path, capsys):
    labels_path = write_text_file(tmp_path / "in", ["1", "maybe"])
    assert (
        run("load", labels_path, tmp_path / "out", "--format", "labels", "--strict")
        == 1
    )
    assert "'maybe'" in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_alert_stream_uses_tuned_detector(spark, run, tmp_path, capsys):
    points_path = write_text_file(
        tmp_path / "points", [f"{n % 3},{n % 4}" for n in range(24)] + ["9,-9"]
    )
    labels_path = write_text_file(tmp_path / "labels", ["0"] * 24 + ["1"])
    assert (
        run("bivariate", points_path, points_path, labels_path, tmp_path / "fit") == 0
    )
    assert json.loads(capsys.readouterr().out.splitlines()[0])["n_outliers"] == 1

    (tmp_path / "inbox").mkdir()
    readings = [
        (n, "h", None, make_timestamp(), "live", 1.0 + 50 * n, 1.0, None)
        for n in range(2)
    ]
    write_rows(tmp_path / "inbox/first.parquet", "server_readings", readings)
    paths = [str(tmp_path / name) for name in ("inbox", "stream", "fit/report.json")]
    assert run("stream", *paths[:2], "--kind", "alerts") == 1
    assert run("stream", *paths[:2], "--kind", "alerts", "--detector", paths[2]) == 0
    assert [
        row.reading_id for row in AlertStream(spark, *paths).alerts.read().collect()
    ] == [1]


def test_recommend(run, tmp_path, capsys):
    bulk_ratings = [
        f"{user}::{item}::{item}::0" for user in range(1, 20) for item in (1, 2, 3)
    ]
    files = {
        "ratings": bulk_ratings,
        "personal": ["0::1::2::0"],
        "movies": ["1::Own", "3::Suggested"],
    }
    paths = [write_text_file(tmp_path / name, lines) for name, lines in files.items()]
    options = ("--reg", 0.1, "--rank", 1, "--iterations", 3)
    assert run("recommend", *paths, tmp_path / "log", tmp_path / "out", *options) == 0
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("gain_pct", "Own", "Suggested"))


def test_merge(spark, run, tmp_path):
    write_rows(
        tmp_path / "batch", "ratings", [(1, 2, 3.0, make_timestamp(), make_timestamp())]
    )
    assert (
        run("merge", tmp_path / "batch", tmp_path / "table", "--kind", "ratings") == 0
    )
    assert CurrentRatings(spark, str(tmp_path / "table")).read().count() == 1


def test_named_queries(spark, run, odd_folder, tmp_path, capsys):
    assert run("query", "feature_stats", odd_folder, "--output", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 33
    assert run("query", "nonsense", odd_folder) == 1
    assert "link_degrees: Every page's degrees" in capsys.readouterr().err


def test_query_resumes_from_persisted_state(run, odd_folder, tmp_path):
    command = ("query", "page_rank_resume", odd_folder, "--keep", tmp_path)
    assert run(*command) == 0
    commits = sorted(tmp_path.glob("resumable-ranks/_commits/*"))
    assert commits and run(*command) == 0
    assert sorted(tmp_path.glob("resumable-ranks/_commits/*")) == commits


def test_persisted_model_has_fixed_path_and_is_not_overwritten(
    run, odd_folder, tmp_path
):
    command = ("query", "multivariate_scores", odd_folder, "--keep", tmp_path)
    assert (run(*command), run(*command)) == (0, 1)
    assert json.loads((tmp_path / "multivariate-model/model.json").read_text())["n"] > 0


def test_serving_from_saved_model(spark, run, tmp_path, capsys):
    model_path, ratings_path, movies_path, recs_path, users_path = (
        tmp_path / name for name in ("m", "r", "c", "lists", "users")
    )
    factors_df = spark.createDataFrame(
        [(1, [1.0]), (2, [2.0])], "id bigint, factors array<double>"
    )
    FactorModel(factors_df, factors_df, rank=1).save(str(model_path))
    write_rows(
        ratings_path, "ratings", [(1, 1, 3.3, make_timestamp(), make_timestamp())]
    )
    write_rows(movies_path, "movies", [(1, 1, "Seen", None), (2, 2, "Suggested", None)])

    assert (
        run("evaluate", model_path, ratings_path) == 0
        and "rmse" in capsys.readouterr().out
    )
    assert (
        run("publish", model_path, ratings_path, movies_path, recs_path, "--top", 1)
        == 0
    )
    assert capsys.readouterr().out.count("Suggested") == 2
    assert (
        run("refresh", model_path, ratings_path, users_path, "--since", "2025-06-01")
        == 0
    )
    assert as_dict(UserFactors(spark, str(users_path)).read()) == {
        1: [pytest.approx(3.0)],
        2: [2.0],
    }
