"""Tests for loading text files. All input lines, including the malformed ones, are synthetic."""

import gzip

import pytest

from quadrille.jobs import loads
from quadrille.sources import formats
from quadrille.sources.quarantine import STRICT, MalformedInputError, QuarantinePolicy
from quadrille.sources.text import read_lines
from quadrille.tuning import settings
from tests.support import as_dict, assert_same_rows, write_text_file


def test_line_numbers_do_not_depend_on_file_splits(spark, tmp_path, any_limits):
    (tmp_path / "in").mkdir()
    lines = [str(n) if n % 50 else "?" for n in range(3000)]
    write_text_file(tmp_path / "in/a.txt", lines[:100])
    write_text_file(tmp_path / "in/b.txt", lines[100:2900])
    (tmp_path / "in/c.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[2900:]).encode())
    )
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": 997,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_splits_conf):
        assert (
            read_lines(spark, str(tmp_path / "in"))
            .select("split_start")
            .distinct()
            .count()
            > 9
        )
        labels = loads.load_labels(spark, str(tmp_path / "in"))
    assert as_dict(labels) == {n: n for n in range(3000) if n % 50}


@pytest.mark.parametrize(
    ("load", "lines"),
    [
        (loads.load_features, ["1,2", "1,2,3", "3,4"]),
        (loads.load_labels, ["1", "x"]),
        (loads.load_ratings, ["1::2::3::4", "1::2::3"]),
        (loads.load_comma_ratings, ["1,2,3", "1,2,Infinity"]),
        (loads.load_catalogue, ["1::Title", "one::Title"]),
        (loads.load_edges, ["a: b", " : b"]),
        (loads.load_adjacency, ["a: b", ":,"]),
    ],
)
def test_malformed_line_fails_strict_load_and_is_quarantined_otherwise(
    spark, tmp_path, load, lines
):
    path = write_text_file(tmp_path / "in.txt", lines)
    with pytest.raises(MalformedInputError, match=f"1 of {len(lines)} lines"):
        load(spark, path, STRICT)
    assert (
        load(spark, path, QuarantinePolicy(str(tmp_path / "bad"))).count()
        == len(lines) - 1
    )
    (quarantined,) = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert (
        quarantined.line == lines[1]
        and quarantined.file.endswith("in.txt")
        and quarantined.reason
    )


def test_strict_load_accepts_valid_input(spark, tmp_path):
    path = write_text_file(tmp_path / "in.txt", [" 1e1 ,-.5,", "+2.,3"])
    assert as_dict(loads.load_features(spark, path, STRICT)) == {
        0: [10, -0.5],
        1: [2, 3],
    }


def test_very_wide_lines_are_parsed(spark, tmp_path):
    path = write_text_file(tmp_path / "in.txt", [",".join(map(str, range(20_000)))])
    assert loads.load_features(spark, path, STRICT).first().features == list(
        range(20_000)
    )


def test_join_labels_counts_unmatched_rows(spark, tmp_path):
    points_path = write_text_file(
        tmp_path / "x.txt", ["1,1", "bad", "3,3", "4,4", "5,5"]
    )
    labels_path = write_text_file(tmp_path / "y.txt", ["0", "1", "?", "2"])
    loaded = loads.load_measurements(spark, {"x": (points_path, 2)}, {"y": labels_path})
    join_result = loads.join_labels(loaded["x"], loaded["y"])
    assert_same_rows(join_result.pairs, [(0, [1.0, 1.0], 0), (3, [4.0, 4.0], 2)])
    assert (join_result.n_unlabelled_points, join_result.n_unused_labels) == (2, 1)


def test_validation_reports_rejected_lines_and_counts_per_file(spark, tmp_path):
    rows = [
        ("a", 1, "1"),
        ("a", 2, None),
        ("a", 3, "1,2"),
        ("b", 4, "1.0"),
        ("c", 5, "0"),
    ]
    lines = spark.createDataFrame(rows, "file string, line_id bigint, line string")
    result = loads.validate([formats.parse_labels(lines)], ["line_id"], str(tmp_path))
    assert_same_rows(
        result.rejected,
        [
            ("a", 2, None, "blank"),
            ("a", 3, "1,2", "field_count"),
            ("b", 4, "1.0", "bad_number"),
        ],
    )
    assert_same_rows(result.tally, [("a", 1, 2), ("b", 0, 1), ("c", 1, 0)])
