import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from quadrille.jobs.word_count import count_words_in_files
from quadrille.operators import words
from quadrille.plans import words as queries
from quadrille.sources.text import restore_text_files, write_lines
from tests.query_runs import LARGER_SAMPLE, ODD, parametrize_query
from tests.support import (
    as_dict,
    assert_same_rows,
    get_data_dir,
    read_pandas,
    write_text_file,
)

LINES = ["a, b.", "", "...", " a", "A b;"]


def count_words_by_file(folder):
    counts = {}
    for line in read_pandas(folder, "corpus_lines").dropna(subset="text").itertuples():
        tokens = re.findall(r"[^ \t\r\n,:.!]+", line.text)
        counts.setdefault(line.file_name, Counter()).update(tokens)
    return {name: file_counts for name, file_counts in counts.items() if file_counts}


@pytest.mark.parametrize(("keep_empty", "empties"), [(True, {"": 3}), (False, {})])
def test_job_writes_one_line_per_word(spark, tmp_path, keep_empty, empties):
    expected = {"a": 2, "b": 1, "A": 1, "b;": 1} | empties
    input_path = write_text_file(tmp_path / "in.txt", LINES)
    counts_df = count_words_in_files(
        spark, input_path, str(tmp_path / "out"), keep_empty=keep_empty
    )
    assert as_dict(counts_df) == expected
    output_text = "".join(
        part.read_text() for part in (tmp_path / "out").glob("part-*")
    )
    assert sorted(output_text.splitlines()) == sorted(
        f"({w},{n})" for w, n in expected.items()
    )


def test_job_reads_crlf_line_endings_and_multiple_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_bytes(b"x y\r\nx\r\n")
    (tmp_path / "in/b.txt").write_bytes(b"y")
    counts_df = count_words_in_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert as_dict(counts_df) == {"x": 2, "y": 2}


def test_text_is_split_into_lines_before_counting_empty_tokens(spark):
    texts = ["a b\nc d", "a, b.\r\n\r...\n a\r\n", "\n", None]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
    assert as_dict(words.count_words(documents_df, keep_empty=True)) == {
        "a": 3,
        "b": 2,
        "c": 1,
        "d": 1,
        "": 4,
    }
    expected = [
        ("", 1, 3, [0, 1, 3]),
        ("a", 1, 2, [0, 3]),
        ("b", 1, 1, [0]),
        ("", 2, 1, [0]),
    ]
    assert_same_rows(
        words.build_inverted_index(documents_df).where("doc_id > 0"), expected
    )


def test_job_rejects_existing_output_path(spark, tmp_path):
    input_path = write_text_file(tmp_path / "in.txt", LINES)
    with pytest.raises(FileExistsError):
        count_words_in_files(spark, input_path, str(tmp_path))
    assert Path(input_path).exists()


def test_failed_write_leaves_no_output(spark, tmp_path):
    failing_col = when(col("id") == 7, raise_error(lit("lost"))).otherwise("line")
    with pytest.raises(Exception, match="lost"):
        write_lines(spark.range(8).select(failing_col), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_restored_text_preserves_leading_byte_order_mark(spark):
    archive_df = spark.createDataFrame(
        [("\ufeffa",), ("\ufeffb",)], "line string"
    ).coalesce(1)
    restored_df = spark.read.text(restore_text_files(archive_df))
    assert sorted(row.value for row in restored_df.collect()) == ["\ufeffa", "\ufeffb"]


@parametrize_query(queries.approx_vocabulary_size, LARGER_SAMPLE)
def test_vocabulary_estimates_are_within_tolerance(outcome):
    exact_counts = {
        ("file", name): counts
        for name, counts in count_words_by_file(outcome.folder).items()
    }
    exact_counts["corpus", ""] = sum(exact_counts.values(), Counter())
    rows = list(outcome.rows.to_pandas().itertuples(index=False))
    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    for row in rows:
        assert row.n_words == exact_counts[row[:2]].total()
        assert row.n_distinct == pytest.approx(
            len(exact_counts[row[:2]]), rel=0.05, abs=2
        )


@pytest.mark.parametrize("partitions", [1, 200])
def test_frequent_word_estimates_are_within_error_bound(spark, partitions):
    folder = get_data_dir("sf0.1")
    exact_counts = Counter()
    for file_counts in count_words_by_file(folder).values():
        exact_counts.update(file_counts)
    total = exact_counts.total()
    corpus_df = spark.read.parquet(f"{folder}/corpus_lines.parquet").repartition(
        partitions
    )
    rows = words.frequent_words(corpus_df, share=0.001).collect()
    assert {row.word for row in rows} >= {
        w for w, n in exact_counts.items() if n >= 0.001 * total
    }
    for row in rows:
        assert row.n_total == total
        assert exact_counts[row.word] >= 0.0005 * total
        assert abs(row.n_estimate - exact_counts[row.word]) <= 0.00025 * total


@parametrize_query(queries.approx_frequent_words, ODD)
def test_frequent_words_returns_all_words_for_small_corpus(outcome):
    estimates = outcome.rows.select(["word", "n_estimate"])
    assert as_dict(estimates) == sum(
        count_words_by_file(outcome.folder).values(), Counter()
    )
