"""Queries that run the file-based jobs on input files restored from archived lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from quadrille import filesystem
from quadrille.jobs import anomaly, loads
from quadrille.jobs.page_rank import rank_pages_from_files
from quadrille.jobs.recommender import recommend_from_files
from quadrille.operators.graph.page_rank import ITERATIONS
from quadrille.operators.stacking import union_with_source
from quadrille.sources import formats
from quadrille.sources.tables import DATASET_WIDTHS, read_table
from quadrille.sources.text import restore_text_files
from quadrille.workspace import create_output_folder, run_concurrently, write_table

_FEATURE_KINDS = ("train", "validation")
_COLON_FEEDS = ("bulk", "personal")


def page_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the PageRank job on the adjacency lists for ten iterations."""
    output_path = f"{create_output_folder(spark, 'page-rank')}/ranks"
    return rank_pages_from_files(
        spark, _restore_link_file(spark, folder), ITERATIONS, output_path
    )


def tidy_page_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the PageRank job over all pages, cleaning names and merging lines with the same source."""
    input_path = _restore_link_file(spark, folder)
    output_path = f"{create_output_folder(spark, 'page-rank')}/ranks"
    return rank_pages_from_files(
        spark, input_path, ITERATIONS, output_path, tidy=True, keep_all_nodes=True
    )


def bivariate_anomaly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run anomaly detection on the latency and throughput files and return the outliers."""
    paths = _restore_metric_files(
        spark, folder, ["bivariate"], [*_FEATURE_KINDS, "labels"]
    )
    return anomaly.detect_bivariate(spark, *paths.values()).outliers


def shared_mean_anomaly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bivariate job with both metrics centred on the mean latency, for comparison."""
    paths = _restore_metric_files(
        spark, folder, ["bivariate"], [*_FEATURE_KINDS, "labels"]
    )
    return anomaly.detect_bivariate(spark, *paths.values(), shared_mean=True).outliers


def multivariate_anomaly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run anomaly detection on the multivariate measurement files and return the outliers."""
    paths = _restore_metric_files(
        spark, folder, ["multivariate"], [*_FEATURE_KINDS, "labels"]
    )
    width = DATASET_WIDTHS["multivariate"]
    return anomaly.detect_multivariate(spark, *paths.values(), width=width).outliers


def recommender_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the recommender job and return the personal feed user's top ten items with model metrics."""
    feed_paths = _restore_rating_files(spark, folder, _COLON_FEEDS)
    output_folder = create_output_folder(spark, "recommender")
    result = recommend_from_files(
        spark,
        feed_paths["bulk"],
        feed_paths["personal"],
        _restore_catalogue_file(spark, folder),
        log_path=f"{output_folder}/tuning.log",
        output_path=f"{output_folder}/result",
    )
    metric_columns = {
        name: lit(value).cast("double") for name, value in result.report.items()
    }
    return result.top.withColumns(metric_columns)


def link_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the adjacency lists into an edge table with out-degrees."""
    return _publish_table(
        loads.load_edges(spark, _restore_link_file(spark, folder)), "edges"
    )


def feature_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all measurement files into a table of feature vectors indexed by line number."""
    paths = _restore_metric_files(spark, folder, list(DATASET_WIDTHS), _FEATURE_KINDS)
    points = loads.load_measurements(spark, _with_widths(paths))
    datasets = {
        dataset: union_with_source(
            {kind: points[f"{dataset}/{kind}"] for kind in _FEATURE_KINDS}, "file_kind"
        )
        for dataset in DATASET_WIDTHS
    }
    return _publish_table(union_with_source(datasets, "dataset"), "features")


def validation_label_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each validation point to its label by line number."""
    paths = _restore_metric_files(
        spark, folder, list(DATASET_WIDTHS), ["validation", "labels"]
    )
    label_paths = {
        f"{dataset}/labels": paths.pop(f"{dataset}/labels")
        for dataset in DATASET_WIDTHS
    }
    tables = loads.load_measurements(spark, _with_widths(paths), label_paths)
    join_results = {
        dataset: loads.join_labels(
            tables[f"{dataset}/validation"], tables[f"{dataset}/labels"]
        )
        for dataset in DATASET_WIDTHS
    }
    unmatched_counts = {
        dataset: {
            "points": result.n_unlabelled_points,
            "labels": result.n_unused_labels,
        }
        for dataset, result in join_results.items()
    }
    filesystem.write_json(
        spark,
        f"{create_output_folder(spark, 'label-pairs')}/unpaired.json",
        unmatched_counts,
    )
    return union_with_source(
        {dataset: result.pairs for dataset, result in join_results.items()}, "dataset"
    )


def rating_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``::``-delimited rating files into one typed table."""
    feed_paths = _restore_rating_files(spark, folder, _COLON_FEEDS)
    return _publish_table(loads.load_rating_feeds(spark, feed_paths), "ratings")


def comma_ratings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the comma-separated rating file as a sparse matrix of (user, item, rating) entries."""
    return loads.load_comma_ratings(
        spark, _restore_rating_files(spark, folder, ["comma"])["comma"]
    )


def catalogue_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalogue file into a table, keeping the title from each item's last line."""
    return _publish_table(
        loads.load_catalogue(spark, _restore_catalogue_file(spark, folder)), "catalogue"
    )


def malformed_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived measurement, label, rating and catalogue lines that would fail a strict job."""

    def read_archive(table_name: str, *file_columns: str) -> DataFrame:
        file_id = concat_ws("/", lit(table_name), *file_columns)
        return read_table(spark, folder, table_name).withColumns(
            {"source_table": lit(table_name), "file": file_id}
        )

    dataset, kind, feed = map(col, ("dataset", "file_kind", "feed"))
    metric_lines = read_archive("metric_lines", "dataset", "file_kind").filter(
        dataset.isin(*DATASET_WIDTHS)
    )
    rating_lines = read_archive("rating_lines", "feed")
    width = coalesce(*[when(dataset == name, n) for name, n in DATASET_WIDTHS.items()])
    parsed_dfs = [
        formats.parse_features(metric_lines.filter(kind.isin(*_FEATURE_KINDS)), width),
        formats.parse_labels(metric_lines.filter(kind == "labels")),
        formats.parse_ratings(rating_lines.filter(feed.isin(*_COLON_FEEDS))),
        formats.parse_comma_ratings(rating_lines.filter(feed == "comma")),
        formats.parse_catalogue(read_archive("movie_lines")),
    ]
    validation = loads.validate(
        parsed_dfs,
        ["source_table", "line_id"],
        create_output_folder(spark, "validation"),
    )
    return validation.rejected.select("source_table", "line_id", "reason")


def _publish_table(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, f"{create_output_folder(df.sparkSession, name)}/{name}")


def _restore_link_file(spark: SparkSession, folder: str) -> str:
    # Drop null lines: they would be restored as empty lines and parsed as a page name.
    return restore_text_files(
        read_table(spark, folder, "link_lines").dropna(subset="line")
    )


def _restore_catalogue_file(spark: SparkSession, folder: str) -> str:
    return restore_text_files(read_table(spark, folder, "movie_lines"), ordered=True)


def _restore_rating_files(
    spark: SparkSession, folder: str, feeds: Sequence[str]
) -> dict[str, str]:
    archive = read_table(spark, folder, "rating_lines")
    return {
        feed: restore_text_files(archive.filter(col("feed") == feed)) for feed in feeds
    }


def _restore_metric_files(
    spark: SparkSession, folder: str, datasets: Sequence[str], kinds: Sequence[str]
) -> dict[str, str]:
    """Restore the measurement files and return their paths, keyed by ``dataset/kind``."""
    archive = read_table(spark, folder, "metric_lines")
    file_lines = {
        f"{dataset}/{kind}": archive.filter(
            (archive.dataset == dataset) & (archive.file_kind == kind)
        )
        for dataset in datasets
        for kind in kinds
    }
    paths = run_concurrently(
        spark,
        lambda name: restore_text_files(file_lines[name], ordered=True),
        list(file_lines),
    )
    return dict(zip(file_lines, paths, strict=True))


def _with_widths(paths: dict[str, str]) -> dict[str, tuple[str, int]]:
    return {
        name: (path, DATASET_WIDTHS[name.split("/")[0]]) for name, path in paths.items()
    }
