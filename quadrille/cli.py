"""The command line: one subcommand per job. Results are stored; only a preview is printed."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from quadrille import filesystem, plans
from quadrille.functions.times import date_to_utc_timestamp
from quadrille.jobs import (
    anomaly,
    incremental,
    loads,
    page_rank,
    recommender,
    serving,
    word_count,
)
from quadrille.operators.recommend.als import DEFAULT_SETTINGS, AlsSettings
from quadrille.operators.recommend.catalogue import get_latest_entries
from quadrille.operators.recommend.factors import DEFAULT_TOP_K, FactorModel
from quadrille.operators.recommend.ratings import split, usable
from quadrille.operators.recommend.selection import REG_PARAMS
from quadrille.session import build_session
from quadrille.sources.quarantine import MalformedInputError, QuarantinePolicy
from quadrille.sources.tables import READING_WIDTH, SCHEMAS
from quadrille.streaming import ratings, readings, recommendations, words
from quadrille.tuning import settings
from quadrille.workspace import OUTPUT_SETTING, write_table

PREVIEW_ROWS = 20

_LOADERS = {
    "edges": loads.load_edges,
    "features": loads.load_features,
    "labels": loads.load_labels,
    "ratings": loads.load_ratings,
    "comma-ratings": loads.load_comma_ratings,
    "catalogue": loads.load_catalogue,
}
# Maps each stream kind to its class and required CLI options.
_STREAMS = {
    "word-counts": (words.WordCountStream, []),
    "alerts": (readings.AlertStream, ["detector"]),
    "host-periods": (readings.PeriodSummaryStream, []),
    "host-models": (readings.OnlineLearningStream, []),
    "label-feedback": (readings.FeedbackStream, ["detector", "labels"]),
    "rating-events": (ratings.IngestStream, []),
    "trending": (ratings.TrendingStream, []),
    "recommendations": (recommendations.RecommendationStream, []),
}


class UsageError(ValueError):
    """Raised when command-line options are missing or invalid."""


# Path, option and input errors, which are reported as a message instead of a traceback.
_USER_ERRORS = (
    UsageError,
    FileExistsError,
    AnalysisException,
    MalformedInputError,
    anomaly.DegenerateModelError,
    incremental.MissingBatchIdError,
)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quadrille").setLevel(logging.INFO)
    try:
        args.run(build_session(f"quadrille {args.command}", args.master), args)
    except _USER_ERRORS as error:
        print(f"quadrille: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quadrille", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str, parses_text: bool = False
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for path_arg in path_args:
            sub.add_argument(path_arg)
        if parses_text:
            policy_group = sub.add_mutually_exclusive_group()
            policy_group.add_argument(
                "--quarantine", help="table to append malformed lines to"
            )
            policy_group.add_argument(
                "--strict", action="store_true", help="fail on malformed lines"
            )
        return sub

    sub = add_command("word-count", _run_word_count, "input", "output")
    sub.add_argument(
        "--drop-empty", action="store_true", help="don't count the empty word"
    )

    sub = add_command("page-rank", _run_page_rank, "input", parses_text=True)
    sub.add_argument("iterations", type=int)
    sub.add_argument("output")
    sub.add_argument(
        "--tidy", action="store_true", help="clean names and merge a source's lines"
    )
    sub.add_argument(
        "--keep-all-nodes", action="store_true", help="rank unlinked pages too"
    )

    detection_paths = ("train", "validation", "labels", "output")
    sub = add_command("bivariate", _run_bivariate, *detection_paths, parses_text=True)
    sub.add_argument(
        "--shared-mean", action="store_true", help="centre both on the first mean"
    )
    sub = add_command(
        "multivariate", _run_multivariate, *detection_paths, parses_text=True
    )
    sub.add_argument(
        "--width", type=int, help="values per line; by default the most common"
    )
    sub.add_argument(
        "--log-grid", action="store_true", help="space thresholds by log density"
    )

    rating_paths = ("ratings", "personal", "catalogue", "log", "output")
    sub = add_command("recommend", _run_recommend, *rating_paths, parses_text=True)
    sub.add_argument("--user", type=int, default=recommender.PERSONAL_USER_ID)
    sub.add_argument("--top", type=int, default=DEFAULT_TOP_K)
    sub.add_argument(
        "--exclude-seen", action="store_true", help="leave out rated movies"
    )
    sub.add_argument(
        "--reg", type=float, nargs="+", default=REG_PARAMS, help="values to try"
    )
    sub.add_argument("--rank", type=int, default=DEFAULT_SETTINGS.rank)
    sub.add_argument("--iterations", type=int, default=DEFAULT_SETTINGS.iterations)

    add_command("evaluate", _run_evaluate, "model", "ratings")
    sub = add_command("publish", _run_publish, "model", "ratings", "movies", "table")
    sub.add_argument("--top", type=int, default=DEFAULT_TOP_K)
    sub = add_command("refresh", _run_refresh, "model", "ratings", "table")
    sub.add_argument(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="a UTC day, as 2025-06-01",
    )

    sub = add_command("load", _run_load, "input", "output", parses_text=True)
    sub.add_argument("--format", choices=_LOADERS, required=True)

    sub = add_command("merge", _run_merge, "input", "table")
    sub.add_argument(
        "--kind", choices=["ratings", "links", "words", "gaussian"], required=True
    )
    sub.add_argument(
        "--batch", help="a name by which to recognise this batch if it comes again"
    )

    sub = add_command("stream", _run_stream, "inbox", "folder")
    sub.add_argument("--kind", choices=_STREAMS, required=True)
    sub.add_argument("--detector", help="the report.json of the bivariate command")
    sub.add_argument("--labels", help="the inbox of the label files")
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    sub = add_command("query", _run_query, "name", "folder")
    sub.add_argument("--output", help="new Parquet table for the whole result")
    sub.add_argument(
        "--keep", help="folder for the models, logs and saved state of the query"
    )
    return parser


def _run_word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words of text files into a folder of (word,count) lines."""
    word_count.count_words_in_files(
        spark, args.input, args.output, keep_empty=not args.drop_empty
    )


def _run_page_rank(spark: SparkSession, args: Namespace) -> None:
    """Rank the pages of 'source: link, link' lines."""
    ranks = page_rank.rank_pages_from_files(
        spark,
        args.input,
        args.iterations,
        args.output,
        quarantine=_build_quarantine(args),
        tidy=args.tidy,
        keep_all_nodes=args.keep_all_nodes,
    )
    _preview(ranks.orderBy(desc("page_rank"), "page"))


def _run_bivariate(spark: SparkSession, args: Namespace) -> None:
    """Find outliers among 'latency,throughput' lines."""
    _run_detection(anomaly.detect_bivariate, spark, args, shared_mean=args.shared_mean)


def _run_multivariate(spark: SparkSession, args: Namespace) -> None:
    """Find outliers among lines of any number of measurements."""
    _run_detection(
        anomaly.detect_multivariate,
        spark,
        args,
        width=args.width,
        log_grid=args.log_grid,
    )


def _run_detection(
    job: Callable, spark: SparkSession, args: Namespace, **options: object
) -> None:
    paths = (args.train, args.validation, args.labels, args.output)
    result = job(spark, *paths, quarantine=_build_quarantine(args), **options)
    print(json.dumps(result.report))
    _preview(result.outliers.orderBy("row_id"))


def _run_recommend(spark: SparkSession, args: Namespace) -> None:
    """Tune and test a factor model on rating files, and recommend movies to one user."""
    result = recommender.recommend_from_files(
        spark,
        args.ratings,
        args.personal,
        args.catalogue,
        args.log,
        args.output,
        quarantine=_build_quarantine(args),
        user_id=args.user,
        k=args.top,
        exclude_seen=args.exclude_seen,
        reg_params=args.reg,
        settings=AlsSettings(rank=args.rank, iterations=args.iterations),
    )
    print(json.dumps(result.report))
    _preview(result.own_ratings.select("rating", "title"))
    _preview(result.top.orderBy("place"))


def _run_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a saved factor model on each split of a Parquet ratings table."""
    _preview(
        serving.evaluate(
            FactorModel.load(spark, args.model), split(_read_ratings(spark, args))
        )
    )


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a stored table with each user's top unrated movies from a saved factor model."""
    model = FactorModel.load(spark, args.model)
    movies = get_latest_entries(
        spark.read.schema(SCHEMAS["movies"]).parquet(args.movies)
    )
    _preview(
        serving.publish_recommendations(
            model, _read_ratings(spark, args), movies, args.table, k=args.top
        )
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the factor vectors of recently active users in a stored table."""
    model = FactorModel.load(spark, args.model)
    user_factors = serving.UserFactors(spark, args.table)
    if user_factors.table.note() is None:
        user_factors.reset(model)
    _preview(
        user_factors.refresh(
            model, _read_ratings(spark, args), since=date_to_utc_timestamp(args.since)
        )
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Convert text files into a typed Parquet table."""
    filesystem.require_absent(spark, args.output)
    _preview(
        write_table(
            _LOADERS[args.format](spark, args.input, _build_quarantine(args)),
            args.output,
        )
    )


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one batch of Parquet files into a stored table."""

    def read_batch(table_name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[table_name]).parquet(args.input)

    if args.kind == "ratings":
        incremental.CurrentRatings(spark, args.table).merge(
            read_batch("ratings"), args.batch
        )
    elif args.kind == "links":
        incremental.LinkSnapshot(spark, args.table).merge(
            read_batch("page_links"), args.batch
        )
    elif args.kind == "words":
        incremental.IncrementalWordCounts(spark, args.table).merge(
            read_batch("corpus_lines")
        )
    else:
        models = incremental.DailyGaussians(spark, args.table, READING_WIDTH)
        models.merge(read_batch("server_readings"), args.batch)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Process the Parquet files that have arrived in an inbox, resuming from the last run."""
    stream_cls, required_options = _STREAMS[args.kind]
    if missing := [
        f"--{option}" for option in required_options if getattr(args, option) is None
    ]:
        raise UsageError(f"the {args.kind} stream needs {' and '.join(missing)}")
    stream = stream_cls(
        spark,
        args.inbox,
        args.folder,
        *[getattr(args, option) for option in required_options],
    )
    if args.every:
        stream.start(processingTime=args.every).awaitTermination()
    else:
        stream.catch_up()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    queries = plans.get_named_queries()
    if args.name not in queries:
        listing = "".join(
            f"\n  {name}: {inspect.getdoc(query)}" for name, query in queries.items()
        )
        raise UsageError(f"there is no query named {args.name}; these exist:{listing}")
    with settings(spark, {OUTPUT_SETTING: args.keep} if args.keep else {}):
        result = queries[args.name](spark, args.folder)
    _preview(write_table(result, args.output) if args.output else result)


def _read_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    return usable(spark.read.schema(SCHEMAS["ratings"]).parquet(args.ratings))


def _build_quarantine(args: Namespace) -> QuarantinePolicy:
    return QuarantinePolicy(args.quarantine, args.strict)


def _preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=80)
