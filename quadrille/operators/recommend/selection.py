"""Model selection for factor models: hold-out tuning, cross-validation and backtesting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from quadrille import filesystem
from quadrille.functions.numeric import root_mean_square
from quadrille.functions.times import date_to_utc_timestamp
from quadrille.operators.recommend.als import DEFAULT_SETTINGS, AlsSettings, AlsTrainer
from quadrille.operators.recommend.evaluation import compute_rating_errors
from quadrille.operators.recommend.factors import FactorModel
from quadrille.operators.recommend.ratings import RATING_COLUMNS, in_split, with_folds
from quadrille.sources.tables import create_report_table
from quadrille.workspace import run_concurrently

# Default regularisation grid and the header line of the tuning log.
REG_PARAMS = (0.1, 1.0, 5.0, 10.0, 20.0)
LOG_HEADER = "lambda, training error, validation error"

_EMPTY_METRICS = {"n_rows": 0, "n_scored": 0, "rmse": None, "rating_mean": None}


@dataclass(frozen=True)
class TuningResult:
    """Metrics for each regularisation value, and the best model (not refitted)."""

    trials: list[dict[str, Any]]
    best_reg: float
    train_mean: float | None
    model: FactorModel

    def table(self, spark: SparkSession) -> DataFrame:
        return create_report_table(
            spark,
            self.trials,
            "reg_param double, n_train bigint, n_validation bigint, n_scored bigint, "
            "train_rmse double, validation_rmse double, is_best boolean",
        )

    def write_log(self, spark: SparkSession, path: str) -> None:
        """Overwrite ``path`` with the tuning log. An undefined RMSE is written as ``NaN``."""
        lines = [LOG_HEADER]
        for trial in self.trials:
            values = (trial["reg_param"], trial["train_rmse"], trial["validation_rmse"])
            lines.append(
                " ".join("NaN" if value is None else repr(value) for value in values)
            )
        filesystem.write_text(spark, path, "\n".join(lines) + "\n")


def tune(
    sets: DataFrame,
    reg_params: Sequence[float] = REG_PARAMS,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> TuningResult:
    """Fit one model per value on the ``train`` split and select the first with the lowest validation RMSE."""
    trainer = AlsTrainer(
        sets.filter(~in_split("test")).select(*RATING_COLUMNS, "set_name")
    )
    is_train = in_split("train")
    models = trainer.fit_many(
        [(replace(settings, reg_param=reg_param), is_train) for reg_param in reg_params]
    )
    errors = compute_rating_errors(
        trainer.predict_each(models), ["model", "set_name"]
    ).collect()

    def summarize_trial(index: int) -> dict[str, Any]:
        by_split = {row["set_name"]: row for row in errors if row["model"] == index}
        train = by_split.get("train", _EMPTY_METRICS)
        validation = by_split.get("validation", _EMPTY_METRICS)
        return {
            "reg_param": float(reg_params[index]),
            "n_train": train["n_rows"],
            "n_validation": validation["n_rows"],
            "n_scored": validation["n_scored"],
            "train_mean": train["rating_mean"],
            "train_rmse": train["rmse"],
            "validation_rmse": validation["rmse"],
        }

    trials = [summarize_trial(index) for index in range(len(models))]
    best_idx = _argmin_error([trial["validation_rmse"] for trial in trials])
    trials = [
        trial | {"is_best": index == best_idx} for index, trial in enumerate(trials)
    ]
    return TuningResult(
        trials,
        trials[best_idx]["reg_param"],
        trials[best_idx]["train_mean"],
        models[best_idx],
    )


def cross_validate(
    ratings: DataFrame, param_grid: Sequence[AlsSettings], n_folds: int = 3
) -> DataFrame:
    """Run k-fold cross-validation and return one row per configuration and fold.

    ``is_best`` marks the first configuration with the lowest mean RMSE.
    """
    trainer = AlsTrainer(with_folds(ratings, n_folds))
    runs = [(settings, fold) for settings in param_grid for fold in range(n_folds)]
    train_filters = [col("fold") != fold for fold in range(n_folds)]
    models = trainer.fit_many(
        [(settings, train_filters[fold]) for settings, fold in runs]
    )

    def evaluate_fold(index: int) -> dict[str, Any]:
        settings, fold = runs[index]
        errors = (
            compute_rating_errors(trainer.predict(models[index], col("fold") == fold))
            .first()
            .asDict()
        )
        return {
            "n_factors": settings.rank,
            "reg_param": settings.reg_param,
            "fold": fold,
            **errors,
        }

    rows = run_concurrently(trainer.spark, evaluate_fold, range(len(runs)))
    mean_rmses = []
    for start in range(0, len(rows), n_folds):
        errors = [row["rmse"] for row in rows[start : start + n_folds]]
        mean_rmses.append(None if None in errors else fmean(errors))
    best_idx = _argmin_error(mean_rmses)
    return create_report_table(
        trainer.spark,
        [
            row
            | {
                "mean_rmse": mean_rmses[index // n_folds],
                "is_best": index // n_folds == best_idx,
            }
            for index, row in enumerate(rows)
        ],
        "n_factors int, reg_param double, fold int, n_rows bigint, n_scored bigint, rmse double, "
        "mean_rmse double, is_best boolean",
    )


def backtest(
    ratings: DataFrame, months: Sequence[date], settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each month start date, train on all ratings received before it and test on that month.

    The baseline and model RMSE both cover only the rows the model can score, so they are comparable.
    """
    trainer = AlsTrainer(ratings.select(*RATING_COLUMNS, "received_at"))
    received_at = col("received_at")
    models = trainer.fit_many(
        [(settings, received_at < date_to_utc_timestamp(month)) for month in months]
    )

    def evaluate_month(index: int) -> dict[str, Any]:
        month = months[index]
        next_month = (month + timedelta(days=31)).replace(day=1)
        train_df = trainer.ratings.filter(received_at < date_to_utc_timestamp(month))
        n_train, train_mean = train_df.agg(count("*"), avg("rating")).first()
        in_month = (received_at >= date_to_utc_timestamp(month)) & (
            received_at < date_to_utc_timestamp(next_month)
        )
        scored_rating = when(col("prediction").isNotNull(), col("rating"))
        errors = trainer.predict(models[index], in_month).agg(
            count("*").alias("n_test"),
            count("prediction").alias("n_scored"),
            root_mean_square(scored_rating - lit(train_mean)).alias("baseline_rmse"),
            root_mean_square(scored_rating - col("prediction")).alias("rmse"),
        )
        return {"month_start": month, "n_train": n_train, **errors.first().asDict()}

    return create_report_table(
        trainer.spark,
        run_concurrently(trainer.spark, evaluate_month, range(len(months))),
        "month_start date, n_train bigint, n_test bigint, n_scored bigint, "
        "baseline_rmse double, rmse double",
    )


def _argmin_error(errors: Sequence[float | None]) -> int:
    filled_errors = [math.inf if error is None else error for error in errors]
    return filled_errors.index(min(filled_errors))
