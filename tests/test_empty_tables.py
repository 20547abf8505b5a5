"""Check that every query on empty tables returns the expected row count or raises a clear error."""

import pytest

from quadrille.jobs.anomaly import DegenerateModelError
from quadrille.plans import get_named_queries
from tests.query_runs import EMPTY, Run

# These reports return one row per method, setting or period regardless of the input data.
EXPECTED_ROW_COUNTS = {
    "als_cross_validation": 12,
    "als_ranking_quality": 2,
    "als_time_backtest": 3,
    "als_tuning_log": 5,
    "approx_vocabulary_size": 1,
    "detector_comparison": 4,
    "detector_ranking_quality": 2,
    "page_rank_resume": 21,
    "threshold_cross_validation": 5,
}
QUERIES_REQUIRING_MODEL = [
    query for name, query in get_named_queries().items() if name.endswith("anomaly_job")
]
RUNS = [
    Run(query, EMPTY)
    for query in get_named_queries().values()
    if query not in QUERIES_REQUIRING_MODEL
]


@pytest.mark.parametrize("outcome", RUNS, indirect=True, ids=str)
def test_query_on_empty_tables(outcome):
    assert len(outcome.rows) == EXPECTED_ROW_COUNTS.get(outcome.query.__name__, 0)


@pytest.mark.parametrize("job", QUERIES_REQUIRING_MODEL)
def test_anomaly_job_raises_without_training_data(spark, empty_folder, job):
    with pytest.raises(DegenerateModelError):
        job(spark, empty_folder)
