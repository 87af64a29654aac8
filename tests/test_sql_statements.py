from importlib.resources import files

import pytest

from acclaim.cli import discover_jobs
from acclaim.plans import sql
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.running import results_of

JOBS_WITH_SQL = [
    name for name in discover_jobs() if files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def result(odd):
    with results_of(JOBS_WITH_SQL, odd) as job_results:
        yield job_results


@pytest.mark.parametrize(
    "name",
    [
        "review_tokens",
        "review_sentiment",
        "feature_matrix",
        "tfidf_weights",
        "cross_validate",
    ],
)
def test_job_matches_reference_sql_on_sample_data(spark, sample, name):
    assert_same_rows(
        discover_jobs()[name](spark, sample).toArrow(),
        run_duckdb_query(sql.load_query(name), sample.tables),
    )
