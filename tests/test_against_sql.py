"""Compare every job that has an exact SQL equivalent against its reference query."""

import pkgutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

import tickyield
from tests.comparison import assert_tables_equal, run_sql
from tests.tables import write_source_tables
from tickyield import JOBS
from tickyield.session import session_setting

SQL_MODULES = [
    import_module(module.name)
    for module in pkgutil.walk_packages(tickyield.__path__, "tickyield.")
    if module.name.endswith("_sql")
]
SQL_BY_JOB = {
    name: sql
    for name in JOBS
    for module in SQL_MODULES
    if (sql := getattr(module, f"{name.upper()}_SQL", None))
}

# These jobs subtract nearly equal numbers, so results near zero need an absolute tolerance.
ABSOLUTE_TOLERANCES = {
    "capital_allocation": 0.01,
    "decayed_yield_average": 1e-15,
    "swap_markout": 1e-6,
    "watchlist_yield_correlation": 1e-9,
    "yield_rank_persistence": 1e-9,
    "yield_volatility_regression": 1e-8,
}

# Disable automatic broadcast joins for one dataset to simulate dimension tables too large to broadcast.
BROADCAST_THRESHOLDS = {"odd_market": "-1", "small_market": "10MB"}


@pytest.fixture(scope="module", params=BROADCAST_THRESHOLDS)
def runs(request, spark) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield a dataset path and a future for each selected job. Jobs run concurrently to save time."""
    market_path = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames
    ]

    def run_job(name: str):
        return JOBS[name](spark, market_path).toArrow()

    threshold = BROADCAST_THRESHOLDS[request.param]
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", threshold
    ), ThreadPoolExecutor(6) as executor:
        yield market_path, {
            name: executor.submit(run_job, name)
            for name in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(runs, name):
    market_path, futures = runs
    assert_tables_equal(
        futures[name].result(),
        run_sql(SQL_BY_JOB[name], market_path),
        ABSOLUTE_TOLERANCES.get(name, 0.0),
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    source = write_source_tables(tmp_path, pools=[], tokens=[], prices=[])
    with ThreadPoolExecutor(6) as executor:
        counts = dict(
            zip(
                JOBS,
                executor.map(lambda job: job(spark, source).count(), JOBS.values()),
            )
        )
    assert counts == dict.fromkeys(JOBS, 0)
