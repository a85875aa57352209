"""Compare every job that has a single exact result with its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from importlib import import_module

import pytest

from playlake.jobs import JOBS
from tests.compare import assert_matches_sql

PACKAGES_WITH_SQL = ("streaming", "staging", "plans", "reports", "quality", "discovery")

REFERENCE_SQL_BY_JOB = {
    name.removesuffix("_SQL").lower(): statement
    for package in PACKAGES_WITH_SQL
    for name, statement in vars(import_module(f"playlake.{package}.sql")).items()
    if name.endswith("_SQL")
}

# Jobs without reference SQL are tested elsewhere; here they are only smoke-tested on edge-case and empty tables.
CASES = [
    *[
        (name, tables)
        for name in JOBS
        if name in REFERENCE_SQL_BY_JOB
        for tables in ("awkward", "small")
    ],
    *[(name, tables) for name in JOBS for tables in ("odd", "empty")],
]


def check_job_output(spark, name: str, tables: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    if name in REFERENCE_SQL_BY_JOB:
        assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[name], data_dir)
    else:
        assert result_df.collect() == [] or tables != "empty"


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently, since a single job leaves most cores idle on tables this small."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {}
    for tables in {tables for _, tables in selected_cases}:
        with suppress(pytest.skip.Exception):
            data_dirs[tables] = request.getfixturevalue(f"{tables}_dir")
    selected_cases = [
        (name, tables) for name, tables in selected_cases if tables in data_dirs
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(
            check_job_output, spark, name, tables, data_dirs[tables]
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_returns_expected_result(checks, case, request):
    request.getfixturevalue(f"{case[1]}_dir")
    checks[case].result()
