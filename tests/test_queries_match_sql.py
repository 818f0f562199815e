"""Test each query against its reference SQL on realistic, edge-case and empty datasets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import SparkSession

from stocktide.cli import discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            import_module(query.__module__.replace(".queries", ".sql")),
            f"{name.upper()}_SQL",
            None,
        )
    )
}
JOBS = [name for name, query in QUERIES.items() if ".steps." not in query.__module__]
QUERY_CASES = [
    *((name, data) for data in ("sample", "awkward") for name in SQL),
    *((name, "empty") for name in JOBS),
]


def check(session: SparkSession, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](session, data_dir)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython",
        result_df._jdf.queryExecution().sparkPlan().toString(),
    )
    if name in SQL:
        assert_matches_sql(result_df, data_dir, SQL[name])
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def outcomes(
    request: pytest.FixtureRequest, spark: SparkSession, wide_spark: SparkSession
) -> Iterator[dict]:
    """Run the selected checks concurrently, since each is dominated by single-threaded query planning."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)

    def submit_check(name: str, data: str) -> Future:
        session = wide_spark if data == "awkward" else spark
        return pool.submit(check, session, name, request.getfixturevalue(f"{data}_dir"))

    yield {
        (params["name"], params["data"]): submit_check(**params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), QUERY_CASES)
def test_query_matches_reference_sql(
    outcomes: dict[tuple[str, str], Future], name: str, data: str
):
    outcomes[name, data].result()
