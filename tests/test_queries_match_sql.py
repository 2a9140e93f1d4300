"""Tests that every query expressible in SQL matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.statements import JOB_SQL_CASES, STEP_SQL_CASES

CASES = [("odd_dir", *case) for case in JOB_SQL_CASES + STEP_SQL_CASES] + [
    ("sample_dir", *case) for case in JOB_SQL_CASES
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently as no single case uses all cores."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["dataset"], case["query"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["dataset"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("dataset", "query", "sql"),
    CASES,
    ids=[f"{dataset}-{query.__name__}" for dataset, query, _ in CASES],
)
def test_query_matches_reference_sql(request, results, dataset, query, sql):
    expected = run_sql(sql, request.getfixturevalue(dataset))
    assert expected.num_rows > 0
    assert_same_rows(results[dataset, query].result(), expected)
