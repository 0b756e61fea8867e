"""Run every query on sample, edge-case and empty tables, comparing with its reference SQL if any."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from skytally.queries import get_queries_by_name, dated
from skytally.queries.sql import load_statements
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = get_queries_by_name() | get_queries_by_name(dated)
SQL_STATEMENTS = load_statements()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def checks(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected checks concurrently, since one query on tables this small leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check_query(name: str, dataset: str) -> None:
        result_df = QUERIES[name](spark, data_dirs[dataset])
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        if name in SQL_STATEMENTS:
            assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dirs[dataset])
        else:
            assert bool(result_df.collect()) == (dataset != "empty")

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, tables):
    checks[name, tables].result()


def test_every_sql_statement_has_matching_query():
    assert set(SQL_STATEMENTS) <= set(QUERIES)
