"""Compare every plan that has equivalent SQL with DuckDB on realistic, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from gradeloom.plans import all_plans, equivalent_sql
from tests.comparing import assert_matches_sql

PLANS = all_plans()
SQL = equivalent_sql()
DATASET_FIXTURES = ("medium_dir", "odd_dir", "empty_dir")


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since planning a query uses only one core."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            PLANS[name](spark.newSession(), data_dir), SQL[name], data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATASET_FIXTURES)
@pytest.mark.parametrize("name", SQL)
def test_plan_matches_equivalent_sql(comparisons, name, data):
    comparisons[name, data].result()


def test_every_sql_file_has_a_matching_plan():
    assert SQL.keys() <= PLANS.keys()
