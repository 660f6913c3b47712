"""Every plan with a reference SQL statement returns exactly the same result as that statement in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import query_duckdb
from tripline.plans import discover_queries, sql


@pytest.fixture(scope="module")
def results(request, spark, fleet, odd):
    """Yield futures for the selected plans, run concurrently because one plan leaves most cores idle at this data size."""
    queries = discover_queries()
    folders = {"fleet": fleet, "odd": odd}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_plan_matches_its_sql"
    ]

    def run_case(name: str, archive: str):
        return queries[name](spark, folders[archive]).toArrow(), query_duckdb(
            folders[archive], sql.load_statement(name)
        )

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["archive"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_a_plan():
    assert set(sql.names()) <= set(discover_queries())
