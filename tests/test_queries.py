"""Test each built-in query against its DuckDB reference SQL on the smallest dataset and on edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, get_data_dir
from waybill.queries import QUERIES
from waybill.queries.sql import FOLDER, load_sql

SQL_QUERY_NAMES = sorted(path.stem for path in FOLDER.glob("*.sql"))


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir):
    """Run the selected comparisons in a thread pool, since one small query leaves most cores idle."""

    def compare(name: str, dataset: str) -> None:
        data_dir = awkward_dir if dataset == "awkward" else get_data_dir(dataset)
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir), data_dir, load_sql(name)
        )

    selected = (
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_statement"
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(compare, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
@pytest.mark.parametrize("data", ["awkward", "sf0.001"])
def test_query_matches_its_statement(outcomes, name, data):
    outcomes[name, data].result()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
