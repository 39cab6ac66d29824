"""Compare every plan that has a reference SQL query against that query's result."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from delayflow.plans import catalog
from delayflow.schemas import TABLE_SCHEMAS
from tests.comparing import assert_matches_sql
from tests.tables import append_rows

STATEMENTS = {
    name: statement
    for name, plan in catalog().items()
    if (statement := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, data_root, tmp_path_factory):
    """Run the selected comparisons concurrently, because a single plan on small tables leaves most cores idle."""
    data_dirs = {
        "awkward": awkward_dir,
        "sample": data_root / "sf0.001",
        "empty": tmp_path_factory.mktemp("empty"),
    }
    for table in TABLE_SCHEMAS:
        append_rows(data_dirs["empty"], table, [])

    def compare(tables, name):
        data_dir = str(data_dirs[tables])
        assert_matches_sql(catalog()[name](spark, data_dir), STATEMENTS[name], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_plan_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
