"""Check that every analysis with a reference SQL query returns the same result as that query."""

import pytest

from tallyglass.cli import discover_analyses
from tallyglass.plans.common import get_query_sql
from tallyglass.settings import configured
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_matches_sql,
    get_physical_plan,
    run_selected,
    get_sample_data_dir,
)

WITH_SQL = {
    name: analysis
    for name, analysis in discover_analyses().items()
    if get_query_sql(analysis)
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

pytestmark = pytest.mark.parametrize("name", WITH_SQL)


def _compare_all(request, spark, data_dir: str):
    def check_analysis(name: str) -> None:
        result_df = WITH_SQL[name](spark, data_dir)
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result_df, get_query_sql(WITH_SQL[name]), data_dir)

    return run_selected(request, check_analysis)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark):
    return _compare_all(request, spark, get_sample_data_dir())


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_tables):
    with configured(spark, LARGE_SCALE_CONFIG):
        return _compare_all(request, spark, odd_tables)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_tables):
    return _compare_all(request, spark, empty_tables)


def test_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


def test_matches_sql_on_edge_case_tables_with_large_scale_config(on_odd_tables, name):
    on_odd_tables[name].result()


def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
