"""Check that each query with a reference SQL statement returns exactly the same results as that statement."""

import pytest

from quayside.operators.ordered import ROWS_PER_SLICE_CONF
from quayside.queries.index import all_queries
from quayside.queries.statements import has_statement, statement
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
SLICED_QUERIES = [
    "indicator_revisions",
    "country_growth_ranking",
    "run_failure_streaks",
    "check_incidents",
    "table_growth",
    "tables_by_rows",
]
# Number of tables each query reports on, including empty ones. The second output column is the table's row count.
ROW_PER_TABLE = {"warehouse_space_reclaim": 4, "warehouse_size_census": 12}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_data, name):
    export_dir = sample_data / "sf0.01"
    assert_matches_sql(
        QUERIES[name](spark, str(export_dir)), export_dir, statement(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_export, name):
    assert_matches_sql(
        QUERIES[name](spark, str(odd_export)), odd_export, statement(name)
    )


@pytest.mark.parametrize("name", SLICED_QUERIES)
def test_matches_sql_on_edge_cases_with_small_slices(
    spark, odd_export, settings_for_test, name
):
    settings_for_test({ROWS_PER_SLICE_CONF: "3"})
    assert_matches_sql(
        QUERIES[name](spark, str(odd_export)), odd_export, statement(name)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_export, name):
    result_df = QUERIES[name](spark, str(empty_export))
    if has_statement(name):
        assert_matches_sql(result_df, empty_export, statement(name))
    elif name in ROW_PER_TABLE:
        assert [row[1] for row in result_df.collect()] == [0] * ROW_PER_TABLE[name]
    else:
        assert result_df.collect() == []
