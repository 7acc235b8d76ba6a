"""Tests that query results exactly match their reference SQL definitions."""

import pytest

from cotejo.cli import available_queries
from cotejo.sql_definitions import definitions
from tests.builders import write_lakehouse
from tests.support import SqlResults, assert_same_rows

QUERIES_WITH_SQL_DEFINITIONS = sorted(available_queries().keys() & definitions().keys())


@pytest.mark.parametrize(
    "name",
    [
        "amendment_chains",
        "gold_column_profile",
        "json_vs_gold_validation",
        "silver_vs_gold_direct",
        "stream_gold_upsert",
        "three_way_values",
        "upsert_declaration_results",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    reference = SqlResults(write_lakehouse(tmp_path))
    assert_same_rows(
        available_queries()[name](spark, reference.folder), reference.result(name)
    )
