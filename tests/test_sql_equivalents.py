"""Test that queries with exact results match their naive reference SQL in DuckDB."""

import pytest

from spokeflow.plans.catalog import get_all_queries, has_sql
from tests.comparing import assert_same_table


@pytest.mark.parametrize(
    "query", ["stage_typed_rides", "csv_header_audit", "dummies_aligned"]
)
def test_result_matches_sql_with_ansi_mode_disabled(spark, odd, configure, query):
    configure("spark.sql.ansi.enabled", "false")
    assert_same_table(
        get_all_queries()[query](spark, odd.folder).toArrow(), odd.sql(query)
    )
