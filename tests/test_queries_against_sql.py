"""Check that every built-in query that can be expressed in SQL matches its reference SQL result."""

import re
from pathlib import Path

import pytest

from sparecast.queries.listing import all_queries
from sparecast.queries.statements import load_sql_statements
from tests.comparison import assert_same_table, run_sql

QUERIES = all_queries()
STATEMENTS = load_sql_statements()

# These are the outputs of the longest operator chains, so together they cover nearly all other queries.
FINAL_OUTPUTS = [
    "brand_priority",
    "behaviour_class_profiles",
    "winner_summary",
    "item_master_extract",
]


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & STATEMENTS.keys()))
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_same_table(
        QUERIES[name](spark, awkward_dir), run_sql(STATEMENTS[name], awkward_dir)
    )


@pytest.mark.parametrize("name", FINAL_OUTPUTS)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_same_table(
        QUERIES[name](spark, sample_dir), run_sql(STATEMENTS[name], sample_dir)
    )
