"""Tests that check exact queries against their reference SQL on edge-case data, and all queries on empty tables."""

from functools import partial
from importlib.resources import files

import pytest

from footfall import catalog
from tests.compare import assert_matches_sql

QUERIES = catalog.get_queries()
STATEMENTS = {
    name: name
    for name in QUERIES
    if (files("footfall.plans.sql") / f"{name}.sql").is_file()
}
STATEMENTS["daily_traffic_job"] = "daily_pv_uv"

# Streaming jobs are covered in `test_recovery`, which feeds them the edge-case tables in micro-batches.
BATCH_QUERIES = [
    name for name in STATEMENTS if QUERIES[name].__module__ != "footfall.plans.streams"
]
SKEW_AWARE = [
    "row_lookup",
    "counter_lookup",
    "wide_row_export",
    "page_transitions",
    "page_reading_clusters",
    "page_registration_chance",
    "channel_audience_overlap",
    "token_cooccurrence",
    "similar_pages",
]


def gives_the_rows_of_its_sql(spark, site: str, name: str) -> None:
    assert assert_matches_sql(QUERIES[name](spark, site), site, STATEMENTS[name]) > 0


def gives_no_rows(spark, site: str, name: str) -> None:
    assert QUERIES[name](spark, site).collect() == []


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql_on_edge_case_data(spark, odd_site, side_by_side, name):
    side_by_side(partial(gives_the_rows_of_its_sql, spark, odd_site))


@pytest.mark.parametrize("name", SKEW_AWARE)
def test_hot_keys_do_not_change_results(
    spark, odd_site, small_hot_keys, side_by_side, name
):
    side_by_side(partial(gives_the_rows_of_its_sql, spark, odd_site))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_site, side_by_side, name):
    side_by_side(partial(gives_no_rows, spark, empty_site))
