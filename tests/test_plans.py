"""Tests for the physical plan properties that reports rely on to perform well at scale."""

import re

import pytest

from footfall import catalog

QUERIES = catalog.get_queries()
ONE_PASS_REPORTS = [
    "daily_pv_uv",
    "traffic_period_rollup",
    "top_pages_daily",
    "referrer_traffic",
    "hourly_status_bandwidth",
    "traffic_spike_alerts",
    "human_traffic_daily",
    "rolling_active_visitors",
    "visitor_retention_cohorts",
    "visitor_loyalty",
    "peak_concurrent_sessions",
    "registration_funnel",
]


@pytest.fixture
def plan_of(spark, odd_site, capsys):
    def get_final_plan(name: str, mode: str = "simple") -> str:
        result = QUERIES[name](spark, odd_site)
        result.collect()
        result.explain(mode)
        explain_output = capsys.readouterr().out
        return (
            explain_output.partition("== Initial Plan ==")[0]
            if mode == "simple"
            else explain_output
        )

    return get_final_plan


@pytest.mark.parametrize("name", ONE_PASS_REPORTS)
def test_report_decodes_log_once_in_jvm_and_stays_parallel(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"split\(line#", plan)) == 1
    assert re.search(
        r"\*\(\d+\) Generate explode\(array\(split\(line#", plan
    ), "decoding left generated code"
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("daily_pv_uv", "line:string"),
        ("offset_gap_audit", "log_offset:bigint,topic:string,shard_no:bigint"),
    ],
)
def test_scan_prunes_unused_columns(plan_of, name, columns):
    assert set(re.findall("ReadSchema: struct<(.*)>", plan_of(name, "formatted"))) == {
        columns
    }


def test_top_pages_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_pages_daily"))
