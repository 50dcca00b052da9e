"""Tests that compare sketch estimates and samples with exact counts."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from footfall.jobs import logs
from footfall.operators import sketches, visitors
from footfall.operators.decode import access_lines
from footfall.plans import streams, traffic
from footfall.plans.inputs import read_lines
from footfall.sinks.releases import get_latest_release
from footfall.sources.tables import read_table
from tests.compare import run_query, rows, run_named_query
from tests.sites import make_access_line, messages


@pytest.fixture(params=["sample_site", "odd_site"])
def site(request):
    return request.getfixturevalue(request.param)


def test_visitor_sketches_merge_into_weeks_and_months(spark, site):
    exact = [
        row
        for row in run_named_query(site, "traffic_period_rollup")
        if row[0] in ("day", "week", "month")
    ]
    for (grain, start, pv, uv), estimated in zip(
        exact, rows(traffic.uv_sketch_rollup(spark, site)), strict=True
    ):
        assert estimated == (
            grain,
            start.date(),
            pv,
            pytest.approx(uv, rel=0.03, abs=1),
        )


def test_late_data_is_merged_into_stored_sketches(spark, tmp_path):
    def make_log(*visitor_ids: str):
        return messages(
            spark,
            [
                make_access_line(datetime(2024, 3, 5), visitor)
                for visitor in visitor_ids
            ],
        )

    logs.sketch_visitors(make_log("a", "b"), tmp_path)
    merged_df = logs.sketch_visitors(
        make_log("b", "c"),
        tmp_path,
        earlier=get_latest_release(spark, tmp_path).read("sketches"),
    )
    assert rows(merged_df.drop("period_start")) == [
        ("day", 4, 3),
        ("month", 4, 3),
        ("week", 4, 3),
    ]
    assert get_latest_release(spark, tmp_path).read("sketches").count() == 1


def test_daily_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    lines_df = spark.range(600_000).selectExpr(
        "date_add('2024-03-04', int(id % 7)) AS day", "string(id % 250000) AS agent_ip"
    )
    daily_df = sketches.daily_visitor_sketches(lines_df)
    assert max(len(row.visitors) for row in daily_df.collect()) < 17_000
    week_row = sketches.roll_up_sketches(daily_df).filter("grain = 'week'").first()
    assert (week_row.pv, week_row.uv_estimate) == (
        600_000,
        pytest.approx(250_000, rel=0.03),
    )


def test_per_path_uv_estimates_are_within_tolerance(spark, site):
    exact = run_query(
        site,
        "SELECT path, count(*), count(DISTINCT agent_ip) FROM access_lines WHERE path IS NOT NULL GROUP BY path",
    )
    for (path, pv, uv), estimated in zip(
        exact, rows(streams.page_uv_approx_stream(spark, site)), strict=True
    ):
        assert estimated == (path, pv, pytest.approx(uv, rel=0.05, abs=1))


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, site):
    exact = run_query(
        site,
        "SELECT day, list_sort(list(bytes_sent)) FROM access_lines WHERE bytes_sent IS NOT NULL GROUP BY day",
    )
    for (day, sizes), estimated in zip(
        exact, rows(traffic.response_size_quantiles(spark, site)), strict=True
    ):
        assert (*estimated[:2], estimated[-1]) == (day, len(sizes), sizes[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), estimated[2:5], strict=True):
            ranks = range(bisect_left(sizes, value) + 1, bisect_right(sizes, value) + 1)
            assert (
                min(abs(rank - quantile * len(sizes)) for rank in ranks)
                <= 0.001 * len(sizes) + 1
            )


def test_size_quantiles_preserve_18_digit_precision(spark):
    size = 10**18 - 1
    lines_df = access_lines(
        messages(spark, [make_access_line(datetime(2024, 3, 5), "a", size=str(size))])
    )
    assert rows(sketches.response_size_quantiles(lines_df).drop("day")) == [
        (1, size, size, size, size)
    ]


@pytest.mark.parametrize("placement", ["id < 1000", "id >= 199000", "id % 200 = 0"])
def test_finds_heavy_hitter_at_exact_threshold_among_unique_tokens(spark, placement):
    tokens_df = spark.range(0, 200_000, 1, 5).selectExpr(
        f"if({placement}, '', string(id)) AS token"
    )
    assert rows(sketches.find_heavy_hitters(tokens_df)) == [("", 1000, 200_000)]


def test_sample_keeps_all_lines_for_ten_percent_of_visitors(
    spark, sample_site, tmp_path
):
    all_rows = [
        (visitor, day, hits)
        for day, visitor, hits in run_named_query(sample_site, "visitor_day_hits")
    ]
    sample = rows(
        logs.sample_visitors(
            read_table(spark, sample_site, "access_messages"), tmp_path
        )
    )
    sampled_visitors = {row[0] for row in sample}
    population_size = len({row[0] for row in all_rows})
    assert abs(len(sampled_visitors) - population_size / 10) <= math.sqrt(
        population_size
    )
    assert sample == sorted(row for row in all_rows if row[0] in sampled_visitors)
    assert get_latest_release(spark, tmp_path).read("lines").count() == sum(
        row[2] for row in sample
    )

    march_df = visitors.sample_visitors(
        read_lines(spark, sample_site).filter("month(day) = 3").repartition(5)
    )
    assert {row.agent_ip for row in march_df.collect()} == {
        row[0] for row in sample if row[1].month == 3
    }
