"""Small test cases with hand-computed expected results. All log lines are synthetic."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from footfall.operators import (
    audit,
    cells,
    decode,
    forum,
    journeys,
    sessions,
    traffic,
    visitors,
)
from footfall.plans.inputs import backfill
from footfall.sources.streams import read_table_stream
from footfall.streaming.forum import OnlineUsers
from tests.compare import rows
from tests.sites import (
    make_access_line,
    deliver,
    make_forum_line,
    make_df,
    make_message_rows,
    messages,
)

NOON = datetime(2024, 3, 5, 12)

ACCESS_LOG = [
    (make_access_line("13/Sep/2017:07:04:55 +0800", "198.51.100.1"), None),
    (make_access_line("13/Sep/2017:07:04:56 +0800", "198.51.100.1"), None),
    (make_access_line("13/Sep/2017:07:04:58 +0800", "198.51.100.1"), None),
    (
        make_access_line("13/Sep/2017:07:04:58 +0800", "198.51.100.2", ip="192.0.2.2"),
        None,
    ),
    (make_access_line("13/Sep/2017:07:05:00 +0800", "198.51.100.1"), None),
    (make_access_line("13/Sep/2017:23:59:59 +0800", "198.51.100.1"), None),
    (make_access_line("14/Sep/2017:00:00:00 +0800", "198.51.100.1"), None),
    (make_access_line("13/Sep/2017:07:05:01 +0800", "198.51.100.2", ip=""), "empty_ip"),
    ("No match!!!", "no_match"),
    ("192.0.2.1\t13/Sep/2017:07:05:02 +0800", "short_line"),
    (make_access_line("31/Sep/2017:07:05:03 +0800", "198.51.100.1"), "bad_time"),
    ("\t\t", "empty_ip"),
    ("", "empty_ip"),
]


def after(seconds: int) -> datetime:
    return NOON + timedelta(seconds=seconds)


def access_log(spark):
    return messages(spark, [line for line, _ in ACCESS_LOG])


def test_reject_reasons(spark):
    reasons = rows(
        decode.decode_access(access_log(spark)).select("log_offset", "reject_reason")
    )
    assert reasons == [
        (offset, reason) for offset, (_, reason) in enumerate(ACCESS_LOG)
    ]


def test_hits_are_grouped_by_local_log_date(spark):
    assert rows(traffic.daily_pv_uv(decode.access_lines(access_log(spark)))) == [
        (date(2017, 9, 13), 6, 2),
        (date(2017, 9, 14), 1, 1),
    ]
    single_day_df = decode.access_lines(access_log(spark), date(2017, 9, 14))
    assert rows(traffic.daily_pv_uv(single_day_df)) == [(date(2017, 9, 14), 1, 1)]


def test_five_second_intervals(spark):
    intervals = rows(traffic.interval_pv_uv(decode.access_lines(access_log(spark))))
    assert [(f"{start:%T}", pv, uv) for start, pv, uv in intervals] == [
        ("07:04:55", 4, 2),
        ("07:05:00", 1, 1),
        ("23:59:55", 1, 1),
        ("00:00:00", 1, 1),
    ]


def test_anonymous_viewers_count_as_one_user_and_actions_are_case_sensitive(
    spark, tmp_path
):
    lines = [
        make_forum_line(NOON, 305, channel="Chess"),
        make_forum_line(NOON, 305, channel="Chess"),
        make_forum_line(NOON, "null", channel="Baking"),
        make_forum_line(NOON, "null", channel="Baking"),
        make_forum_line(NOON, 7, channel="Baking", action="Register"),
        make_forum_line(after(1), 305, channel="Chess"),
        make_forum_line(after(1), 8, channel="Chess", action="view"),
    ]
    events_df = decode.forum_events(messages(spark, lines))
    assert rows(forum.channel_views(events_df)) == [
        (NOON, "Baking", 2),
        (NOON, "Chess", 2),
        (after(1), "Chess", 1),
    ]
    deliver(tmp_path, "forum_messages", make_message_rows(lines))
    source_df = read_table_stream(spark, tmp_path, "forum_messages")
    assert rows(backfill(OnlineUsers, source_df)) == [(NOON, 2), (after(1), 1)]
    assert rows(backfill(OnlineUsers, source_df, interval_seconds=60)) == [(NOON, 2)]


def test_upsert_updates_columns_independently(spark):
    writes = [("d", "UV", "2"), ("d", "PV", "5"), ("d", "PV", "6"), ("e", "UV", "1")]
    puts = [
        (seq, row_key, "info", qualifier, value, NOON)
        for seq, (row_key, qualifier, value) in enumerate(writes)
    ]
    cells_df = cells.upsert(
        make_df(spark, "stored_cells", []), make_df(spark, "cell_puts", puts)
    )
    metrics_df = cells.pivot_numeric_columns(cells_df, "info", ["PV", "UV"])
    assert rows(metrics_df.select("row_key", "pv", "uv")) == [
        ("d", 6, 2),
        ("e", None, 1),
    ]
    first_cells_df = cells.get_first_cells(cells_df).select(
        "row_key", "qualifier", "cell_value"
    )
    assert rows(first_cells_df) == [("d", "PV", "6"), ("e", "UV", "1")]


def test_inactivity_equal_to_session_gap_does_not_end_session(spark):
    lines_df = decode.access_lines(
        messages(
            spark, [make_access_line(after(second), "a") for second in (0, 1800, 3601)]
        )
    )
    sessions_df = sessions.visitor_sessions(lines_df).select(
        "session_no", "session_start", "session_end", "hits"
    )
    assert rows(sessions_df) == [
        (1, NOON, after(1800), 2),
        (2, after(3601), after(3601), 1),
    ]


def test_session_spanning_midnight_counts_toward_next_day_concurrency(spark):
    midnight = 12 * 3600
    hit_times = {
        "a": (midnight - 60, midnight + 60),
        "b": (midnight - 30, midnight + 30),
        "c": (midnight + 31,),
    }
    lines = [
        make_access_line(after(second), visitor)
        for visitor, seconds in hit_times.items()
        for second in seconds
    ]
    peaks_df = sessions.peak_concurrency(
        sessions.visitor_sessions(decode.access_lines(messages(spark, lines)))
    )
    assert rows(peaks_df) == [
        (date(2024, 3, 5), 2, after(midnight - 30)),
        (date(2024, 3, 6), 2, after(midnight)),
    ]


def test_attribution_lookback_bounds_are_inclusive(spark):
    view_times = {1: -1800, 2: -1801, 3: 0, 4: 1}
    lines = [
        make_forum_line(after(second), user, page=user * 10)
        for user, second in view_times.items()
    ]
    events_df = decode.forum_events(
        messages(
            spark,
            [make_forum_line(NOON, user, action="Register") for user in view_times]
            + lines,
        )
    )
    attributed_df = journeys.attribute_registrations(
        journeys.build_lookback_blocks(events_df)
    )
    assert rows(attributed_df.select("user_id", "view.page_id")) == [
        (1, 10),
        (2, None),
        (3, 30),
        (4, None),
    ]


def test_counts_offset_gaps_within_and_across_bitmap_words(spark):
    offsets = [-2, 0, 0, 1, 5, 63, 64, 2**40]
    shard_df = make_df(
        spark,
        "access_messages",
        [(offset, "web", 0, None, "", NOON) for offset in offsets],
    )
    (stats,) = audit.count_offset_gaps(
        shard_df.withColumn("feed", F.lit("access"))
    ).collect()
    assert (
        stats.first_offset,
        stats.last_offset,
        stats.messages,
        stats.redelivered,
    ) == (-2, 2**40, 7, 1)
    assert (stats.missing, stats.gaps, stats.longest_gap) == (
        2**40 + 3 - 7,
        4,
        2**40 - 65,
    )


def test_spike_must_exceed_three_times_trailing_60_minute_average(spark):
    midnight = 12 * 3600
    view_counts = {
        midnight - 1800: 100,
        midnight + 1800: 5,
        midnight + 1860: 5,
        3 * midnight: 4,
    }
    lines = [
        make_access_line(after(second), f"v{n % 2}")
        for second, count in view_counts.items()
        for n in range(count)
    ]
    alerts_df = traffic.spike_alerts(decode.access_lines(messages(spark, lines)))
    assert rows(alerts_df) == [
        (after(midnight - 1800), 100, 2, 0.0),
        (after(midnight + 1860), 5, 2, 5 / 60),
    ]


def test_funnel_counts_registrations_within_one_week_after_first_view(spark):
    week, midnight = 7 * 86_400, 12 * 3600
    registration_times = {1: 0, 2: 1, 3: week, 4: week + 1, 5: 1}
    return_times = {1: midnight, 2: midnight, 3: week + 1, 5: midnight - 1}
    lines = [make_forum_line(NOON, user) for user in registration_times] + [
        make_forum_line(NOON, 6, action="Register")
    ]
    lines += [
        make_forum_line(after(second), user, action="Register")
        for user, second in registration_times.items()
    ]
    lines += [
        make_forum_line(after(second), user) for user, second in return_times.items()
    ]
    assert rows(
        forum.registration_funnel(decode.forum_events(messages(spark, lines)))
    ) == [(NOON.date(), 5, 3, 1, 0.6)]


def test_visitor_expires_from_rolling_windows_after_7_and_28_days(spark):
    lines = [
        make_access_line(after(day * 86_400), "later" if day else "first")
        for day in (0, 6, 7, 27, 28)
    ]
    actual = rows(
        visitors.rolling_active_visitors(decode.access_lines(messages(spark, lines)))
    )
    assert [row[1:] for row in actual] == [
        (1, 1, 1, 1),
        (1, 2, 2, 0.5),
        (1, 1, 2, 0.5),
        (1, 1, 2, 0.5),
        (1, 1, 1, 1),
    ]


def test_request_without_path_neither_ends_nor_extends_session(spark):
    requests = {0: "GET /in?x", 1800: "GET /out", 2700: "-", 3601: "GET /in"}
    lines = [
        make_access_line(after(second), "a", request=request)
        for second, request in requests.items()
    ]
    pages_df = sessions.landing_exit_pages(decode.access_lines(messages(spark, lines)))
    assert rows(pages_df) == [("/in", 2, 2, 1, 1, 0.5), ("/out", 1, 0, 1, 0, None)]


def test_registration_probability_looks_back_15_steps_and_30_minutes(spark):
    lines = [make_forum_line(after(-page), 1, page) for page in range(1, 17)] + [
        make_forum_line(after(-2), 2, 1)
    ]
    lines += [make_forum_line(after(1799), user, action="Register") for user in (1, 2)]
    probabilities_df = journeys.registration_chance(
        decode.forum_events(messages(spark, lines))
    )
    assert rows(probabilities_df) == [
        (1, 2, 0.5),
        *[(page, 1, 0.5) for page in range(2, 16)],
        (16, 1, 0.0),
    ]
