"""Tests for the ML jobs, covering holdout accuracy, data leakage and degenerate input."""

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.functions.clock import timestamp_literal
from footfall.models import recommend
from footfall.models.forecast import forecast_views
from footfall.models.recommend import recommend_pages
from footfall.models.returning import predict_returns
from footfall.models.robots import rescore_robots, score_robots
from footfall.models.segments import segment_users
from footfall.operators.decode import access_lines, forum_events
from footfall.sinks.releases import get_latest_release
from footfall.sources.tables import read_table
from tests.compare import run_query, rows
from tests.sites import make_forum_line, messages

FIRST_DAY = date(2024, 2, 12)
CUTOFF = date(2024, 3, 4)
LABEL_CUTOFF = datetime(2024, 3, 18)


def auc(labeled_scores: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, label in labeled_scores if label is target]
        for target in (True, False)
    )
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives)) + 1) / 2)


def quality(spark, output_path):
    return get_latest_release(spark, output_path).read("quality").first()


def get_messages_before_cutoff(raw_df, decode):
    """Return the training-period messages, repartitioned to change their partitioning and row order."""
    return (
        decode(raw_df)
        .where(F.col("day") < CUTOFF)
        .select(*raw_df.columns)
        .repartition(3)
    )


def test_robot_scores(spark, sample_site, tmp_path):
    log_df = read_table(spark, sample_site, "access_messages")
    labels_df = read_table(spark, sample_site, "visitor_labels")
    scores = rows(score_robots(log_df, labels_df, LABEL_CUTOFF, tmp_path))
    expected = run_query(
        sample_site,
        """SELECT agent_ip, hits, bool_or(is_bot) FILTER (epoch(reviewed_at) < epoch(DATE '2024-03-18')),
            bool_or(is_bot)
        FROM (SELECT agent_ip, count(*) AS hits FROM access_lines GROUP BY ALL)
        LEFT JOIN visitor_labels USING (agent_ip)
        GROUP BY ALL""",
    )
    assert [row[:3] for row in scores] == [row[:3] for row in expected]
    assert all(0 <= row[3] <= 1 for row in scores)
    holdout_auc = auc(
        [
            (scored[3], truth[3])
            for scored, truth in zip(scores, expected)
            if truth[2] is None
        ]
    )
    assert (
        quality(spark, tmp_path).auc == pytest.approx(holdout_auc) and holdout_auc > 0.9
    )

    model_path = get_latest_release(spark, tmp_path).location("model")
    assert rows(rescore_robots(log_df, model_path, tmp_path)) == [
        (visitor, hits, score) for visitor, hits, _, score in scores
    ]

    train_labels_df = labels_df.where(
        F.col("reviewed_at") < timestamp_literal(LABEL_CUTOFF)
    )
    assert (
        rows(
            score_robots(log_df.repartition(3), train_labels_df, LABEL_CUTOFF, tmp_path)
        )
        == scores
    )


def test_robot_scores_are_constant_with_single_class_labels(spark, odd_site, tmp_path):
    bot_labels_df = read_table(spark, odd_site, "visitor_labels").where("is_bot")
    scores_df = score_robots(
        read_table(spark, odd_site, "access_messages"),
        bot_labels_df,
        LABEL_CUTOFF,
        tmp_path,
    )
    ((score,),) = rows(scores_df.select("bot_score").distinct())
    assert 0 <= score <= 1 and quality(spark, tmp_path).auc is None


RETURNING_VISITORS_SQL = """
    SELECT agent_ip, count(DISTINCT day) FILTER (day BETWEEN '2024-02-26' AND '2024-03-03') AS active_days,
        bool_or(day BETWEEN '2024-03-04' AND '2024-03-10')
    FROM access_lines GROUP BY agent_ip HAVING active_days > 0
"""


def test_return_scores(spark, sample_site, tmp_path):
    log_df = read_table(spark, sample_site, "access_messages")
    scores = rows(predict_returns(log_df, FIRST_DAY, CUTOFF, tmp_path))
    assert [
        (visitor, days, returned) for visitor, days, _, returned in scores
    ] == run_query(sample_site, RETURNING_VISITORS_SQL)
    holdout_auc = auc([row[2:] for row in scores])
    assert (
        quality(spark, tmp_path).auc == pytest.approx(holdout_auc)
        and holdout_auc > 0.78
    )

    train_only_scores = rows(
        predict_returns(
            get_messages_before_cutoff(log_df, access_lines),
            FIRST_DAY,
            CUTOFF,
            tmp_path,
        )
    )
    assert [row[:3] for row in train_only_scores] == [row[:3] for row in scores]


def test_return_scores_on_edge_case_data(spark, odd_site, tmp_path):
    scores_df = predict_returns(
        read_table(spark, odd_site, "access_messages"), FIRST_DAY, CUTOFF, tmp_path
    )
    assert rows(
        scores_df.where("return_score BETWEEN 0 AND 1").drop("return_score")
    ) == run_query(odd_site, RETURNING_VISITORS_SQL)


def test_forecast_beats_channel_mean_baseline(spark, sample_site, tmp_path):
    log_df = read_table(spark, sample_site, "forum_messages")
    forecast = rows(forecast_views(log_df, FIRST_DAY, CUTOFF, tmp_path))
    hourly_views = run_query(
        sample_site,
        "SELECT channel, date_trunc('hour', ts), count(*) FROM forum_events WHERE action = 'View' GROUP BY ALL",
    )
    actual = defaultdict(int)
    channel_means = defaultdict(float)
    for channel, hour, views in hourly_views:
        actual[channel, hour] = views
        if FIRST_DAY <= hour.date() < CUTOFF:
            channel_means[channel] += views / 504
    assert (
        len({row[:2] for row in forecast}) == len(forecast) == 168 * len(channel_means)
    )
    assert all(
        views == actual[channel, hour] and predicted >= 0
        for channel, hour, predicted, views in forecast
    )
    mae = np.mean([abs(predicted - views) for _, _, predicted, views in forecast])
    baseline_mae = np.mean(
        [abs(channel_means[channel] - views) for channel, _, _, views in forecast]
    )
    assert (
        tuple(quality(spark, tmp_path)) == pytest.approx((mae, baseline_mae))
        and mae < 0.75 * baseline_mae
    )

    train_only_forecast = rows(
        forecast_views(
            get_messages_before_cutoff(log_df, forum_events),
            FIRST_DAY,
            CUTOFF,
            tmp_path,
        )
    )
    assert [row[:3] for row in train_only_forecast] == [row[:3] for row in forecast]


def test_forecast_handles_weekdays_without_views(spark, odd_site, tmp_path):
    forecast = rows(
        forecast_views(
            read_table(spark, odd_site, "forum_messages"), FIRST_DAY, CUTOFF, tmp_path
        )
    )
    assert forecast and all(0 <= row[2] < 1000 for row in forecast)


@pytest.mark.parametrize(
    ("site", "greatest_spread"), [("sample_site", 0.5), ("odd_site", 1)]
)
def test_user_segmentation(spark, request, tmp_path, site, greatest_spread):
    site = request.getfixturevalue(site)
    log_df = read_table(spark, site, "forum_messages")
    assignments = rows(segment_users(log_df, tmp_path))
    views = run_query(
        site,
        "SELECT user_id, channel FROM forum_events WHERE action = 'View' AND user_id IS NOT NULL",
    )
    view_counts = pd.crosstab(*map(pd.Series, zip(*views))).loc[
        lambda pdf: pdf.sum(axis=1) >= 5
    ]
    assert [row[:2] for row in assignments] == list(view_counts.sum(axis=1).items())

    profiles = view_counts.div(view_counts.sum(axis=1), axis=0)
    segments = profiles.groupby(np.array([row[2] for row in assignments]))
    distances = np.linalg.norm(profiles - segments.transform("mean"), axis=1)
    assert [row[3] for row in assignments] == pytest.approx(distances, abs=1e-12)
    assert np.sum(distances**2) < greatest_spread * np.sum(
        (profiles - profiles.mean()).to_numpy() ** 2
    )
    summary_df = get_latest_release(spark, tmp_path).read("segments")
    assert (
        rows(summary_df.select("segment", "size")) == list(segments.size().items())
        and segments.ngroups == 5
    )
    assert rows(segment_users(log_df.repartition(3), tmp_path)) == assignments


@pytest.mark.parametrize("users", [1, 3])
def test_identical_profiles_are_assigned_to_same_segment(spark, tmp_path, users):
    lines = [
        make_forum_line(datetime(2024, 3, 1), user)
        for user in range(users)
        for _ in range(5 + user)
    ]
    assert rows(segment_users(messages(spark, lines), tmp_path)) == [
        (user, 5 + user, 0, 0.0) for user in range(users)
    ]


def check_recommendations(
    site: str, recommendations: list[tuple]
) -> tuple[int, int, int]:
    """Assert each user's list is complete, unread and ranked. Return counts of test users, hits and baseline hits."""
    train_pages = defaultdict(set)
    test_pages = defaultdict(set)
    readers = defaultdict(set)
    recs_by_user = defaultdict(list)
    views_sql = "SELECT user_id, page_id, day FROM forum_events WHERE action = 'View' AND user_id + page_id IS NOT NULL"
    for user, page, day in run_query(site, views_sql):
        (train_pages if day < CUTOFF else test_pages)[user].add(page)
        if day < CUTOFF:
            readers[page].add(user)
    for user, *recommendation in recommendations:
        recs_by_user[user].append(recommendation)
    assert recs_by_user.keys() <= train_pages.keys()

    popular_pages = sorted(readers, key=lambda page: (-len(readers[page]), page))
    hit_flags = []
    for user in train_pages:
        unread = [page for page in popular_pages if page not in train_pages[user]]
        ranks, pages, scores = (
            zip(*recs_by_user[user]) if recs_by_user[user] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(unread)) + 1))
        assert len(set(pages) & set(unread)) == len(pages) and list(scores) == sorted(
            scores, reverse=True
        )
        hit_flags.append(
            [
                bool(test_pages[user] & set(candidates))
                for candidates in (unread, pages, unread[:10])
            ]
        )
    return tuple(map(sum, zip(*hit_flags)))


def test_recommendations_beat_popularity_baseline(spark, sample_site, tmp_path):
    log_df = read_table(spark, sample_site, "forum_messages")
    recommendations = rows(recommend_pages(log_df, CUTOFF, tmp_path))
    test_users, hits, baseline_hits = check_recommendations(
        sample_site, recommendations
    )
    assert (
        tuple(quality(spark, tmp_path)) == (test_users, hits, baseline_hits)
        and hits >= 1.5 * baseline_hits
    )
    assert (
        rows(
            recommend_pages(
                get_messages_before_cutoff(log_df, forum_events), CUTOFF, tmp_path
            )
        )
        == recommendations
    )


def test_recommendations_on_edge_case_data_with_hot_keys(
    spark, odd_site, tmp_path, small_hot_keys
):
    recommendations = rows(
        recommend_pages(read_table(spark, odd_site, "forum_messages"), CUTOFF, tmp_path)
    )
    assert tuple(quality(spark, tmp_path)) == check_recommendations(
        odd_site, recommendations
    )


def test_recommends_all_unread_pages_when_fewer_than_ten_remain(spark, tmp_path):
    history = {1: range(40), 2: range(38), 3: range(1)}
    lines = [
        make_forum_line(datetime(2024, 1, 1 + page % 28), user, page)
        for user in history
        for page in history[user]
    ]
    recommendations_df = recommend_pages(messages(spark, lines), CUTOFF, tmp_path)
    assert rows(
        recommendations_df.where("user_id < 3").select("user_id", "page_id")
    ) == [(2, 38), (2, 39)]
    assert recommendations_df.where("user_id = 3").count() == 10


def test_segmentation_distinguishes_users_by_long_tail_channels(spark, tmp_path):
    event_time = datetime(2024, 3, 1)
    lines = [
        make_forum_line(event_time, user, channel=f"c{n}")
        for user in range(30)
        for n in range(255)
    ]
    lines += [
        make_forum_line(event_time, user, channel=f"own{user // 20}")
        for user in range(100, 180)
    ] * 5
    assignments = rows(segment_users(messages(spark, lines), tmp_path))
    assert (
        len(
            {
                (user // 20 if user >= 100 else 0, segment)
                for user, _, segment, _ in assignments
            }
        )
        == 5
    )
    assert (
        len({segment for _, _, segment, _ in assignments}) == 5
        and max(row[3] for row in assignments) < 1e-12
    )


def test_vote_pruning_does_not_change_recommendations(
    spark, sample_site, tmp_path, monkeypatch
):
    results = []
    for vote_threshold in (0, recommend.VOTE_SCALE // 20):
        monkeypatch.setattr(recommend, "LARGE_VOTE", vote_threshold)
        results.append(
            rows(
                recommend_pages(
                    read_table(spark, sample_site, "forum_messages"), CUTOFF, tmp_path
                )
            )
        )
    assert results[0] == results[1]


def test_hub_page_vote_fan_out_is_bounded(spark, tmp_path, monkeypatch):
    # Page 0 leads to pages 1-12 (two users each) and 3000 more pages (one user each). 300 users view only page 0.
    targets = [*range(1, 13), *range(1, 3013)]
    hub_only_users = range(10_000, 10_300)
    lines = [
        make_forum_line(datetime(2024, 3, 1), user, 0)
        for user in [*range(len(targets)), *hub_only_users]
    ]
    lines += [
        make_forum_line(datetime(2024, 3, 1, 0, 1), user, page)
        for user, page in enumerate(targets)
    ]
    original_tally, vote_counts = recommend._tally, []

    def spy_tally(votes_df, history_df):
        vote_counts.append(
            votes_df.where(F.col("user_id") >= hub_only_users[0]).count()
        )
        return original_tally(votes_df, history_df)

    monkeypatch.setattr(recommend, "_tally", spy_tally)
    result = recommend_pages(messages(spark, lines), CUTOFF, tmp_path).where(
        F.col("user_id") >= hub_only_users[0]
    )
    score = (
        2 * recommend.VOTE_SCALE // len(targets)
        + 2 * recommend.VOTE_SCALE // len(lines)
    ) / recommend.VOTE_SCALE
    assert rows(result) == [
        (user, page, page, score) for user in hub_only_users for page in range(1, 11)
    ]
    assert sum(vote_counts) < 50 * len(hub_only_users)
