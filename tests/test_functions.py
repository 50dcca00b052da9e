"""Tests for column expressions, using fixed examples and property-based comparisons with plain Python."""

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions import clock, text, web
from tests.compare import rows
from tests.sites import make_df

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, function, values: list, data_type: str = "string") -> list:
    input_df = make_df(
        spark, f"position bigint, value {data_type}", list(enumerate(values))
    )
    return [
        result
        for _, result in rows(
            input_df.select("position", function(F.col("value")).alias("result"))
        )
    ]


@pytest.mark.parametrize(
    ("function", "examples"),
    [
        (
            text.tokens,
            {
                "a,,b,,": ["a", "", "b"],
                ",a": ["", "a"],
                ",,": [],
                "": [""],
                " ,A": [" ", "A"],
            },
        ),
        (text.non_empty_tokens, {"a,,b,,": ["a", "b"], "": []}),
        (
            text.number,
            {
                "007": 7,
                "9" * 18: 10**18 - 1,
                "1" * 19: None,
                "-1": None,
                "1\n": None,
                "null": None,
            },
        ),
        (
            text.key_prefix,
            {"2024-03-05+a+b": "2024-03-05", "+a": "", "2024-03-05": None},
        ),
        (
            clock.parse_day,
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
        ),
        (
            clock.parse_log_time,
            {
                "5/mAr/2024:10:45:14": datetime(2024, 3, 5, 10, 45, 14),
                "31/Sep/2017:07:05:03": None,
            },
        ),
        (
            clock.parse_event_time,
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-03-10 02:30": None,
            },
        ),
        (
            web.request_path,
            {"GET /a/?b=c?d HTTP/1.1": "/a/", "GET /a": "/a", "GET  /a": "", "-": ""},
        ),
        (
            web.referrer_host,
            {
                "HTTP://WWW.É.example:80/": "www.É.example",
                "-": "(direct)",
                "http://": "(other)",
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_examples(spark, function, examples):
    assert evaluate(spark, function, list(examples)) == list(examples.values())


def test_intervals_are_epoch_aligned_before_and_after_1970(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2024, 3, 10, 2, 0, 4, 999_999),
    ]
    starts = evaluate(
        spark,
        lambda ts: clock.format_timestamp(clock.interval_start(ts, 5)),
        timestamps,
        "timestamp",
    )
    assert starts == ["1969-12-31 23:59:55", "2024-03-10 02:00:00"]


@hypothesis_settings
@given(st.lists(st.text(",, aAé", max_size=8), min_size=40, max_size=40))
def test_tokenization_drops_only_trailing_empty_tokens(spark, lines):
    def tokenize(line: str) -> list[str]:
        tokens = line.split(",")
        while line and tokens and not tokens[-1]:
            tokens.pop()
        return tokens

    assert evaluate(spark, text.tokens, lines) == [tokenize(line) for line in lines]


timestamp_like_strings = st.builds(
    "{}/{}/{:04d}:{:02d}:{:02d}:{:02d}".format,
    st.integers(0, 32),
    st.sampled_from(["Jan", "FEB", "feb", "Sep", "Dec", "Ebm", "Sept"]),
    st.sampled_from([0, 1, 1582, 1900, 2000, 2023, 2024, 9999]),
    st.integers(0, 24),
    st.integers(55, 60),
    st.integers(55, 60),
)


@hypothesis_settings
@given(st.lists(timestamp_like_strings, min_size=40, max_size=40))
def test_parse_log_time_matches_python_datetime(spark, timestamps):
    def parse(timestamp: str) -> datetime | None:
        day, month, year, *time_parts = re.split("[/:]", timestamp)
        try:
            return datetime(
                int(year),
                datetime.strptime(month, "%b").month,
                int(day),
                *map(int, time_parts),
            )
        except ValueError:
            return None

    assert evaluate(spark, clock.parse_log_time, timestamps) == [
        parse(timestamp) for timestamp in timestamps
    ]
