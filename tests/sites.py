"""Builders for small test input tables. All addresses, users and malformed lines are synthetic."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.tables import SCHEMAS, table_path

SITE_UTC_OFFSET = timedelta(hours=8)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Strings that differ in case, padding or Unicode normalization. The last two sort differently in UTF-8 and UTF-16.
CONFUSABLE_STRINGS = [
    "",
    "a",
    "A",
    "a ",
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff5e",
    "\U0001f600",
]

# Covers the end of a leap day, the end of a Sunday, and the start of daylight saving time in the test time zone.
BASE_TIMESTAMPS = [
    datetime(2024, 2, 13),
    datetime(2024, 3, 1),
    datetime(2024, 3, 4),
    datetime(2024, 3, 10, 2),
]
TIME_OFFSETS_SECONDS = [
    -3601,
    -1801,
    -1800,
    -5,
    -1,
    0,
    0,
    1,
    4,
    5,
    59,
    60,
    599,
    600,
    1799,
    1800,
    1801,
    3600,
    5401,
]
ARRIVAL_DELAYS_SECONDS = [0, 0, 0, 0.25, 4.999, 1799, 1800, 2400, 90_000, -7200]

MALFORMED_ACCESS_LINES = [
    None,
    "",
    "\t\t",
    "No match!!!",
    "no match!!!",
    "192.0.2.1\t13/Feb/2024:07:05:02 +0800",
]
EDGE_CASE_LOG_TIMES = [
    "1/MAR/2024:00:00:00",
    "01/mar/2024:00:00:00 -0500",
    "29/Feb/2024:23:59:59 ",
    "31/Dec/1969:23:59:58 +0800",
    "01/Jan/1500:00:00:00 +0800",
    "31/Dec/2099:23:59:59 +0800",
    "30/Feb/2024:00:00:00 +0800",
    "29/Feb/2023:00:00:00 +0800",
    "00/Mar/2024:00:00:00 +0800",
    "01/Mar/0000:00:00:00 +0800",
    "01/Mar/2024:24:00:00 +0800",
    "01/Mar/2024:23:60:00 +0800",
    "01/Mar/2024:23:59:60 +0800",
    "01/Mar/2024:1:00:00 +0800",
    "001/Mar/2024:01:00:00 +0800",
    "01/March/2024:01:00:00 +0800",
    "01/Anf/2024:01:00:00 +0800",
    "01/Mar/2024:01:00:00+0800",
    "01/Mar/2024:01:00:00\n",
    " 01/Mar/2024:01:00:00 +0800",
    "\u0661/Mar/2024:01:00:00 +0800",
    "2024-03-01T01:00:00",
    "-",
    "",
]
EDGE_CASE_FORUM_LINES = [
    None,
    "",
    ",,,,,",
    "2024-03-01 00:00:00,1,1,1,a",
    "2024-03-01 00:00:00,1,1,1,a,",
    "2024-03-01 00:00:00,x,001,1,a,View,more,,",
    '2024-03-01 00:00:00,1,1,1,"a,b",View',
    "1969-12-31 23:59:59,1,2,1,a,View",
    "2024-03-01 00:00,1,1,1,a,View",
    "2024-3-1 00:00:00,1,1,1,a,View",
    "2024-03-01T00:00:00,1,1,1,a,View",
    "2024-03-01 00:00:00 ,1,1,1,a,View",
    "2024-02-30 00:00:00,1,1,1,a,View",
    "2024-03-01 24:00:00,1,1,1,a,View",
    "2024-03-01 23:59:60,1,1,1,a,View",
]
MALFORMED_NUMBERS = [
    "",
    "null",
    "-1",
    "+1",
    " 1",
    "1 ",
    "1.0",
    "1\n",
    "\u0661",
    "1" * 19,
]


def make_access_line(
    event_time: datetime | str,
    visitor: str,
    *,
    ip: str = "192.0.2.1",
    request: str = "GET / HTTP/1.1",
    status: str = "200",
    size: str = "512",
    referer: str = "-",
    browser: str = "browser-0",
) -> str:
    formatted_time = (
        event_time
        if isinstance(event_time, str)
        else f"{event_time:%d/%b/%Y:%H:%M:%S} +0800"
    )
    return "\t".join(
        [ip, formatted_time, request, status, size, referer, browser, visitor]
    )


def make_forum_line(
    event_time: datetime,
    user: object,
    page: object = 1,
    channel: str = "a",
    action: str = "View",
) -> str:
    return f"{event_time:%Y-%m-%d %H:%M:%S},0,{user},{page},{channel},{action}"


def make_message_rows(
    lines: list[str | None],
    received_at: datetime = BASE_TIMESTAMPS[0],
    first_offset: int = 0,
) -> list[tuple]:
    return [
        (offset, "web", 0, None, line, received_at)
        for offset, line in enumerate(lines, first_offset)
    ]


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema such as `a bigint, b string`. Naive timestamps are treated as UTC."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def messages(spark: SparkSession, lines: list[str | None]) -> DataFrame:
    return make_df(spark, "access_messages", make_message_rows(lines))


def write_site(site_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], rows),
            table_path(site_dir, table_name),
        )
    return str(site_dir)


def deliver(site_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append a Parquet file to a table directory, setting its mtime so streams read files in write order."""
    table_dir = Path(table_path(site_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"{file_index:04d}.parquet"
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), file_path)
    os.utime(file_path, (file_index + 1, file_index + 1))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all input tables with many ties, boundary values, confusable keys, nulls and duplicates."""
    rng = random.Random(seed)
    return {
        "access_messages": _to_message_rows(rng, _generate_access_lines(rng)),
        "forum_messages": _to_message_rows(rng, _generate_forum_lines(rng)),
        "token_lines": _generate_token_lines(rng),
        **_generate_cell_tables(rng),
        **_generate_counter_tables(rng),
        "visitor_labels": [
            (
                label_id,
                f"198.51.100.{rng.randrange(40)}",
                rng.choice([True, False, None]),
                _random_timestamp(rng),
            )
            for label_id in range(30)
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + timedelta(
        seconds=rng.choice(TIME_OFFSETS_SECONDS)
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _to_message_rows(
    rng: random.Random, lines: list[tuple[datetime, str | None]]
) -> list[tuple]:
    rows, offset = [], 0
    for event_time, line in lines:
        offset += rng.choice([1] * 12 + [2, 63, 64, 65, 2**24, 2**33])
        received_at = (
            event_time
            - SITE_UTC_OFFSET
            + timedelta(seconds=rng.choice(ARRIVAL_DELAYS_SECONDS))
        )
        rows.append(
            (
                offset,
                rng.choice(["web", "app"]),
                rng.choice([0, 0, 0, 1]),
                None,
                line,
                received_at,
            )
        )
    return _with_duplicates(rng, rows)


def _generate_access_lines(rng: random.Random) -> list[tuple[datetime, str | None]]:
    paths = [
        "/",
        *[f"/{name.strip()}{n}" for name in CONFUSABLE_STRINGS for n in range(3)],
    ]
    edge_case_referers = [
        "-",
        "",
        "junk",
        "HTTP://WWW.Other.example:80/",
        "https:///x",
        "https://\u00c9.example#a",
        "ftp://a",
    ]
    edge_case_referers += [
        "https://portal.example",
        "https://portal.example.net/a",
        "http\u017f://a.example",
    ]
    lines = []
    for _ in range(500):
        event_time = _random_timestamp(rng) + timedelta(
            days=rng.choice([0] * 6 + [1, 6, 7, 27, 28])
        )
        path = rng.choice(paths)
        line = make_access_line(
            event_time,
            rng.choice(
                ["203.0.113.7"] * 9
                + ["-", " -", "a+b", *[f"198.51.100.{n}" for n in range(20)]]
            ),
            ip=rng.choice(["192.0.2.1", "192.0.2.2", " "] * 6 + ["", "No match!!!"]),
            request=rng.choice(
                [f"GET {path} HTTP/1.1"] * 6
                + [f"POST {path}?a?b", "-", "", "GET  /a", "GET ?x"]
            ),
            status=rng.choice(
                [
                    "200",
                    "200",
                    "399",
                    "400",
                    "499",
                    "500",
                    "599",
                    "600",
                    "000",
                    "20",
                    "2000",
                    "",
                ]
            ),
            size=rng.choice(
                ["0", "007", "512", "5000000000", rng.choice(MALFORMED_NUMBERS)]
            ),
            referer=rng.choice(
                [
                    *edge_case_referers,
                    *[f"https://portal.example{rng.choice(paths)}?q"] * 3,
                ]
            ),
            browser=rng.choice([*CONFUSABLE_STRINGS, '"quoted', "-"] * 8 + ["RoBoT"]),
        )
        lines.append((event_time, line + rng.choice(["", "", "", "\t", "\tmore"])))
    for second in range(-45, 45):
        event_time = BASE_TIMESTAMPS[1] + timedelta(seconds=second)
        lines.append(
            (
                event_time,
                make_access_line(
                    event_time, "198.51.100.1", status=rng.choice(["200", "404", "-"])
                ),
            )
        )
    lines += [
        (BASE_TIMESTAMPS[1], make_access_line(raw_time, "198.51.100.2"))
        for raw_time in EDGE_CASE_LOG_TIMES
    ]
    for source, target in [("/", "/a0"), ("/island", "/shore"), ("/a0", "/dead-end")]:
        transition_line = make_access_line(
            BASE_TIMESTAMPS[0],
            "-",
            request=f"GET {target}",
            referer=f"https://portal.example{source}",
        )
        lines.append((BASE_TIMESTAMPS[0], transition_line))
    return lines + [
        (BASE_TIMESTAMPS[0], line)
        for line in [*MALFORMED_ACCESS_LINES, make_access_line(BASE_TIMESTAMPS[0], "")]
    ]


def _generate_forum_lines(rng: random.Random) -> list[tuple[datetime, str | None]]:
    lines = []
    for _ in range(700):
        event_time = _random_timestamp(rng)
        user = rng.choice(
            [7] * 9 + [*range(20), "9" * 18, "null", rng.choice(MALFORMED_NUMBERS)]
        )
        cluster_page = user // 4 * 4 + rng.randrange(3) if isinstance(user, int) else 0
        page = rng.choice(
            [cluster_page] * 8 + [rng.randrange(40), rng.choice(MALFORMED_NUMBERS)]
        )
        action = rng.choice(
            ["View"] * 12 + ["Register"] * 3 + ["view", "Register ", "Reply"]
        )
        lines.append(
            (
                event_time,
                make_forum_line(
                    event_time, user, page, rng.choice(CONFUSABLE_STRINGS), action
                ),
            )
        )
    return lines + [(BASE_TIMESTAMPS[1], line) for line in EDGE_CASE_FORUM_LINES]


def _generate_token_lines(rng: random.Random) -> list[tuple]:
    tokens = [*CONFUSABLE_STRINGS * 3, *[f"w{n}" for n in range(60)]]
    lines = [
        ",".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 3, 5, 8])))
        for _ in range(200)
    ]
    lines += [
        "",
        ",",
        ",,",
        ",a",
        "a,,b,,",
        *[",".join(rng.sample(tokens, 50)) for _ in range(4)],
    ]
    lines += [lines[-1], "x,y", "x,y", "y,x,x"]
    subsecond_offsets = [
        timedelta(microseconds=rng.choice([0, 999_999])) for _ in lines
    ]
    return [
        (line_id, line, _random_timestamp(rng) + subsecond_offsets[line_id])
        for line_id, line in enumerate(lines)
    ]


def _generate_cell_tables(rng: random.Random) -> dict[str, list[tuple]]:
    values = [None, "0", "012", "9" * 17, *MALFORMED_NUMBERS]
    row_keys = CONFUSABLE_STRINGS
    families = ["info", "Info", "f", ""]
    qualifiers = ["PV", "UV", "pv", "", "\U0001f600"]

    def make_cells(keys: list[tuple]) -> list[tuple]:
        return [
            (*key, rng.choice(values), rng.choice(BASE_TIMESTAMPS))
            for key in dict.fromkeys(keys)
        ]

    def generate_key(*extra_options: None) -> tuple:
        return tuple(
            rng.choice([*options, *extra_options])
            for options in (row_keys, families, qualifiers)
        )

    wide_row_cell_keys = [
        ("Counter", "c1", f"{rng.choice(CONFUSABLE_STRINGS)}{n}") for n in range(1001)
    ]
    prefixes = [
        "2024-02-12+",
        "2024-02-13+",
        "2024-03-01+",
        "2024-02-30+",
        "2024-2-13+",
        "2024-02-13_",
        "+",
        "",
    ]
    visitor_day_keys = [
        prefix + visitor
        for prefix in prefixes
        for visitor in ["", "-", "a+b", "203.0.113.7", "x", "y"]
    ]
    detail_keys = [
        (row_key, "timeIp", row_key) for row_key in rng.sample(visitor_day_keys, 40)
    ]
    detail_keys += [
        (row_key, rng.choice(["timeIp", "f"]), rng.choice([row_key, ""]))
        for row_key in visitor_day_keys
    ]
    puts = [
        (put_id, *generate_key(None), rng.choice(values), rng.choice(BASE_TIMESTAMPS))
        for put_id in range(-5, 400)
    ]
    return {
        "stored_cells": make_cells(
            [generate_key() for _ in range(120)] + wide_row_cell_keys
        ),
        "detail_cells": make_cells(detail_keys),
        "cell_puts": _with_duplicates(rng, puts),
        "row_requests": list(
            enumerate(
                [None, "Counter", "Counter", "counter", *rng.choices(row_keys, k=8)]
            )
        ),
    }


def _generate_counter_tables(rng: random.Random) -> dict[str, list[tuple]]:
    amounts = [0, 1, 1, -1, -7, 2**40]

    def generate_key(*extra_options: None) -> tuple:
        return rng.choice(
            [
                ("Counter", "a"),
                *[tuple(rng.choices([*CONFUSABLE_STRINGS, *extra_options], k=2))] * 2,
            ]
        )

    deltas = [
        (
            delta_id,
            *generate_key(None),
            rng.choice([*amounts, None]),
            _random_timestamp(rng),
        )
        for delta_id in range(300)
    ]
    return {
        "stored_counters": [
            (*key, rng.choice(amounts))
            for key in dict.fromkeys(generate_key() for _ in range(60))
        ],
        "counter_deltas": _with_duplicates(rng, deltas),
        "counter_requests": [
            (request_id, *generate_key(None)) for request_id in range(100)
        ],
    }
