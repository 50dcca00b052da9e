"""A site's input tables, each stored as a `<name>.parquet` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "log_offset bigint, topic string, shard_no bigint, msg_key string, line string, received_at timestamp"
CELL_SCHEMA = "row_key string, col_family string, qualifier string, cell_value string, written_at timestamp"
CELL_PUT_SCHEMA = f"put_id bigint, {CELL_SCHEMA}"
COUNTER_SCHEMA = "row_key string, counter_name string, total bigint"
COUNTER_DELTA_SCHEMA = "delta_id bigint, row_key string, counter_name string, delta bigint, sent_at timestamp"

SCHEMAS = {
    "access_messages": MESSAGE_SCHEMA,
    "forum_messages": MESSAGE_SCHEMA,
    "token_lines": "line_no bigint, line string, received_at timestamp",
    "stored_cells": CELL_SCHEMA,
    "detail_cells": CELL_SCHEMA,
    "cell_puts": CELL_PUT_SCHEMA,
    "row_requests": "request_id bigint, row_key string",
    "stored_counters": COUNTER_SCHEMA,
    "counter_deltas": COUNTER_DELTA_SCHEMA,
    "counter_requests": "request_id bigint, row_key string, counter_name string",
    "visitor_labels": "label_id bigint, agent_ip string, is_bot boolean, reviewed_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
