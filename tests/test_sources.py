"""Tests for source options and record decoding. No broker or socket connection is opened."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sources import streams
from footfall.sources.tables import MESSAGE_SCHEMA, table_path
from tests.compare import rows
from tests.sites import make_df


def test_kafka_options():
    assert streams.build_kafka_options(
        "a.example:9092", ["web", "app"], group="counts", min_partitions=64
    ) == {
        "kafka.bootstrap.servers": "a.example:9092",
        "subscribe": "web,app",
        "startingOffsets": "latest",
        "groupIdPrefix": "counts",
        "minPartitions": "64",
    }


def test_parses_kafka_uri_into_reader_options(spark, monkeypatch):
    monkeypatch.setattr(streams, "kafka_stream", lambda _, options: options)
    assert streams.open_stream(
        spark, "kafka://a.example:1,b.example:2/web,app?startingOffsets=earliest"
    ) == {
        "kafka.bootstrap.servers": "a.example:1,b.example:2",
        "subscribe": "web,app",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(
            streams.BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        ),
    }
    assert (
        streams.open_stream(spark, "kafka://a.example:1/web")["startingOffsets"]
        == "latest"
    )
    with pytest.raises(ValueError, match="topic"):
        streams.open_stream(spark, "kafka://a.example:1")


def test_decodes_kafka_records_to_message_schema(spark):
    timestamp = datetime(2024, 3, 5)
    schema = "key string, value string, topic string, partition bigint, offset bigint, timestamp timestamp"
    records_df = make_df(
        spark,
        schema,
        [
            ("k", "茶,a", "web", 2, 2**33, timestamp),
            (None, None, "web", 0, 7, timestamp),
        ],
    )
    binary_columns = {name: F.col(name).cast("binary") for name in ("key", "value")}
    decoded_df = streams.decode_kafka_messages(
        records_df.withColumns(
            binary_columns | {"partition": F.col("partition").cast("int")}
        )
    )
    assert decoded_df.schema == StructType.fromDDL(MESSAGE_SCHEMA)
    assert rows(decoded_df) == [
        (7, "web", 0, None, None, timestamp),
        (2**33, "web", 2, "k", "茶,a", timestamp),
    ]


def test_all_sources_share_message_schema(spark, odd_site, tmp_path):
    for uri in (
        "socket://feed.example:9999",
        f"text:{tmp_path}",
        table_path(odd_site, "forum_messages"),
    ):
        source_df = streams.open_stream(spark, uri)
        assert source_df.isStreaming
        assert (
            source_df.schema.simpleString()
            == StructType.fromDDL(MESSAGE_SCHEMA).simpleString()
        )
