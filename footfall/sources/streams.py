"""Streaming sources. Kafka, socket and text sources all produce `MESSAGE_SCHEMA` rows, so they are interchangeable."""

from collections.abc import Mapping, Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from footfall.sources.tables import MESSAGE_SCHEMA, SCHEMAS, table_path

# Approximate micro-batch size limits, so that a backlog is checkpointed incrementally. They do not affect results.
BATCH_BYTES_PER_CORE = 512 * 2**20
BATCH_MESSAGES_PER_CORE = 2_000_000


def build_kafka_options(
    brokers: str,
    topics: Sequence[str],
    *,
    group: str | None = None,
    min_partitions: int | None = None,
    starting_offsets: str = "latest",
    messages_per_batch: int | None = None,
) -> dict[str, str]:
    """Build the reader options for a Kafka subscription.

    `group` is the consumer group ID prefix. `min_partitions` allows more tasks than there are Kafka
    partitions, which also splits up a heavily skewed partition.
    """
    if not topics or not all(topics):
        raise ValueError(
            "A subscription needs at least one topic, and every topic a name."
        )
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "groupIdPrefix": group,
        "minPartitions": min_partitions,
        "maxOffsetsPerTrigger": messages_per_batch,
    }
    return {key: str(value) for key, value in options.items() if value is not None}


def decode_kafka_messages(records: DataFrame) -> DataFrame:
    """Decode Kafka keys and values as strings, keeping the topic, partition, offset and timestamp."""
    return records.select(
        F.col("offset").alias("log_offset"),
        "topic",
        F.col("partition").cast("long").alias("shard_no"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("line"),
        F.col("timestamp").alias("received_at"),
    )


def kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a Kafka stream using options from `build_kafka_options`. Requires the spark-sql-kafka package."""
    return decode_kafka_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def lines_to_messages(
    lines: DataFrame, source_name: Column, received_at: Column
) -> DataFrame:
    """Convert raw lines (`value`) to `MESSAGE_SCHEMA`, with `source_name` as the topic and a null offset."""
    return lines.select(
        F.lit(None).cast("long").alias("log_offset"),
        source_name.alias("topic"),
        F.lit(None).cast("long").alias("shard_no"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("value").alias("line"),
        received_at.alias("received_at"),
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Read lines from a TCP socket. Sockets are not replayable, so in-flight data is lost on restart."""
    lines = (
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp=True)
        .load()
    )
    return lines_to_messages(lines, F.lit(f"{host}:{port}"), F.col("timestamp"))


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream plain or compressed text files from a directory, reading each once. `topic` is the file name."""
    lines = _build_file_reader(spark, files_per_batch).text(folder)
    return lines_to_messages(
        lines, F.col("_metadata.file_name"), F.col("_metadata.file_modification_time")
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str = MESSAGE_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a growing directory of Parquet files, or a single file, as a stream."""
    if path.endswith(".parquet"):
        # The file source accepts a single file only if its path is a glob pattern.
        path = path.removesuffix("parquet") + "{parquet}"
    return _build_file_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one of a site's input tables as a stream."""
    return read_parquet_stream(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


def open_stream(
    spark: SparkSession,
    address: str,
    schema: str = MESSAGE_SCHEMA,
    backlog: bool = False,
) -> DataFrame:
    """Open the streaming source at `address`.

    - `kafka://host:9092,host2:9092/topic,topic2?minPartitions=64` (any reader options may follow `?`)
    - `socket://host:9999`
    - `text:<folder>` for log files
    - any other address is a Parquet file or directory with the given schema

    A new Kafka subscription starts at the latest offset, or at the earliest retained offset if `backlog` is set.
    """
    if address.startswith("text:"):
        return read_text_stream(spark, address.removeprefix("text:"))
    url = urlsplit(address)
    if url.scheme == "kafka":
        options = build_kafka_options(
            url.netloc,
            url.path.lstrip("/").split(","),
            starting_offsets="earliest" if backlog else "latest",
            messages_per_batch=BATCH_MESSAGES_PER_CORE
            * spark.sparkContext.defaultParallelism,
        )
        return kafka_stream(spark, options | dict(parse_qsl(url.query)))
    if url.scheme == "socket":
        return read_socket_stream(spark, url.hostname, url.port)
    return read_parquet_stream(spark, address, schema)


def names_files(address: str) -> bool:
    """Return whether an `open_stream` address is a file source, whose backlog is not read in arrival order."""
    return urlsplit(address).scheme not in ("kafka", "socket")


def _build_file_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files that are a week older than the latest one, such as restored logs.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
