"""Message topics as envelopes (partition, offset, key, value, time).

A topic is read and written either through Spark's Kafka connector, when
bootstrap servers are given, or as a folder of Parquet envelopes. The folder
form keeps the producer timestamp, which the Kafka sink cannot set, and is
what a batch job or a test uses. Both give the same envelope columns.

``publish_batch`` adds to a folder one whole batch at a time. Each batch lies in a
folder of its own, and readers follow the list of batches (see ``commits``)::

    attempt-<id>/part-*.parquet    the messages of one batch
    batches/                       the list

Folders of plain Parquet files without such a list are read as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.schemas import ENVELOPE
from bytemeter.session import configure, join_path
from bytemeter.sources import fs
from bytemeter.sources.commits import CommitLog

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
BATCHES = "batches"
ARROW_ENVELOPE = pa.schema([("msg_partition", pa.int32()), ("msg_offset", pa.int64()), ("msg_key", pa.binary()),
                            ("msg_value", pa.binary()), ("msg_time", pa.timestamp("us", tz="UTC"))])


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Kafka source rows as envelopes."""
    return df.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                     F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                     F.col("timestamp").alias("msg_time"))


def read_topic(spark: SparkSession, location: str, kafka_servers: str | None = None,
               starting_offsets: str = "earliest") -> DataFrame:
    """All messages of a topic as a batch DataFrame of envelopes."""
    configure(spark)
    if kafka_servers:
        return from_kafka_rows(spark.read.format("kafka")
                               .option("kafka.bootstrap.servers", kafka_servers)
                               .option("subscribe", location)
                               .option("startingOffsets", starting_offsets).load())
    if not _has_batches(spark, location):
        return spark.read.schema(ENVELOPE).parquet(location)
    return published(spark, location, ENVELOPE)


def _has_batches(spark: SparkSession, location: str) -> bool:
    return fs.exists(spark, join_path(location, BATCHES))


def published(spark: SparkSession, topic: str, schema=None) -> DataFrame:
    """The messages of all published batches of a folder, by default with the columns they were written with."""
    folders = [join_path(topic, f"attempt-{c.attempt}") for c in CommitLog(spark, join_path(topic, BATCHES)).entries()]
    if not folders:
        return spark.createDataFrame([], schema or ENVELOPE)
    return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)


def publish_batch(spark: SparkSession, df: DataFrame, topic: str, batch: str) -> bool:
    """Add one batch of envelopes to a topic folder, in one step and at most once.

    A run that stops earlier leaves a folder that no reader looks at, and the
    repeated run writes the whole batch anew. Messages that have no partition and
    offset yet get them here. Returns False if the batch was there already.
    """
    log = CommitLog(spark, join_path(topic, BATCHES))
    done = log.entries()
    if any(c.batch == batch for c in done):
        return False
    version = done[-1].version + 1 if done else 0
    if "msg_offset" not in df.columns:
        df = with_positions(df, int(spark.conf.get("spark.sql.shuffle.partitions")), version)
    attempt = uuid.uuid4().hex
    df.write.parquet(join_path(topic, f"attempt-{attempt}"))
    log.add(version, "publish", batch, attempt)
    return True


def _published_stream(spark: SparkSession, topic: str, max_batches_per_trigger: int | None) -> DataFrame:
    """Follows the list of batches: its markers are the stream's files, and tasks read the messages they name."""
    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = arrow_fs.FileSystem.from_uri(topic)
        for batch in batches:
            folders = [f"{path}/attempt-{attempt}" for attempt in batch["value"]]
            found = [f.path for folder in folders for f in store.get_file_info(arrow_fs.FileSelector(folder)) if f.path.endswith(".parquet")]
            yield pd.DataFrame({"path": found})

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = arrow_fs.FileSystem.from_uri(topic)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for rows in parquet.ParquetFile(store.open_input_file(path)).iter_batches(10_000, columns=ARROW_ENVELOPE.names):
                    yield from pa.Table.from_batches([rows]).select(ARROW_ENVELOPE.names).cast(ARROW_ENVELOPE).to_batches()
    markers = spark.readStream.format("text").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.publish.*")
    if max_batches_per_trigger:
        markers = markers.option("maxFilesPerTrigger", str(max_batches_per_trigger))
    listed = markers.load(join_path(topic, BATCHES)).mapInPandas(files, "path string")
    return listed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(messages, ENVELOPE)


def read_topic_stream(spark: SparkSession, location: str, kafka_servers: str | None = None,
                      starting_offsets: str = "earliest",
                      max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """A topic as a streaming DataFrame of envelopes.

    Where a restart resumes is kept in the query's checkpoint: consumed Kafka
    offsets, or the set of envelope files already read. ``file_glob`` picks
    the topic's files when the folder holds other data too. A folder that
    ``publish_batch`` writes to is followed batch by batch; there,
    ``max_files_per_trigger`` counts batches.
    """
    configure(spark)
    if kafka_servers:
        return from_kafka_rows(spark.readStream.format("kafka")
                               .option("kafka.bootstrap.servers", kafka_servers)
                               .option("subscribe", location)
                               .option("startingOffsets", starting_offsets).load())
    if not file_glob and _has_batches(spark, location):
        return _published_stream(spark, location, max_files_per_trigger)
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(location)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the streaming query that owns ``checkpoint``; a new checkpoint has a new one.

    Micro-batch numbers start at 0 in every checkpoint, so they name a batch
    only together with this id.
    """
    stored = spark.read.text(join_path(checkpoint, "metadata"))
    return stored.select(F.get_json_object("value", "$.id")).first()[0]


def envelope(key, value, time, partition=None, offset=None) -> list:
    """Envelope columns from expressions; the key and value become UTF-8 bytes."""
    return [
        (partition if partition is not None else F.lit(None).cast("int")).alias("msg_partition"),
        (offset if offset is not None else F.lit(None).cast("long")).alias("msg_offset"),
        F.encode(key, "UTF-8").alias("msg_key"),
        F.encode(value, "UTF-8").alias("msg_value"),
        time.cast("timestamp").alias("msg_time"),
    ]


def with_positions(messages: DataFrame, partitions: int, version: int) -> DataFrame:
    """Gives new messages their partition and offset, for topics kept as a folder.

    The key decides the partition, and offsets follow message time there. Each
    batch has a range of 2**33 offsets of its own, by its ``version`` in the topic,
    so that it continues above all earlier ones without reading them.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))    # the row's number in its partition
    placed = messages.drop("msg_partition", "msg_offset").repartition(partitions, "msg_key").sortWithinPartitions("msg_time")
    return placed.withColumns({"msg_partition": F.spark_partition_id(), "msg_offset": F.lit(version << 33) + row})


def write_topic(df: DataFrame, location: str, kafka_servers: str | None = None) -> None:
    """Append envelopes to a topic (batch)."""
    if kafka_servers:
        (df.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", location).save())
        return
    df.write.mode("append").parquet(location)
