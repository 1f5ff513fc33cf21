"""Topic sources and sinks: Kafka, and an offline folder of envelope rows with the same layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ENVELOPE, TOPIC_TABLES, TOPICS

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def _envelope(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def read_topic_dump(spark: SparkSession, source_dir: str, topic: str) -> DataFrame:
    """One topic's dumped messages (a Parquet table named ``topic_<entity>``) as envelope rows."""
    return _envelope(spark.read.parquet(f"{source_dir}/{TOPIC_TABLES[topic]}.parquet"))


def read_topic_dumps(spark: SparkSession, source_dir: str, topics=TOPICS) -> DataFrame:
    """All requested topics' dumps as one envelope DataFrame, like one multi-topic subscription."""
    frames = [read_topic_dump(spark, source_dir, t) for t in topics]
    return reduce(DataFrame.unionByName, frames)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics=TOPICS,
               starting_offsets: str = "earliest", stream: bool = True) -> DataFrame:
    """Subscribe to the topics on a Kafka cluster from the earliest offset.

    Needs the spark-sql-kafka package on the classpath; the frame has the envelope columns.
    """
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", ",".join(topics))
          .option("startingOffsets", starting_offsets)
          .load())
    return _envelope(df)


def read_envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream envelope rows from a folder of Parquet files, oldest file first.

    This is the offline stand-in for a Kafka subscription: a publisher drops files of envelope
    rows into the folder and the stream picks each one up exactly once, tracked by its checkpoint.
    """
    reader = spark.readStream.schema(ENVELOPE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _envelope(reader.parquet(path))


def write_envelope_files(envelope: DataFrame, path: str, mode: str = "append") -> None:
    """Publish envelope rows into a folder that :func:`read_envelope_stream` can follow."""
    envelope.select(*ENVELOPE_COLUMNS).write.mode(mode).parquet(path)


def write_kafka(envelope: DataFrame, bootstrap_servers: str) -> None:
    """Publish envelope rows (topic, key, value) to Kafka; needs the spark-sql-kafka package."""
    (envelope.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())
