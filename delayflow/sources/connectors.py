"""Stores backed by Kafka, MongoDB and Cassandra. Each requires its Spark connector on the classpath.

Topics expose the columns ``msg_offset``, ``appended_at`` and ``payload``, so a Parquet directory with the same
schema can be used instead. Partitioned topics also expose ``partition_no``, and their offsets are
per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object
from pyspark.sql.streaming import DataStreamWriter

from delayflow.schemas import UUID
from delayflow.sources.stores import ParquetStore, Store


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
        col("value").cast("string").alias("payload"),
        col("partition").alias("partition_no"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by request ID so each ID's messages stay ordered in one partition."""
    return messages.select(
        get_json_object("payload", f"$.{UUID.key}").alias("key"),
        col("payload").alias("value"),
    )


class KafkaTopic(Store):
    """A Kafka topic with at-least-once write semantics.

    ``read()`` starts from the earliest offset, as do new streams unless ``startingOffsets`` is set.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, topic: str) -> None:
        super().__init__(
            spark,
            "kafka",
            {
                "kafka.bootstrap.servers": bootstrap_servers,
                "subscribe": topic,
                "topic": topic,
            },
        )

    def read(self) -> DataFrame:
        return from_kafka_records(super().read())

    def read_stream(self, **options: str) -> DataFrame:
        return from_kafka_records(
            super().read_stream(**{"startingOffsets": "earliest", **options})
        )

    def write(self, df: DataFrame, replace: bool = False) -> None:
        super().write(to_kafka_records(df), replace)

    def write_stream(self, df: DataFrame) -> DataStreamWriter:
        return super().write_stream(to_kafka_records(df))


class PartitionedTopic(ParquetStore):
    """A Parquet copy of a topic with any number of partitions, each with independent offsets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "partition_no int, partition_offset bigint, appended_at timestamp, payload string"
        super().__init__(spark, path, schema)

    def read(self) -> DataFrame:
        return super().read().withColumnRenamed("partition_offset", "msg_offset")

    def read_stream(self, **options: str) -> DataFrame:
        return (
            super()
            .read_stream(**options)
            .withColumnRenamed("partition_offset", "msg_offset")
        )


def create_store(spark: SparkSession, uri: str) -> Store:
    """Create a store from a URI.

    Supports ``kafka://servers/topic``, ``partitioned://folder``, ``mongodb://hosts/database/collection`` and
    ``cassandra://keyspace/table``. Cassandra hosts and credentials come from the session config.
    """
    scheme, _, location = uri.partition("://")
    if scheme == "partitioned" and location:
        return PartitionedTopic(spark, location)
    parent, _, name = location.rpartition("/")
    if parent and name:
        if scheme == "kafka":
            return KafkaTopic(spark, parent, name)
        if scheme in ("mongodb", "mongodb+srv"):
            return Store(
                spark,
                "mongodb",
                {"connection.uri": f"{scheme}://{parent}", "collection": name},
            )
        if scheme == "cassandra":
            return Store(
                spark,
                "org.apache.spark.sql.cassandra",
                {"keyspace": parent, "table": name},
            )
    raise ValueError(
        f"Not the address of a Kafka topic, MongoDB collection or Cassandra table: {scheme}://..."
    )
