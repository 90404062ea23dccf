"""Vital-sign messages: one 5-second frame per message, as JSON text.

Messages carry ``topic, partition, offset, timestamp, key, value``; ``value``
is a JSON array of objects whose ``DataValueDouble`` field holds the samples
in order.  The same columns arrive from a Kafka subscription or from a
folder of Parquet files, as a table or as a stream, always with a declared
schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])
MESSAGE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)
MESSAGE_KEY = ("topic", "partition", "offset")

PAYLOAD_SCHEMA = ArrayType(StructType([StructField("DataValueDouble", DoubleType())]))


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """Messages stored as Parquet, read as a table with the declared schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Messages from Kafka topics, with key and value cast to text.

    Needs the Spark Kafka connector on the classpath.  Offsets are tracked in
    the query checkpoint, so a restart resumes where it stopped.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def dedupe(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies are identical."""
    return messages.dropDuplicates(list(MESSAGE_KEY))


def decode_samples(value: Column) -> Column:
    """The ``DataValueDouble`` values of a JSON array of objects, in order.

    Null when the text is null, not valid JSON or not an array; an element is
    null when its field is missing, misspelt, null or not a JSON number
    (integers are accepted).
    """
    # Inside an object the parser must read to the end, so text after the array is an error.
    strict = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    whole = StructType([StructField("a", PAYLOAD_SCHEMA)])
    parsed = F.from_json(F.concat(F.lit('{"a":'), value, F.lit("}")), whole, strict)["a"]
    # Text that closes that object or adds a field to it must also be the one element of an array.
    alone = F.from_json(F.concat(F.lit("["), value, F.lit("]")), ArrayType(PAYLOAD_SCHEMA), strict)
    valid = ~value.rlike(r"\]\s*[,}]") | (F.size(alone) == 1)
    return F.when(value.rlike(r"^\s*\[") & valid, F.transform(parsed, lambda o: o["DataValueDouble"]))


def malformed_reason(value: Column, samples: Column) -> Column:
    """Why a message cannot yield a usable frame, or null when it can."""
    bad = F.exists(samples, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return (
        F.when(value.isNull(), "null_value")
        .when(samples.isNull(), "unparsable")
        .when(F.size(samples) == 0, "empty")
        .when(bad, "bad_element")
    )


def decoded(messages: DataFrame) -> DataFrame:
    """Add ``samples``, ``n_samples`` and the ``reason`` a frame is unusable (null if usable)."""
    return (
        messages.withColumn("samples", decode_samples(F.col("value")))
        .withColumn("n_samples", F.when(F.col("samples").isNotNull(), F.size("samples")))
        .withColumn("reason", malformed_reason(F.col("value"), F.col("samples")))
    )


def write_kafka_stream(keyed: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Publish a streaming DataFrame of ``key``/``value`` text columns to a Kafka topic.

    Needs the Spark Kafka connector on the classpath; the checkpoint makes
    the sink resume after a restart.  Returns the running query.
    """
    return (
        keyed.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
