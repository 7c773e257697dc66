"""Read URL messages from a Kafka topic. Requires Spark's `spark-sql-kafka` connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_url_messages(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the schema of the `url_messages` table."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("timestamp").alias("ts"),
        F.col("value").alias("payload"),
    )


def stream_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a topic from the earliest offsets; a restarted job resumes from the offsets in its checkpoint."""
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return as_url_messages(
        spark.readStream.format("kafka").options(**{**defaults, **options}).load()
    )
