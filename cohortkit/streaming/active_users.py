"""Distinct active workbench users per sliding window, as a stream.

Heartbeats more than ``late_seconds`` late (received − sent) are dropped by value. Each kept heartbeat is
expanded to the sliding windows containing its send time. Two stateful steps follow: the first lets every
(window, user) pair through once, the second counts the pairs of a window and appends the window when the
watermark has passed it, so each window reaches the output once and with its final count.

The watermark stays further behind than lateness and window length together, so with heartbeats arriving in
receive order no kept heartbeat is ever behind it, and the result does not depend on how the stream is cut into
batches. The last windows wait for later heartbeats; ``finish_active_users`` ends the feed and appends them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

HEARTBEAT_SCHEMA = T.StructType([
    T.StructField("hb_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("hb_ts", T.TimestampNTZType()),
    T.StructField("received_ts", T.TimestampNTZType()),
    T.StructField("page", T.StringType()),
])


#: A time after every heartbeat. A single row with it tells the stream that its feed is over.
END = "9999-01-01 00:00:00"


def window_pairs(heartbeats: DataFrame, window_seconds: int = 30, slide_seconds: int = 10,
                 late_seconds: int = 60) -> DataFrame:
    """(window_start, user_id) for every sliding window holding a kept heartbeat."""
    lag = F.unix_micros(F.col("received_ts").cast("timestamp")) - F.unix_micros(F.col("hb_ts").cast("timestamp"))
    kept = heartbeats.where(lag <= F.lit(late_seconds * 1_000_000))
    sent = F.unix_micros(F.col("hb_ts").cast("timestamp"))
    slide = slide_seconds * 1_000_000
    first = sent - F.pmod(sent, F.lit(slide))
    offsets = F.array(*[F.lit(k * slide) for k in range(-(-window_seconds // slide_seconds))])
    return kept.select(F.col("user_id"), F.explode(offsets).alias("_off"), first.alias("_first")).select(
        F.timestamp_micros(F.col("_first") - F.col("_off")).alias("window_start"), "user_id")


def start_active_users(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                       window_seconds: int = 30, slide_seconds: int = 10, late_seconds: int = 60,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet heartbeat files at ``source`` (folder or glob).

    Finished windows (window_start, active_users) are appended to Parquet files in ``output_dir``, exactly once also
    after a restart with the same ``checkpoint_dir``.
    """
    ending = f"{checkpoint_dir.rstrip('/')}-end"
    end_of_feed(spark).limit(0).write.mode("append").parquet(ending)
    reader = spark.readStream.schema(HEARTBEAT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    pairs = window_pairs(reader.parquet(source), window_seconds, slide_seconds, late_seconds)
    ends = spark.readStream.schema("window_start timestamp, user_id string").parquet(ending)
    delay = late_seconds + 2 * window_seconds
    counted = (pairs.unionByName(ends).withWatermark("window_start", f"{delay} seconds")
               .dropDuplicates(["window_start", "user_id"])
               .groupBy("window_start").agg(F.count("*").alias("active_users")))
    writer = (counted.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output_dir)


def end_of_feed(spark: SparkSession) -> DataFrame:
    """The row that ends a feed. Its own window never finishes, so it isn't in the output."""
    return spark.range(1).select(F.lit(END).cast("timestamp").alias("window_start"), F.lit("").alias("user_id"))


def finish_active_users(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str, **options) -> StreamingQuery:
    """Take in what is left of a feed, then end it, so that all windows still open are appended. Later heartbeats are too late."""
    start_active_users(spark, source, output_dir, checkpoint_dir, **options).awaitTermination()
    end_of_feed(spark).write.mode("append").parquet(f"{checkpoint_dir.rstrip('/')}-end")
    return start_active_users(spark, source, output_dir, checkpoint_dir, **options)


def finished_windows(spark: SparkSession, output_dir: str, window_seconds: int = 30) -> DataFrame:
    """window_start, window_end, active_users as the stream appended them."""
    start = F.col("window_start")
    return spark.read.schema("window_start timestamp, active_users bigint").parquet(output_dir).select(
        start.cast("timestamp_ntz").alias("window_start"),
        (start + F.expr(f"INTERVAL {int(window_seconds)} SECONDS")).cast("timestamp_ntz").alias("window_end"), "active_users")
