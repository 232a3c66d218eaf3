"""Incremental ingest of the raw text feed.

Each line is parsed on its own, so the stream needs no state: a stateless
projection feeds one file sink partitioned by status (good, bad, blank), whose
commit log makes every line land exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollway import schema as S
from tollway.sources.feed import bad_lines, good_records, parse_feed
from tollway.streaming.fs import stream_location


def run_feed_stream(spark: SparkSession, feed_path: str, work: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Parse the feed's new files into ``<work>/parsed`` (partitioned by status)."""
    folder, name = stream_location(spark, feed_path)
    reader = spark.readStream.schema(S.FEED_SCHEMA)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = parse_feed(reader.parquet(folder))
    writer = (parsed.writeStream.format("parquet").outputMode("append").partitionBy("status")
              .option("path", f"{work}/parsed").option("checkpointLocation", f"{work}/checkpoints/feed"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _parsed(spark: SparkSession, work: str) -> DataFrame:
    schema = parse_feed(spark.createDataFrame([], S.FEED_SCHEMA)).schema
    return spark.read.schema(schema).parquet(f"{work}/parsed")


def feed_good_rows(spark: SparkSession, work: str) -> DataFrame:
    return good_records(_parsed(spark, work))


def feed_quarantine(spark: SparkSession, work: str) -> DataFrame:
    return bad_lines(_parsed(spark, work))
