"""Readers for the three input tables.

Readers always pass an explicit schema: no inference pass over the data, and a
table whose columns drift fails fast instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway import schema as S


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_car_reports(spark: SparkSession, path: str) -> DataFrame:
    """The mixed record stream with its fixed 15-field schema."""
    return spark.read.schema(S.REPORT_SCHEMA).parquet(path)


def read_toll_history(spark: SparkSession, path: str) -> DataFrame:
    """Tolls charged on earlier days: ``vid, day, xway, toll``."""
    return spark.read.schema(S.TOLL_HISTORY_SCHEMA).parquet(path)


def read_speed_history(spark: SparkSession, path: str) -> DataFrame:
    """Mean speeds measured in earlier weeks, by segment and hour."""
    return spark.read.schema(S.SPEED_HISTORY_SCHEMA).parquet(path)


def read_report_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw text feed: ``line_no, file, line``."""
    return spark.read.schema(S.FEED_SCHEMA).parquet(path)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add the physical position of each row: ``src_file`` and ``src_row``.

    ``(src_file, src_row)`` is the stored order of a Parquet table: the file
    path, then the row index inside the file.  It comes from the scan's hidden
    metadata, so it is exact on any number of files and partitions.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )
