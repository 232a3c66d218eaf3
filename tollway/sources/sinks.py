"""Text sinks for result lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` DataFrame as text files, one per partition, replacing ``path``."""
    lines.select(F.col("line").cast("string").alias("value")).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files back as a ``line`` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")
