"""Headerless CSV inputs: the record stream and the toll history.

Both default to ``FAILFAST``: a malformed line aborts the read rather than
being turned into nulls that would then be priced as valid data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollway import schema as S


def csv_options(reader, mode: str = "FAILFAST"):
    """A batch or stream reader, set up for headerless records."""
    return (
        reader.option("header", "false")
        .option("mode", mode)
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
    )


def read_reports_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Records as 15 comma-separated integers per line, no header."""
    return csv_options(spark.read.schema(S.REPORT_SCHEMA), mode).csv(path)


def read_toll_history_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Toll history as ``vid,day,xway,toll`` lines, no header; keys may repeat."""
    return (
        spark.read.schema(S.TOLL_HISTORY_SCHEMA)
        .option("header", "false")
        .option("mode", mode)
        .csv(path)
    )


def write_reports_csv(df: DataFrame, path: str) -> None:
    """Write records in the headerless 15-field format, replacing ``path``."""
    df.select(*S.REPORT_COLUMNS).write.mode("overwrite").option("header", "false").csv(path)


# Exact round trips: what was exported is what is read back.
INGEST_REPORTS_SQL = "SELECT * FROM car_reports"
INGEST_TOLL_HISTORY_SQL = "SELECT * FROM toll_history"
