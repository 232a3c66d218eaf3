"""Speed surveys from stored hourly counts, which merge into any longer period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.functions.expressions import floor_div, valid_report_condition

LOC = list(S.LOCATION)
PERCENTILES = (15, 50, 85)


def hourly_speeds(reports: DataFrame) -> DataFrame:
    """How often each speed was reported, per segment and hour: ``xway, dir, seg, hour, spd, n``.

    Reports that agree in the fields the rules read count once.  A segment has
    at most 101 rows an hour, however many reports.
    """
    distinct = reports.where(valid_report_condition()).select(*S.POSITION_COLUMNS).distinct()
    return distinct.groupBy(*LOC, floor_div("time", 3600).alias("hour"), "spd").agg(F.count("*").alias("n"))


def merged_speeds(hourly: DataFrame) -> DataFrame:
    """The counts of all given hours together, with a null ``hour``."""
    return hourly.groupBy(*LOC, "spd").agg(F.sum("n").alias("n")).select(*LOC, F.lit(None).cast("int").alias("hour"), "spd", "n")


def speed_percentiles(speeds: DataFrame) -> DataFrame:
    """``n_reports`` and, for each of :data:`PERCENTILES`, the smallest speed that as many percent do not exceed."""
    period = [*LOC, "hour"]
    upto = Window.partitionBy(*period).orderBy("spd").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = speeds.select(
        *period, "spd", "n", F.sum("n").over(upto).alias("upto"), F.sum("n").over(Window.partitionBy(*period)).alias("all"))
    reached = [F.min(F.when(F.col("upto") * 100 >= F.col("all") * p, F.col("spd"))).alias(f"p{p}") for p in PERCENTILES]
    return counted.groupBy(*period).agg(F.sum("n").alias("n_reports"), *reached)


SPEED_PERCENTILES_SQL = """WITH valid AS (
  SELECT DISTINCT time, vid, spd, xway, lane, dir, seg FROM car_reports
  WHERE type = 0 AND time IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL AND spd BETWEEN 0 AND 100
    AND lane BETWEEN 0 AND 4 AND dir BETWEEN 0 AND 1 AND seg BETWEEN 0 AND 99
),
periods AS (
  SELECT xway, dir, seg, CAST(time // 3600 AS INTEGER) AS hour, spd FROM valid
  UNION ALL SELECT xway, dir, seg, NULL, spd FROM valid
)
SELECT xway, dir, seg, hour, count(*) AS n_reports, quantile_disc(spd, 0.15) AS p15,
       quantile_disc(spd, 0.5) AS p50, quantile_disc(spd, 0.85) AS p85
FROM periods GROUP BY ALL"""
