"""Stopped vehicles, accidents, accident zones and accident alerts.

A vehicle is *stopped* in a 120 s window (sliding by 30 s) when it sent
standstill reports at four or more distinct times there; it is located at its
earliest standstill report.  Two or more stopped vehicles at one location
(expressway, direction, segment) make an accident, which affects its own
segment and the four upstream ones.  Vehicles reporting in an affected
segment during the minute after detection are alerted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.functions.expressions import floor_div, minute_of
from tollway.operators.reports import VALID_REPORTS_CTE

LOC = list(S.LOCATION)
STOP_FANOUT = S.STOP_WINDOW // S.STOP_SLIDE


def stopped_vehicles(valid: DataFrame) -> DataFrame:
    """One row per window and stopped vehicle: ``window_end, vid, xway, dir, seg``.

    Only standstill reports enter the four-fold window fan-out.  The group
    key is ``(window_end, vid)``, whose size is bounded by the window length.
    """
    stand = valid.where(F.col("spd") == 0).select("time", "vid", "xway", "dir", "seg", "lane")
    fanned = stand.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(STOP_FANOUT))).alias("k")
    ).withColumn("window_end", (floor_div("time", S.STOP_SLIDE) + F.col("k")) * S.STOP_SLIDE)
    first = F.min(F.struct("time", "xway", "dir", "seg", "lane"))
    return (
        fanned.groupBy("window_end", "vid")
        .agg(F.count_distinct("time").alias("n_times"), first.alias("first"))
        .where(F.col("n_times") >= S.STOP_MIN_REPORTS)
        .select("window_end", "vid", "first.xway", "first.dir", "first.seg")
    )


ACCIDENT_CHAIN_CTES = """stand_windows AS (
  SELECT CAST(30 * (time // 30 + k) AS INTEGER) AS window_end, vid, time, xway, dir, seg, lane
  FROM valid CROSS JOIN range(1, 5) AS t(k) WHERE spd = 0
),
stopped AS (
  SELECT window_end, vid, xway, dir, seg FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end, vid ORDER BY time, xway, dir, seg, lane) AS rn,
           count(DISTINCT time) OVER (PARTITION BY window_end, vid) AS n_times
    FROM stand_windows
  ) WHERE rn = 1 AND n_times >= 4
),
accidents AS (
  SELECT window_end, xway, dir, seg, CAST(count(DISTINCT vid) AS BIGINT) AS n_stopped
  FROM stopped GROUP BY ALL HAVING count(DISTINCT vid) >= 2
),
zones AS (
  SELECT window_end, xway, dir, CAST(CASE WHEN dir = 0 THEN seg - i ELSE seg + i END AS INTEGER) AS seg,
         seg AS accident_seg
  FROM accidents CROSS JOIN range(0, 5) AS t(i)
  WHERE CASE WHEN dir = 0 THEN seg - i ELSE seg + i END BETWEEN 0 AND 99
),
zone_minutes AS (
  SELECT DISTINCT CAST((window_end - 1) // 60 + 1 AS INTEGER) AS minute, xway, dir, seg, accident_seg FROM zones
),
alerts AS (
  SELECT DISTINCT v.time, v.vid, v.xway, v.dir, v.seg, z.accident_seg
  FROM valid v JOIN zone_minutes z
    ON v.xway = z.xway AND v.dir = z.dir AND v.seg = z.seg AND v.time // 60 = z.minute
)"""

STOPPED_VEHICLES_CTE = f"{VALID_REPORTS_CTE},\n{ACCIDENT_CHAIN_CTES}"

STOPPED_VEHICLES_SQL = f"WITH {STOPPED_VEHICLES_CTE}\nSELECT * FROM stopped"


def accidents(stopped: DataFrame) -> DataFrame:
    """Locations with at least two stopped vehicles in one window: ``n_stopped``.

    A vehicle is stopped at most once per window, so counting rows counts
    distinct vehicles.
    """
    return (
        stopped.groupBy("window_end", *LOC)
        .agg(F.count(F.lit(1)).alias("n_stopped"))
        .where(F.col("n_stopped") >= S.ACCIDENT_MIN_VEHICLES)
    )


ACCIDENTS_SQL = f"WITH {STOPPED_VEHICLES_CTE}\nSELECT * FROM accidents"


def accident_zones(acc: DataFrame) -> DataFrame:
    """Expand each accident to its own segment and the four upstream, by direction.

    Direction 0 drives towards higher segments, so upstream is lower; direction 1
    the reverse.  Segments outside 0-99 are dropped.  Each ``(window, location)``
    holds at most one accident, so the rows are distinct by construction.
    """
    i = F.explode(F.sequence(F.lit(0), F.lit(S.ZONE_UPSTREAM))).alias("i")
    covered = F.when(F.col("dir") == 0, F.col("seg") - F.col("i")).otherwise(F.col("seg") + F.col("i"))
    return (
        acc.select("window_end", "xway", "dir", "seg", i)
        .select("window_end", "xway", "dir", covered.cast("int").alias("seg"), F.col("seg").alias("accident_seg"))
        .where(F.col("seg").between(*S.SEG_RANGE))
    )


ACCIDENT_ZONES_SQL = f"WITH {STOPPED_VEHICLES_CTE}\nSELECT * FROM zones"


def zone_minutes(zones: DataFrame) -> DataFrame:
    """Distinct zones by the minute they are detected in: ``minute, xway, dir, seg, accident_seg``.

    Two accident windows ending in one minute (at :30 and :00) give one row.
    """
    return zones.select(
        minute_of(F.col("window_end") - 1).alias("minute"), "xway", "dir", "seg", "accident_seg"
    ).dropDuplicates()


def accident_notifications(valid: DataFrame, zones: DataFrame, lag_minutes: int = 1) -> DataFrame:
    """Alert every valid report lying in a zone during the minute after detection.

    A zone found in minute ``m`` applies to reports of minute ``m + lag_minutes``.
    Every lane is alerted.  The zone table is tiny next to the reports, and
    adaptive execution turns the join into a broadcast when its measured
    size allows; otherwise it stays a shuffled join on the location.
    """
    applied = zone_minutes(zones).withColumn("minute", F.col("minute") + lag_minutes)
    reports = valid.select("time", "vid", *LOC, minute_of("time").alias("minute"))
    return (
        reports.join(applied, on=["minute", *LOC], how="inner")
        .select("time", "vid", *LOC, "accident_seg")
        .dropDuplicates()
    )


ACCIDENT_NOTIFICATIONS_SQL = f"WITH {STOPPED_VEHICLES_CTE}\nSELECT * FROM alerts"


def accident_episodes(acc: DataFrame) -> DataFrame:
    """Merge runs of accident windows at one location, 30 s apart, into episodes.

    Gaps-and-islands: window ends of one location are distinct multiples of
    30, so ``window_end / 30 - row_number`` is constant exactly along a run.
    The window is partitioned by location; accidents are rare, so each
    partition holds few rows.
    """
    w = Window.partitionBy(*LOC).orderBy("window_end")
    runs = acc.withColumn(
        "run", floor_div("window_end", S.STOP_SLIDE) - F.row_number().over(w)
    )
    return runs.groupBy(*LOC, "run").agg(
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
        F.count(F.lit(1)).alias("n_windows"),
        F.max("n_stopped").alias("max_stopped"),
    ).drop("run")


ACCIDENT_EPISODES_SQL = f"""WITH {STOPPED_VEHICLES_CTE},
runs AS (
  SELECT *, window_end // 30 - row_number() OVER (PARTITION BY xway, dir, seg ORDER BY window_end) AS run
  FROM accidents
)
SELECT xway, dir, seg, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       CAST(count(*) AS BIGINT) AS n_windows, max(n_stopped) AS max_stopped
FROM runs GROUP BY xway, dir, seg, run"""


def accident_exposure(alerts: DataFrame) -> DataFrame:
    """Per accident location and minute: distinct vehicles alerted and alerts sent."""
    return alerts.groupBy("xway", "dir", "accident_seg", minute_of("time").alias("minute")).agg(
        F.count_distinct("vid").alias("n_vehicles"),
        F.count(F.lit(1)).alias("n_alerts"),
    )


ACCIDENT_EXPOSURE_SQL = f"""WITH {STOPPED_VEHICLES_CTE}
SELECT xway, dir, accident_seg, CAST(time // 60 AS INTEGER) AS minute,
       CAST(count(DISTINCT vid) AS BIGINT) AS n_vehicles, CAST(count(*) AS BIGINT) AS n_alerts
FROM alerts GROUP BY ALL"""
