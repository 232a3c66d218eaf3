"""Segment statistics: vehicle counts (NOV) and latest average velocity (LAV).

Windows are computed with integer arithmetic on ``time`` (seconds):

* NOV: 60 s tumbling windows, ``window_end = 60 * (time div 60 + 1)``;
* LAV: 300 s windows sliding by 60 s; a report at minute ``m`` lies in the
  five windows ending at ``60 * (m + k)`` for ``k = 1..5``.

The sliding windows are built from per-minute sums of each vehicle, and a vehicle's
rows are complete before they fan out to the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.functions.expressions import congestion_toll, minute_of, round_lav
from tollway.operators.reports import PACKED, VALID_REPORTS_CTE, dealt_out, packed, unpacked

LOC = list(S.LOCATION)
LAV_MINUTES = S.LAV_WINDOW // S.MINUTE


def vehicle_counts(valid: DataFrame) -> DataFrame:
    """Distinct vehicles per location and one-minute tumbling window (``nov``).

    ``count_distinct`` is planned as a two-level aggregation keyed first by
    ``(window, location, vid)``, so a congested segment is spread over many
    tasks instead of landing in one.
    """
    return (
        valid.groupBy(((minute_of("time") + 1) * S.MINUTE).alias("window_end"), *LOC)
        .agg(F.count_distinct("vid").alias("nov"))
    )


VEHICLE_COUNTS_SQL = f"""WITH {VALID_REPORTS_CTE}
SELECT CAST(60 * (time // 60 + 1) AS INTEGER) AS window_end, xway, dir, seg,
       CAST(count(DISTINCT vid) AS BIGINT) AS nov
FROM valid GROUP BY ALL"""


# Groups of vehicles that a segment's reports are dealt out by, where they are dealt out anew.
VEHICLE_GROUPS = 16


def vehicle_window_speeds(valid: DataFrame, groups: int | None = None, tasks: int | None = None) -> DataFrame:
    """Per LAV window, location and vehicle: mean speed and presence in the last minute.

    Columns: ``window_end, xway, dir, seg, vid, avg_spd, in_last_minute``.
    ``in_last_minute`` is true when the vehicle reported there in the minute
    ending at ``window_end``, which gives NOV from the same aggregation.

    A vehicle is found in each window through its last minute there, which also
    holds its mean speed over the window.  So nothing is summed after the fan-out.
    Reports are dealt out by segment and vehicle once, for all steps, to ``tasks``
    tasks; where they already are, Spark leaves that out.  Reports read from a table have to be dealt
    out anyway.  With ``groups`` that is by segment and so many groups of vehicles:
    a segment's vehicles then meet in few tasks, which sum most of each window
    before the windows are shuffled, and a busy segment is still spread.  Segment and
    group travel as one number.
    """
    by, place = [*LOC, "vid"], LOC
    if groups is not None:
        fields = {c: PACKED[c] for c in LOC} | {"vehicles": groups.bit_length()}
        by, place = ["_place"], [unpacked("_place", fields)[c] for c in LOC]
        valid = valid.withColumn("vehicles", F.pmod(F.hash("vid"), F.lit(groups))).select(packed(fields).alias("_place"), "vid", "time", "spd")
    keys = list(dict.fromkeys((*by, "vid")))
    per_minute = dealt_out(valid, by, tasks).groupBy(minute_of("time").alias("minute"), *keys).agg(
        F.sum("spd").alias("spd_sum"), F.count(F.lit(1)).alias("n")
    )
    timeline = Window.partitionBy(*keys).orderBy("minute")
    windows = []
    for k in range(LAV_MINUTES):  # the window that ends k minutes after this one
        within = timeline.rangeBetween(k - LAV_MINUTES + 1, Window.currentRow)
        mean = F.sum("spd_sum").over(within) / F.sum("n").over(within)
        later = F.coalesce(F.col("following") <= F.col("minute") + k, F.lit(False))
        windows.append(F.struct(
            ((F.col("minute") + k + 1) * S.MINUTE).alias("window_end"),
            F.when(~later, mean).alias("avg_spd"), F.lit(k == 0).alias("in_last_minute")))
    return (
        per_minute.withColumn("following", F.lead("minute").over(timeline))
        .select(*place, "vid", F.array(*windows).alias("windows"))
        .select(*LOC, "vid", F.inline("windows"))
        .where(F.col("avg_spd").isNotNull())
        .select("window_end", *LOC, "vid", "avg_spd", "in_last_minute")
    )


def vehicle_mean_speeds(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """Mean speed of each vehicle per location and 5-minute window sliding by 1 minute."""
    return vehicle_window_speeds(valid, tasks=tasks).select("window_end", *LOC, "vid", "avg_spd")


VEHICLE_MEAN_SPEEDS_SQL = f"""WITH {VALID_REPORTS_CTE}
SELECT CAST(60 * (time // 60 + k) AS INTEGER) AS window_end, xway, dir, seg, vid,
       avg(spd) AS avg_spd
FROM valid CROSS JOIN range(1, 6) AS t(k)
GROUP BY ALL"""


def latest_average_velocity(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """LAV: unweighted mean over vehicles of their mean speeds, rounded to 6 places."""
    return vehicle_window_speeds(valid, tasks=tasks).groupBy("window_end", *LOC).agg(
        round_lav(F.avg("avg_spd")).alias("lav")
    )


LATEST_AVERAGE_VELOCITY_SQL = f"""WITH {VALID_REPORTS_CTE},
per_vehicle AS (
  SELECT 60 * (time // 60 + k) AS window_end, xway, dir, seg, vid, avg(spd) AS avg_spd
  FROM valid CROSS JOIN range(1, 6) AS t(k) GROUP BY ALL
)
SELECT CAST(window_end AS INTEGER) AS window_end, xway, dir, seg, round(avg(avg_spd), 6) AS lav
FROM per_vehicle GROUP BY ALL"""


def segment_statistics(valid: DataFrame, groups: int | None = None, tasks: int | None = None) -> DataFrame:
    """NOV of each minute with the LAV of the five minutes ending with it.

    Both come out of one aggregation over :func:`vehicle_window_speeds`; a
    window whose last minute is empty has ``nov = 0`` and is dropped, which is
    exactly the inner join of NOV and LAV.
    """
    return (
        vehicle_window_speeds(valid, groups, tasks)
        .groupBy("window_end", *LOC)
        .agg(
            F.count_if(F.col("in_last_minute")).cast("long").alias("nov"),
            round_lav(F.avg("avg_spd")).alias("lav"),
        )
        .where(F.col("nov") > 0)
    )


SEGMENT_STATISTICS_CTE = f"""{VALID_REPORTS_CTE},
nov AS (
  SELECT 60 * (time // 60 + 1) AS window_end, xway, dir, seg, count(DISTINCT vid) AS nov
  FROM valid GROUP BY ALL
),
per_vehicle AS (
  SELECT 60 * (time // 60 + k) AS window_end, xway, dir, seg, vid, avg(spd) AS avg_spd
  FROM valid CROSS JOIN range(1, 6) AS t(k) GROUP BY ALL
),
lav AS (
  SELECT window_end, xway, dir, seg, round(avg(avg_spd), 6) AS lav FROM per_vehicle GROUP BY ALL
),
stats AS (
  SELECT CAST(n.window_end AS INTEGER) AS window_end, n.xway, n.dir, n.seg,
         CAST(n.nov AS BIGINT) AS nov, l.lav
  FROM nov n JOIN lav l USING (window_end, xway, dir, seg)
),
congestion AS (
  SELECT *, CAST(CASE WHEN nov > 50 AND lav < 40 THEN 2 * (nov - 50) * (nov - 50) ELSE 0 END AS BIGINT) AS toll
  FROM stats
)"""

SEGMENT_STATISTICS_SQL = f"""WITH {SEGMENT_STATISTICS_CTE}
SELECT window_end, xway, dir, seg, nov, lav FROM stats"""


def congestion_tolls(valid: DataFrame, groups: int | None = None, tasks: int | None = None) -> DataFrame:
    """Segment statistics priced by congestion; accidents play no part here."""
    return segment_statistics(valid, groups, tasks).withColumn("toll", congestion_toll("nov", "lav"))


CONGESTION_TOLLS_SQL = f"""WITH {SEGMENT_STATISTICS_CTE}
SELECT window_end, xway, dir, seg, nov, lav, toll FROM congestion"""
