"""Travel-time answers from the speeds of earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway import schema as S

REQUEST = ["time", "vid", "xway", "qid", "s_init", "s_end", "dow", "tod"]
PLACE_AND_HOUR = ["xway", "dir", "seg", "dow", "hour"]


def travel_time_estimates(reports: DataFrame, speeds: DataFrame) -> DataFrame:
    """Seconds that the trip of each distinct travel-time request should take.

    A trip drives every mile from ``s_init`` to ``s_end`` at the mean speed that
    the segment had in the request's hour and day of the week.  Records without
    movement count for nothing; if any segment has no speed, or the request no
    expressway or valid time of day, ``travel_time`` is null.  Columns: the
    request's, and ``travel_time``.
    """
    mean = speeds.where(F.col("spd") >= 1).groupBy(*PLACE_AND_HOUR).agg(F.avg("spd").alias("speed"))
    requests = reports.where(F.col("type") == S.TRAVEL_TIME_REQUEST).select(*REQUEST).distinct()
    on_road = F.col("s_init").between(*S.SEG_RANGE) & F.col("s_end").between(*S.SEG_RANGE)
    legs = requests.select(
        "*",
        F.when(F.col("s_init") <= F.col("s_end"), 0).otherwise(1).alias("dir"),
        F.when(F.col("tod").between(1, 1440), F.floor((F.col("tod") - 1) / 60).cast("int")).alias("hour"),
        F.explode_outer(F.when(on_road, F.sequence("s_init", "s_end"))).alias("seg"),
    )
    return (
        legs.join(mean, PLACE_AND_HOUR, "left").groupBy(*REQUEST)
        .agg(F.sum(3600 / F.col("speed")).alias("seconds"), F.count_if(F.col("speed").isNull()).alias("unknown"))
        .select(*REQUEST, F.when(F.col("unknown") == 0, F.col("seconds")).alias("travel_time"))
    )


TRAVEL_TIME_ESTIMATES_SQL = """WITH requests AS (
  SELECT DISTINCT time, vid, xway, qid, s_init, s_end, dow, tod FROM car_reports WHERE type = 4
),
mean AS (
  SELECT xway, dir, seg, dow, hour, avg(spd) AS speed FROM speed_history WHERE spd >= 1 GROUP BY ALL
)
SELECT r.*, CASE WHEN r.tod BETWEEN 1 AND 1440 AND count(m.speed) = abs(r.s_end - r.s_init) + 1
                 THEN sum(3600 / m.speed) END AS travel_time
FROM requests r LEFT JOIN mean m
  ON m.xway = r.xway AND m.dow = r.dow AND m.hour = (r.tod - 1) // 60
 AND m.dir = CASE WHEN r.s_init <= r.s_end THEN 0 ELSE 1 END
 AND m.seg BETWEEN least(r.s_init, r.s_end) AND greatest(r.s_init, r.s_end)
GROUP BY r.time, r.vid, r.xway, r.qid, r.s_init, r.s_end, r.dow, r.tod"""
