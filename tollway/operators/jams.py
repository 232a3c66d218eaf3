"""Traffic jams: congested segments and minutes that touch, joined into one."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.operators.segments import SEGMENT_STATISTICS_CTE

CELL_SCHEMA = "xway int, dir int, jam int, window_end int, seg int, nov bigint, lav double"


def congested(statistics: DataFrame) -> DataFrame:
    """Segment statistics of the minutes for which a congestion toll is due, accidents aside."""
    return statistics.where((F.col("nov") > S.TOLL_MIN_VEHICLES) & (F.col("lav") < S.TOLL_MAX_LAV))


def jam_cells(cells: DataFrame) -> DataFrame:
    """The congested cells with the ``jam`` of their road that each belongs to.

    Cells touch if they are at most one segment and one minute apart.  Each
    road is searched on its own; it has at most 100 cells a minute, whatever the
    traffic.
    """
    def search(road: pd.DataFrame) -> pd.DataFrame:
        road = road.sort_values(["window_end", "seg"], ignore_index=True)
        places = list(zip(road["window_end"] // S.MINUTE, road["seg"]))
        jams: dict[tuple[int, int], int] = dict.fromkeys(places, -1)
        for number, place in enumerate(places):
            reached = [place] if jams[place] < 0 else []
            while reached:
                minute, seg = reached.pop()
                if jams.get((minute, seg), 0) < 0:
                    jams[minute, seg] = number
                    reached += [(minute + i, seg + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        return road.assign(jam=[jams[x] for x in places])[["xway", "dir", "jam", "window_end", "seg", "nov", "lav"]]

    return cells.groupBy("xway", "dir").applyInPandas(search, CELL_SCHEMA)


def traffic_jams(statistics: DataFrame) -> DataFrame:
    """One row per jam with its extent in time and space and how bad it was.

    ``first_seg`` is the smallest congested segment of the jam's first minute.
    """
    first = F.min(F.struct("window_end", "seg"))
    return jam_cells(congested(statistics)).groupBy("xway", "dir", "jam").agg(
        first["window_end"].alias("first_window_end"), first["seg"].alias("first_seg"),
        F.max("window_end").alias("last_window_end"), F.min("seg").alias("min_seg"), F.max("seg").alias("max_seg"),
        F.count("*").alias("n_congested"), F.max("nov").alias("max_nov"), F.min("lav").alias("min_lav"),
    ).drop("jam")


TRAFFIC_JAMS_SQL = f"""WITH RECURSIVE {SEGMENT_STATISTICS_CTE},
cells AS (SELECT xway, dir, seg, window_end, nov, lav FROM stats WHERE nov > 50 AND lav < 40),
reached AS (
  SELECT xway, dir, seg, window_end, window_end AS from_end, seg AS from_seg FROM cells
  UNION
  SELECT c.xway, c.dir, c.seg, c.window_end, r.from_end, r.from_seg
  FROM reached r JOIN cells c ON c.xway = r.xway AND c.dir = r.dir AND abs(c.seg - r.seg) <= 1 AND abs(c.window_end - r.window_end) <= 60
),
first AS (SELECT xway, dir, seg, window_end, min((from_end, from_seg)) AS jam FROM reached GROUP BY ALL)
SELECT xway, dir, jam[1] AS first_window_end, jam[2] AS first_seg, max(window_end) AS last_window_end,
       min(seg) AS min_seg, max(seg) AS max_seg, count(*) AS n_congested, max(nov) AS max_nov, min(lav) AS min_lav
FROM first JOIN cells USING (xway, dir, seg, window_end) GROUP BY xway, dir, jam"""
