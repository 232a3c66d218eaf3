"""What other congestion tariffs would have earned on the same traffic."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.operators import tolls as T
from tollway.operators.reports import shuffle_tasks
from tollway.plans.tolling import Tolling

#: Vehicles above which a segment is congested, and average speeds below which it is.
MIN_VEHICLES = (25, 50, 100)
MAX_SPEEDS = (20, 40, 60)


def tariff_scenarios(reports: DataFrame, work: str | None = None) -> DataFrame:
    """``n_charges``, ``n_vehicles`` and ``revenue`` of every tariff, above-zero charges only.

    The vehicles drive, and are notified and charged, the same way under every
    tariff; only the amounts differ.  So the run is played once: in place of a
    toll each segment carries its number of vehicles and how many of the speed
    limits it stays below, and every charge is priced from these.
    """
    job = Tolling(reports, work=work, tasks=shuffle_tasks(reports))
    slow = sum((F.when(F.col("lav") < limit, 1).otherwise(0) for limit in MAX_SPEEDS), F.lit(0))
    states = len(MAX_SPEEDS) + 1
    state = job.congestion.withColumn("toll", F.col("nov") * states + slow)
    quotes = T.toll_quotes(T.notifying(job.followed), T.segment_tolls(state, job.zones))
    charges = T.charge_rows(T.dealt_by_vehicle(job.stage_table(quotes, "notified_states")))
    vehicles, below = F.floor(F.col("amount") / states), F.col("amount") % states
    tariffs = list(product(MIN_VEHICLES, enumerate(MAX_SPEEDS)))
    priced, summed = [], []
    for i, (least, (place, _)) in enumerate(tariffs):
        # Below the limit at `place` means below all limits after it too.
        excess = F.when((vehicles > least) & (below >= len(MAX_SPEEDS) - place), vehicles - least)
        priced += [F.count(excess).alias(f"n{i}"), F.sum(2 * excess * excess).alias(f"sum{i}")]
        summed.append(F.struct(
            F.lit(least).alias("min_vehicles"), F.lit(MAX_SPEEDS[place]).alias("max_speed"), F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias("n_charges"),
            F.count_if(F.col(f"n{i}") > 0).alias("n_vehicles"), F.coalesce(F.sum(f"sum{i}"), F.lit(0)).alias("revenue")))
    each = charges.groupBy("vid").agg(*priced)
    return each.agg(F.array(*summed).alias("tariffs")).select(F.inline("tariffs"))


TARIFF_SCENARIOS_SQL = f"""WITH {T.SEGMENT_TOLLS_CTE},
entered AS (
  SELECT vid, lane, lag(60 * (time // 60)) OVER w AS window_end, lag(xway) OVER w AS xway, lag(dir) OVER w AS dir, lag(seg) OVER w AS seg
  FROM notifications WINDOW w AS (PARTITION BY vid ORDER BY time, xway, dir, seg, lane, spd)
),
charged AS (
  SELECT e.vid, c.nov, c.lav FROM entered e JOIN congestion c USING (window_end, xway, dir, seg)
  WHERE e.lane <> 4 AND NOT EXISTS (
    SELECT 1 FROM zones z WHERE z.xway = c.xway AND z.dir = c.dir AND z.seg = c.seg AND (z.window_end - 1) // 60 = (c.window_end - 1) // 60)
),
tariffs AS (SELECT unnest([25, 50, 100]) AS min_vehicles, s.max_speed FROM (SELECT unnest([20, 40, 60]) AS max_speed) s)
SELECT min_vehicles, max_speed, count(vid) AS n_charges, count(DISTINCT vid) AS n_vehicles,
       CAST(COALESCE(sum(2 * (nov - min_vehicles) * (nov - min_vehicles)), 0) AS BIGINT) AS revenue
FROM tariffs LEFT JOIN charged ON nov > min_vehicles AND lav < max_speed GROUP BY ALL"""
