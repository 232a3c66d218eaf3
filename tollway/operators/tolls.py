"""Segment tolls, toll quotes, notifications, charges and balances.

The per-vehicle rules follow each vehicle's reports in *notification order*:
``time``, then ``xway, dir, seg, lane, spd`` so that ties are broken the same
way on every run.

They are analytic windows, but never over a whole vehicle at once: a single
vehicle id could carry a large share of all rows (a faulty transponder, a
shared test id), and ``partitionBy("vid")`` would put all of it in one task.
Rows are cut into time buckets per vehicle; windows run over ``(vid,
bucket)``.  What a bucket needs from the vehicle's earlier buckets is found
among few rows: the first and last row of each bucket, or its totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.functions.expressions import floor_div, minute_of
from tollway.operators.accidents import ACCIDENT_CHAIN_CTES, zone_minutes
from tollway.operators.reports import PACKED, packed, unpacked
from tollway.operators.segments import SEGMENT_STATISTICS_CTE

LOC = list(S.LOCATION)
NOTIFICATION_ORDER = ["time", "xway", "dir", "seg", "lane", "spd"]


# Width of the per-vehicle time buckets, in seconds.
VEHICLE_BUCKET_SECONDS = 600
BUCKET = "_bucket"
LOWEST_BUCKET = -(1 << 31)


def bucketed(df: DataFrame, bucket_seconds: int = VEHICLE_BUCKET_SECONDS) -> DataFrame:
    """Rows with the time bucket that they lie in."""
    return df.withColumn(BUCKET, F.coalesce(floor_div("time", bucket_seconds), F.lit(LOWEST_BUCKET)))


def _bucket_window() -> Window:
    return Window.partitionBy("vid", BUCKET).orderBy(*NOTIFICATION_ORDER)


def follow_in_buckets(rows: DataFrame, fields: list[str], bucket_seconds: int = VEHICLE_BUCKET_SECONDS) -> DataFrame:
    """Rows with ``fields`` of the vehicle's previous row in the same time bucket.

    They are named ``_prev_<field>``.  ``_follows`` tells whether there is such a
    row, and ``_last`` marks the last row of a bucket; :func:`follow_vehicles` does the
    rest.  Rows of :func:`bucketed` stay in their buckets.
    """
    rows, w = rows if BUCKET in rows.columns else bucketed(rows, bucket_seconds), _bucket_window()
    return rows.select(
        "*", *[F.lag(f).over(w).alias(f"_prev_{f}") for f in fields],
        F.lag(F.lit(1)).over(w).isNotNull().alias("_follows"), F.lead(F.lit(1)).over(w).isNull().alias("_last"))


def follow_vehicles(followed: DataFrame, fields: list[str]) -> DataFrame:
    """Rows of :func:`follow_in_buckets` with the vehicle's previous row in any bucket.

    The first row of a bucket follows the last one of the vehicle's bucket before it.  Only
    these two rows of each bucket are shuffled again.
    """
    # Of equal rows in one bucket, the first one comes first.
    timeline = Window.partitionBy("vid").orderBy(BUCKET, *NOTIFICATION_ORDER, "_follows")
    edges = followed.where(~F.col("_follows") | F.col("_last")).select(
        "*", *[F.lag(f).over(timeline).alias(f"_before_{f}") for f in fields], F.lag(F.lit(1)).over(timeline).isNotNull().alias("_before"))
    firsts = edges.where(~F.col("_follows")).withColumns(
        {f"_prev_{f}": F.col(f"_before_{f}") for f in fields} | {"_follows": F.col("_before")})
    return followed.where("_follows").unionByName(firsts.select(*followed.columns))


def segment_tolls(congestion: DataFrame, zones: DataFrame) -> DataFrame:
    """Congestion toll per segment and minute, set to 0 inside an accident zone.

    A zone applies when it lies at the same location and its window ends in
    the same minute as the statistics window.  Zones are reduced to distinct
    ``(minute, location)`` keys first, so overlapping zones never duplicate a
    toll row.
    """
    waived = zone_minutes(zones).select("minute", *LOC).dropDuplicates().withColumn("waived", F.lit(True))
    tolls = congestion.withColumn("minute", minute_of(F.col("window_end") - 1))
    return (
        tolls.join(waived, on=["minute", *LOC], how="left")
        .select(
            "window_end", *LOC, "nov", "lav",
            F.when(F.col("waived"), F.lit(0).cast("long")).otherwise(F.col("toll")).alias("toll"),
        )
    )


SEGMENT_TOLLS_CTE = f"""{SEGMENT_STATISTICS_CTE},
{ACCIDENT_CHAIN_CTES},
seg_tolls AS (
  SELECT c.window_end, c.xway, c.dir, c.seg, c.nov, c.lav,
         CAST(CASE WHEN EXISTS (
           SELECT 1 FROM zones z WHERE z.xway = c.xway AND z.dir = c.dir AND z.seg = c.seg
             AND (z.window_end - 1) // 60 = (c.window_end - 1) // 60) THEN 0 ELSE c.toll END AS BIGINT) AS toll
  FROM congestion c
),
quotes AS (
  SELECT v.time, v.vid, v.spd, v.lane, v.xway, v.dir, v.seg, t.lav, COALESCE(t.toll, 0) AS toll
  FROM valid v LEFT JOIN seg_tolls t
    ON t.xway = v.xway AND t.dir = v.dir AND t.seg = v.seg AND t.window_end = 60 * (v.time // 60)
),
timeline AS (
  SELECT *, lag(seg) OVER (PARTITION BY vid ORDER BY time, xway, dir, seg, lane, spd) AS prev_seg
  FROM quotes
),
notifications AS (
  SELECT vid, time, xway, dir, seg, lane, spd, lav, toll FROM timeline
  WHERE prev_seg IS NULL OR prev_seg <> seg
),
notif_prev AS (
  SELECT *,
    lag(toll) OVER w AS prev_toll, lag(seg) OVER w AS prev_seg, lag(xway) OVER w AS prev_xway,
    lag(dir) OVER w AS prev_dir, row_number() OVER w AS rn
  FROM notifications WINDOW w AS (PARTITION BY vid ORDER BY time, xway, dir, seg, lane, spd)
),
charges AS (
  SELECT vid, time, xway, dir, seg, lane, spd, prev_seg AS charged_seg, prev_toll AS amount,
         prev_xway, prev_dir
  FROM notif_prev WHERE rn > 1 AND lane <> 4
)"""

SEGMENT_TOLLS_SQL = f"WITH {SEGMENT_TOLLS_CTE}\nSELECT * FROM seg_tolls"


def toll_quotes(valid: DataFrame, seg_tolls: DataFrame) -> DataFrame:
    """Attach the toll and LAV of the previous minute to every valid report.

    A report at minute ``m`` reads the segment toll whose window ends at
    ``60 * m``.  Without one the toll is 0 and the LAV null.  The join is on
    location and minute, so a congested segment is split by minute across
    tasks, and adaptive execution splits any partition that is still skewed.
    Fields of small range share a number in the shuffle.
    """
    place, rest = {c: PACKED[c] for c in LOC}, {"second": 0, "lane": PACKED["lane"], "spd": PACKED["spd"]}
    start = minute_of("time") * S.MINUTE
    reports = valid.withColumn("second", F.col("time") - start).select(
        "vid", start.alias("window_end"), packed(place).alias("_place"), packed(rest).alias("_rest"))
    # Declared never null, it adds no filter to the reports below, which Spark then shuffles once for both sides.
    tolls = seg_tolls.select("window_end", F.coalesce(packed(place), F.lit(0)).alias("_place"), "lav", "toll")
    fields = unpacked("_place", place) | unpacked("_rest", rest)
    return reports.join(tolls, on=["window_end", "_place"], how="left").select(
        (F.col("window_end") + fields["second"]).alias("time"), "vid", fields["spd"], fields["lane"],
        *[fields[c] for c in LOC], "lav", F.coalesce("toll", F.lit(0).cast("long")).alias("toll")
    )


TOLL_QUOTES_SQL = f"WITH {SEGMENT_TOLLS_CTE}\nSELECT * FROM quotes"


def notification_rows(reports: DataFrame, bucket_seconds: int = VEHICLE_BUCKET_SECONDS) -> DataFrame:
    """Reports, quoted or not, that notify: a vehicle's first row and every change of ``seg``.

    Keeps every column of ``reports`` (``spd`` included) so that later steps
    can use the full notification order.
    """
    return notifying(follow_in_buckets(reports, ["seg"], bucket_seconds)).select(*reports.columns)


def notifying(followed: DataFrame) -> DataFrame:
    """Rows that notify, of reports followed by ``seg`` with :func:`follow_in_buckets`."""
    previous = F.col("_prev_seg")
    return follow_vehicles(followed, ["seg"]).where(previous.isNull() | (previous != F.col("seg")))


def toll_notifications(quotes: DataFrame) -> DataFrame:
    """Toll notifications: ``vid, time, xway, dir, seg, lane, lav, toll``."""
    return notification_rows(quotes).select("vid", "time", *LOC, "lane", "lav", "toll")


TOLL_NOTIFICATIONS_SQL = f"""WITH {SEGMENT_TOLLS_CTE}
SELECT vid, time, xway, dir, seg, lane, lav, toll FROM notifications"""


def dealt_by_vehicle(notifications: DataFrame) -> DataFrame:
    """Quoted notifications of valid reports in their time buckets, as :func:`charge_rows` needs them.

    They are shuffled without their LAV, and with the fields of small range in one number.
    """
    rows = bucketed(notifications).select("vid", BUCKET, "time", packed(PACKED).alias("_place"), "toll")
    return rows.repartition("vid", BUCKET).select("vid", BUCKET, "time", *unpacked("_place", PACKED).values(), "toll")


def charge_rows(notifications: DataFrame, bucket_seconds: int = VEHICLE_BUCKET_SECONDS) -> DataFrame:
    """Charges with their full context.

    On every notification but a vehicle's first, the toll quoted at the
    previous notification is charged, unless the new report is in the exit
    lane.  The previous notification is found *before* the exit-lane filter,
    so an exit-lane notification still becomes the "previous" one for the
    next charge.  Columns: the notification's fields plus ``charged_seg,
    amount, prev_xway, prev_dir``.
    """
    fields = ["toll", *LOC]
    rows = follow_vehicles(follow_in_buckets(notifications, fields, bucket_seconds), fields)
    return rows.where(F.col("_follows") & (F.col("lane") != S.EXIT_LANE)).select(
        *notifications.columns,
        F.col("_prev_toll").alias("amount"), F.col("_prev_seg").alias("charged_seg"),
        F.col("_prev_xway").alias("prev_xway"), F.col("_prev_dir").alias("prev_dir"),
    )


def toll_assessments(charges: DataFrame) -> DataFrame:
    """Charges: ``vid, time, charged_seg, amount``; zero amounts are rows."""
    return charges.select("vid", "time", "charged_seg", "amount")


TOLL_ASSESSMENTS_SQL = f"""WITH {SEGMENT_TOLLS_CTE}
SELECT vid, time, charged_seg, amount FROM charges"""


def running_balances(charges: DataFrame, bucket_seconds: int = VEHICLE_BUCKET_SECONDS) -> DataFrame:
    """Balance of each vehicle after each charge, in notification order.

    A running sum inside each bucket, plus the vehicle's total of all earlier
    buckets (a prefix sum over one row per bucket).
    """
    b = bucketed(charges, bucket_seconds)
    totals = b.groupBy("vid", BUCKET).agg(F.sum("amount").alias("_total"))
    before = totals.select(
        "vid", BUCKET,
        F.sum("_total").over(Window.partitionBy("vid").orderBy(BUCKET)
                             .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    inside = F.sum("amount").over(_bucket_window().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        b.withColumn("_inside", inside)
        .join(before, on=["vid", BUCKET], how="inner")
        .select("vid", "time", (F.col("_inside") + F.coalesce("_before", F.lit(0))).cast("long").alias("balance"))
    )


RUNNING_BALANCES_SQL = f"""WITH {SEGMENT_TOLLS_CTE}
SELECT vid, time, CAST(sum(amount) OVER (PARTITION BY vid ORDER BY time, xway, dir, seg, lane, spd
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM charges"""


def toll_revenue(charges: DataFrame) -> DataFrame:
    """Revenue per expressway, direction and charged segment.

    A charge belongs to the location of the notification whose toll it
    charges.  Zero charges count in neither column but still make the row.
    """
    return charges.groupBy(
        F.col("prev_xway").alias("xway"), F.col("prev_dir").alias("dir"), "charged_seg"
    ).agg(
        F.count_if(F.col("amount") > 0).cast("long").alias("n_charges"),
        F.sum("amount").cast("long").alias("revenue"),
    )


TOLL_REVENUE_SQL = f"""WITH {SEGMENT_TOLLS_CTE}
SELECT prev_xway AS xway, prev_dir AS dir, charged_seg,
       CAST(count(*) FILTER (WHERE amount > 0) AS BIGINT) AS n_charges,
       CAST(sum(amount) AS BIGINT) AS revenue
FROM charges GROUP BY ALL"""


def vehicle_trips(reports: DataFrame, notifications: DataFrame, charges: DataFrame) -> DataFrame:
    """One summary row per vehicle.

    Each input is reduced to a row per vehicle before the joins, by partial
    aggregation ahead of its shuffle.  Times are counted apart from the rest, so
    that only they are shuffled one by one.
    """
    last = F.max(F.struct(*NOTIFICATION_ORDER))
    times = reports.select("vid", "time").distinct().groupBy("vid").agg(F.count(F.lit(1)).alias("n_reports"))
    trips = reports.groupBy("vid").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        (last.getField("lane") == S.EXIT_LANE).alias("exited"),
    ).join(times, "vid")
    notified = notifications.groupBy("vid").agg(F.count(F.lit(1)).alias("n_notifications"))
    charged = charges.groupBy("vid").agg(F.sum("amount").alias("total_charged"))
    return (
        trips.join(notified, "vid", "left")
        .join(charged, "vid", "left")
        .select(
            "vid", "first_time", "last_time", "n_reports",
            F.coalesce("n_notifications", F.lit(0).cast("long")).alias("n_notifications"),
            F.coalesce("total_charged", F.lit(0).cast("long")).cast("long").alias("total_charged"),
            "exited",
        )
    )


VEHICLE_TRIPS_SQL = f"""WITH {SEGMENT_TOLLS_CTE},
trips AS (
  SELECT vid, min(time) AS first_time, max(time) AS last_time,
         CAST(count(DISTINCT time) AS BIGINT) AS n_reports,
         arg_max(lane, (time, xway, dir, seg, lane, spd)) = 4 AS exited
  FROM quotes GROUP BY vid
)
SELECT t.vid, t.first_time, t.last_time, t.n_reports,
       CAST((SELECT count(*) FROM notifications n WHERE n.vid = t.vid) AS BIGINT) AS n_notifications,
       CAST(COALESCE((SELECT sum(amount) FROM charges c WHERE c.vid = t.vid), 0) AS BIGINT) AS total_charged,
       t.exited
FROM trips t"""
