"""Account answers: balances and daily expenditures, and the toll history.

A balance request is an *as-of* lookup: the sum of the vehicle's charges at or
before the request time.  Spark has no as-of join, and an inequality join
would pair every request with every charge of its vehicle.  Instead the
charges and the requests are unioned and one running sum per vehicle, with
charges ordered before requests at equal times, answers every request in a
single sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollway.functions.expressions import floor_div
from tollway.operators import tolls as T
from tollway.operators.tolls import SEGMENT_TOLLS_CTE

HISTORY_KEY = ["vid", "day", "xway"]


def account_balances(requests: DataFrame, charges: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Answer balance requests: ``time, vid, qid, result_time, balance``.

    ``balance`` sums the vehicle's charges with time at or before the
    request; ``result_time`` is the latest such charge's time, or -1 with
    balance 0 when there is none.  ``opening`` (``vid, balance,
    result_time``) optionally holds each vehicle's account before the
    earliest charge and request given, for answering in increments.
    """
    c = charges.select(
        "vid", "time", F.col("amount").cast("long").alias("amount"),
        F.col("time").alias("charge_time"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("qid"),
    )
    r = requests.select(
        "vid", "time", F.lit(None).cast("long").alias("amount"),
        F.lit(None).cast("int").alias("charge_time"), F.lit(1).alias("kind"), "qid",
    )
    events = c.unionByName(r)
    if opening is not None:
        events = events.unionByName(opening.select(
            "vid", F.lit(None).cast("int").alias("time"), F.col("balance").cast("long").alias("amount"),
            F.when(F.col("result_time") >= 0, F.col("result_time")).alias("charge_time"),
            F.lit(-1).alias("kind"), F.lit(None).cast("long").alias("qid"),
        ))
    # Running totals per (vehicle, time bucket), continued from the vehicle's
    # earlier buckets, so that no vehicle's events sit in a single task.
    events = events.withColumn(
        T.BUCKET, F.coalesce(floor_div("time", T.VEHICLE_BUCKET_SECONDS), F.lit(T.LOWEST_BUCKET)))
    inside = (Window.partitionBy("vid", T.BUCKET).orderBy(F.col("time").asc_nulls_first(), "kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("vid").orderBy(T.BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = events.groupBy("vid", T.BUCKET).agg(
        F.sum("amount").alias("_sum"), F.max("charge_time").alias("_last"))
    before = per_bucket.select(
        "vid", T.BUCKET, F.sum("_sum").over(earlier).alias("_sum_before"),
        F.max("_last").over(earlier).alias("_last_before"),
    )
    return (
        events.select(
            "vid", "time", "kind", "qid", T.BUCKET,
            F.sum("amount").over(inside).alias("_sum_inside"),
            F.max("charge_time").over(inside).alias("_last_inside"),
        )
        .where(F.col("kind") == 1)
        .join(before, on=["vid", T.BUCKET], how="inner")
        .select(
            "time", "vid", "qid",
            F.coalesce(F.greatest("_last_inside", "_last_before"), F.lit(-1)).alias("result_time"),
            (F.coalesce("_sum_inside", F.lit(0)) + F.coalesce("_sum_before", F.lit(0))).cast("long").alias("balance"),
        )
    )


ACCOUNT_BALANCES_SQL = f"""WITH {SEGMENT_TOLLS_CTE},
requests AS (SELECT time, vid, qid FROM (SELECT DISTINCT * FROM car_reports WHERE type = 2))
SELECT r.time, r.vid, r.qid,
       CAST(COALESCE((SELECT max(c.time) FROM charges c WHERE c.vid = r.vid AND c.time <= r.time), -1) AS INTEGER) AS result_time,
       CAST(COALESCE((SELECT sum(c.amount) FROM charges c WHERE c.vid = r.vid AND c.time <= r.time), 0) AS BIGINT) AS balance
FROM requests r"""


def daily_toll_totals(history: DataFrame) -> DataFrame:
    """Sum of tolls per ``(vid, day, xway)``; repeated rows each count, nulls add 0."""
    return history.groupBy(*HISTORY_KEY).agg(
        F.coalesce(F.sum("toll"), F.lit(0)).cast("long").alias("total")
    )


DAILY_TOLL_TOTALS_SQL = """SELECT vid, day, xway, CAST(COALESCE(sum(toll), 0) AS BIGINT) AS total
FROM toll_history GROUP BY ALL"""


def daily_expenditures(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Answer expenditure requests from the toll history; 0 when nothing matches.

    The history is first reduced to the keys that are asked about, with a
    semi join, so only those keys reach the aggregation shuffle.  Requests
    are few next to a history of many days; adaptive execution broadcasts the
    key set when its measured size allows.
    """
    keys = requests.select(*HISTORY_KEY).dropDuplicates()
    asked = history.join(keys, on=HISTORY_KEY, how="left_semi")
    return answer_expenditures(requests, daily_toll_totals(asked))


def answer_expenditures(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Look requests up in pre-computed daily totals (``vid, day, xway, total``)."""
    return requests.join(totals, on=HISTORY_KEY, how="left").select(
        "time", "vid", "xway", "qid", "day", F.coalesce("total", F.lit(0).cast("long")).alias("expenditure")
    )


DAILY_EXPENDITURES_SQL = """WITH requests AS (
  SELECT time, vid, xway, qid, day FROM (SELECT DISTINCT * FROM car_reports WHERE type = 3)
),
totals AS (SELECT vid, day, xway, COALESCE(sum(toll), 0) AS total FROM toll_history GROUP BY ALL)
SELECT r.time, r.vid, r.xway, r.qid, r.day, CAST(COALESCE(t.total, 0) AS BIGINT) AS expenditure
FROM requests r LEFT JOIN totals t ON t.vid = r.vid AND t.day = r.day AND t.xway = r.xway"""


def readable_history(history: DataFrame) -> DataFrame:
    """History rows with no null field; exact repeats are kept as separate charges."""
    return history.where(F.col("vid").isNotNull() & F.col("day").isNotNull()
                         & F.col("xway").isNotNull() & F.col("toll").isNotNull())


def unreadable_history(history: DataFrame) -> DataFrame:
    """History rows with a null field, with a ``reason``."""
    return history.where(F.col("vid").isNull() | F.col("day").isNull()
                         | F.col("xway").isNull() | F.col("toll").isNull()).withColumn("reason", F.lit("null_field"))


def write_toll_history(history: DataFrame, readable_path: str, quarantine_path: str) -> None:
    """Write readable rows as a table and quarantine the others, replacing both."""
    readable_history(history).write.mode("overwrite").parquet(readable_path)
    unreadable_history(history).write.mode("overwrite").parquet(quarantine_path)


TOLL_HISTORY_INGEST_SQL = """SELECT vid, day, xway, toll FROM toll_history
WHERE vid IS NOT NULL AND day IS NOT NULL AND xway IS NOT NULL AND toll IS NOT NULL"""
