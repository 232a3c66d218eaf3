"""Incremental upkeep of a per-vehicle account table, one hour of reports at a time.

Each merge reads the accounts of the hour's vehicles and the hour's reports,
and writes the accounts that changed (see
:mod:`~tollway.plans.account_table`).  Merging an hour again rewrites the same
changes from the same inputs, so the table stays as it is.

The account columns are exactly the per-vehicle state the tolling rules need
to carry across an hour boundary: the segment of the last notification (which
is the segment of the last report) and its toll, not yet charged, plus the
balance and the time of the latest charge.  Tolls and accident zones in force
at the start of an hour depend on the last five minutes of the previous hour,
so each hour is computed with that much earlier context.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.functions.expressions import floor_div, valid_report_condition
from tollway.operators import reports as R
from tollway.operators import tolls as T
from tollway.plans.account_table import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, AccountTable
from tollway.plans.tolling import Tolling
from tollway.session import scratch_folder

HOUR = 3600
# Seconds before an hour whose reports decide the tolls and zones in force at its start.
CONTEXT_SECONDS = S.LAV_WINDOW


@dataclass
class AccountStep:
    """What advancing the accounts over one time range produced."""

    job: Tolling               # the tolling plan over the range and its context
    notifications: DataFrame   # notification rows of the range (full context)
    charges: DataFrame         # charge rows of the range (full context)
    accounts: DataFrame        # accounts after the range of the vehicles that reported in it


def advance_accounts(rows: DataFrame, accounts: DataFrame | None, start: int | None, end: int,
                     lag_minutes: int = 1, work: str | None = None,
                     tasks: int | None = None) -> AccountStep:
    """Advance the per-vehicle accounts over the reports with ``start <= time < end``.

    ``rows`` must hold the reports of the range and of the
    :data:`CONTEXT_SECONDS` before it, repeats or not; ``accounts`` is the table as of
    ``start``, of the range's vehicles at least (``None`` at the very
    beginning, and then ``start`` may be ``None`` too).  Each known vehicle enters the range with one *carry*
    row standing for its last notification: it is the previous row for the
    first report of the range and the previous notification for its first
    charge.  With a ``work`` folder the shared intermediate tables are
    written there once, and ``tasks`` share a shuffle (see :class:`~tollway.plans.tolling.Tolling`).
    """
    context = rows.where(F.col("time") < end)
    if start is not None:
        context = context.where(F.col("time") >= start - CONTEXT_SECONDS)
    job = Tolling(context, lag_minutes=lag_minutes, work=work, tasks=tasks)
    reports = job.valid.select(*S.POSITION_COLUMNS)
    if start is not None:
        reports = reports.where(F.col("time") >= start)
    timeline = reports.withColumns({"pending_toll": F.lit(None).cast("long"), "carry": F.lit(False)})
    if accounts is not None:
        # Vehicles without a report in the range stay as they are.
        carry = accounts.join(reports.select("vid").distinct(), "vid", "left_semi").select(
            F.col("last_time").alias("time"), "vid", *[F.lit(None).cast("int").alias(c) for c in ("spd", "xway", "lane", "dir")],
            F.col("last_seg").alias("seg"), "pending_toll", F.lit(True).alias("carry"),
        )
        timeline = timeline.unionByName(carry)
    # Only reports that notify are quoted; a carry row keeps its toll.
    notifying = job.stage_table(T.notification_rows(timeline), "range_notifying")
    quoted = T.toll_quotes(notifying.where(~F.col("carry")), job.segment_tolls).withColumn("carry", F.lit(False))
    carried = notifying.where("carry").withColumn("lav", F.lit(None).cast("double")).withColumnRenamed("pending_toll", "toll")
    notifications = job.stage_table(quoted.unionByName(carried), "range_notification_rows")
    charges = job.stage_table(T.charge_rows(notifications), "range_charges")
    notifications = notifications.where(~F.col("carry"))

    range_charges = charges.groupBy("vid").agg(
        F.sum("amount").alias("h_charged"), F.max("time").alias("h_result_time")
    )
    last = F.max(F.struct(*T.NOTIFICATION_ORDER, "toll"))
    range_state = notifications.groupBy("vid").agg(
        last.getField("seg").alias("h_last_seg"), last.getField("toll").alias("h_pending_toll"),
    )
    range_times = reports.groupBy("vid").agg(F.max("time").alias("h_last_time"))
    delta = range_times.join(range_state, "vid", "left").join(range_charges, "vid", "left")

    before = accounts if accounts is not None else rows.sparkSession.createDataFrame([], ACCOUNT_SCHEMA)
    changed = delta.join(before, "vid", "left").select(
        "vid",
        (F.coalesce("balance", F.lit(0)) + F.coalesce("h_charged", F.lit(0))).cast("long").alias("balance"),
        F.coalesce("h_result_time", "result_time", F.lit(-1)).alias("result_time"),
        F.col("h_last_time").alias("last_time"),
        F.coalesce("h_last_seg", "last_seg").alias("last_seg"),
        F.coalesce("h_pending_toll", "pending_toll").alias("pending_toll"),
    )
    return AccountStep(job, notifications, charges, changed.select(*ACCOUNT_COLUMNS))


def hours_present(valid: DataFrame) -> list[int]:
    """Hours holding at least one valid report, in increasing order (a short list)."""
    rows = valid.select(floor_div("time", HOUR).alias("hour")).distinct().orderBy("hour").collect()
    return [r["hour"] for r in rows]


def stage_valid_by_hour(reports: DataFrame, out: str) -> DataFrame:
    """Write the valid reports once, partitioned by hour, and read them back.

    Each merge then reads only its own hour and the one before it (for the
    context of tolls and accident zones), by partition pruning.  Repeated
    reports lie in one hour, and its merge removes them.
    """
    path = f"{out}/_valid"
    by_hour = reports.where(valid_report_condition()).withColumn("hour", floor_div("time", HOUR))
    by_hour.write.mode("overwrite").partitionBy("hour").parquet(path)
    return reports.sparkSession.read.schema(by_hour.schema).parquet(path)


def hour_context(staged: DataFrame, hour: int) -> DataFrame:
    """Valid reports of ``hour`` and of the hour before it."""
    return staged.where(F.col("hour").between(hour - 1, hour)).drop("hour")


def upsert_hour(staged: DataFrame, table: AccountTable, hour: int, step: int) -> None:
    """Merge one hour into ``table`` as its step ``step``.

    ``staged`` is the output of :func:`stage_valid_by_hour`.
    """
    spark = staged.sparkSession
    with scratch_folder(spark, "account-upsert") as work:
        accounts = None
        if step > 1:
            vehicles = staged.where(F.col("hour") == hour).select("vid").distinct()
            table.read(spark, step - 1, vehicles).write.parquet(f"{work}/accounts")
            accounts = spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{work}/accounts")
        context = hour_context(staged, hour)
        merged = advance_accounts(context, accounts, hour * HOUR, (hour + 1) * HOUR, work=work, tasks=R.shuffle_tasks(context))
        table.write(step, merged.accounts)


def upsert_all_hours(spark: SparkSession, reports: DataFrame, out: str) -> DataFrame:
    """Merge every hour in increasing order; return the final accounts table.

    ``reports`` is the raw record table; valid reports are selected and
    staged by hour here.
    """
    staged = stage_valid_by_hour(reports, out)
    table, hours = AccountTable(f"{out}/accounts"), hours_present(staged)
    for step, hour in enumerate(hours, 1):
        upsert_hour(staged, table, hour, step)
    return table.read(spark, len(hours))


VEHICLE_ACCOUNT_UPSERT_SQL = f"""WITH {T.SEGMENT_TOLLS_CTE},
last_notification AS (
  SELECT vid, arg_max(seg, (time, xway, dir, seg, lane, spd)) AS last_seg,
         arg_max(toll, (time, xway, dir, seg, lane, spd)) AS pending_toll
  FROM notifications GROUP BY vid
),
vehicle_last AS (SELECT vid, max(time) AS last_time FROM valid GROUP BY vid),
charged AS (SELECT vid, sum(amount) AS balance, max(time) AS result_time FROM charges GROUP BY vid)
SELECT p.vid, CAST(COALESCE(c.balance, 0) AS BIGINT) AS balance,
       CAST(COALESCE(c.result_time, -1) AS INTEGER) AS result_time, p.last_time,
       l.last_seg, l.pending_toll
FROM vehicle_last p JOIN last_notification l USING (vid) LEFT JOIN charged c USING (vid)"""
