"""What follows a day's run: settling accounts, and entering its tolls into the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.operators import tolls as T
from tollway.operators.quality import late_rows
from tollway.operators.reports import distinct_positions, shuffle_tasks
from tollway.plans.tolling import Tolling

#: Days that the toll history keeps; day 1 is yesterday.
HISTORY_DAYS = 69


def account_settlement(reports: DataFrame, work: str, delay: int = 1800) -> DataFrame:
    """What each vehicle was charged live, what it owes once late reports count, and the difference.

    The stream leaves out rows more than ``delay`` seconds late.  Late reports
    also change the traffic, and so the tolls of vehicles that sent none.
    ``reports`` is a stored Parquet table, since lateness follows its order.
    Columns: ``vid, charged, owed, correction``.
    """
    tasks = shuffle_tasks(reports)
    everything, on_time = (Tolling(reports, work=f"{work}/{run}", tasks=tasks) for run in ("all", "on-time"))
    everything.followed, on_time.followed = _followed_twice(reports, delay, f"{work}/valid_reports", tasks)
    sums = [job.charges.groupBy("vid").agg(F.sum("amount").alias(name)) for job, name in ((on_time, "charged"), (everything, "owed"))]
    both = everything.valid.select("vid").distinct().join(sums[0], "vid", "left").join(sums[1], "vid", "left")
    charged, owed = (F.coalesce(x, F.lit(0)).cast("long") for x in ("charged", "owed"))
    return both.select("vid", charged.alias("charged"), owed.alias("owed"), (owed - charged).alias("correction"))


def _followed_twice(reports: DataFrame, delay: int, path: str, tasks: int) -> list[DataFrame]:
    """Valid reports as of :attr:`Tolling.followed`: all of them, and those on time.

    Both come out of one shuffle and are written to ``path``.  A repeated report is on
    time if any of its copies is.
    """
    flagged = late_rows(reports, delay).select(*S.REPORT_COLUMNS, (~F.col("late")).alias("on_time"))
    valid = distinct_positions(T.bucketed(flagged), ("vid", T.BUCKET), tasks, flag="on_time")
    runs = [T.follow_in_buckets(rows, ["seg"]).withColumn("run", F.lit(run)) for run, rows in enumerate((valid, valid.where("on_time")))]
    both = runs[0].unionByName(runs[1])
    both.write.mode("overwrite").partitionBy("run").parquet(path)
    return [reports.sparkSession.read.parquet(f"{path}/run={run}").drop("on_time") for run in range(2)]


def rolled_over(history: DataFrame, charges: DataFrame) -> DataFrame:
    """The toll history of the next day: the run's charges as yesterday's, all else a day older.

    ``charges`` are rows of :func:`~tollway.operators.tolls.charge_rows`.  The
    oldest day expires, and so do rows of days outside the history.  Every
    charge stays a row of its own.
    """
    older = history.where(F.col("day").between(1, HISTORY_DAYS - 1)).select(
        "vid", (F.col("day") + 1).alias("day"), "xway", F.col("toll").cast("long").alias("toll"))
    return older.unionByName(charges.select("vid", F.lit(1).alias("day"), F.col("prev_xway").alias("xway"), F.col("amount").alias("toll")))


def write_next_history(history: DataFrame, charges: DataFrame, path: str) -> DataFrame:
    """Write the next day's history to ``path``, away from today's, and read it back.

    A rerun starts from today's history again and replaces the same table.
    """
    rolled_over(history, charges).write.mode("overwrite").parquet(path)
    return history.sparkSession.read.schema("vid bigint, day int, xway int, toll bigint").parquet(path)
