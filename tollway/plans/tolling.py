"""The whole tolling job as one composed batch plan.

From the record stream and the toll history it derives every intermediate
result once; each output reuses the shared parts.  Within one action Spark's
exchange reuse computes a shared sub-plan (for example the de-duplicated valid
reports) a single time.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.functions.expressions import format_lav
from tollway.operators import accidents as A
from tollway.operators import accounts as C
from tollway.operators import reports as R
from tollway.operators import segments as G
from tollway.operators import tolls as T
from tollway.session import scratch_folder, tolling_session
from tollway.sources.csv import read_reports_csv, read_toll_history_csv
from tollway.sources.feed import bad_lines, good_records, write_feed_ingest
from tollway.sources.sinks import read_lines, write_lines
from tollway.sources.tables import read_car_reports, read_toll_history


@dataclass
class Tolling:
    """Lazily built DataFrames of the tolling job over one input.

    ``lag_minutes`` is how many minutes after the minute that produced them
    statistics and accidents take effect (1: the previous minute's tolls and
    accidents apply).

    With a ``work`` folder (on storage every executor sees), the results that
    many outputs share are written once as tables and read back: the
    de-duplicated valid reports, the accident zones and the notification rows.  Each
    output then starts from those tables instead of recomputing their
    shuffles, and the written tables cut the lineage, so a lost executor
    costs only its own tasks.

    ``tasks`` is how many tasks share a shuffle of all reports (see
    :func:`~tollway.operators.reports.shuffle_tasks`); Spark chooses if there is none.
    """

    reports: DataFrame
    history: DataFrame | None = None
    lag_minutes: int = 1
    work: str | None = None
    tasks: int | None = None

    def stage_table(self, df: DataFrame, name: str) -> DataFrame:
        """Share ``df`` between the outputs that read it.

        With a work folder it is written there as a table and read back, so
        each output starts from the table.  Without one the plan stays lazy;
        within one action Spark then reuses identical shuffle outputs.
        """
        if self.work is None:
            return df
        path = f"{self.work}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    @cached_property
    def followed(self) -> DataFrame:
        """Valid reports, each with the segment of its vehicle's report before it.

        One shuffle by vehicle and time serves the de-duplication and the order
        of each vehicle's reports.
        """
        valid = R.distinct_positions(T.bucketed(self.reports), by=("vid", T.BUCKET), tasks=self.tasks)
        return self.stage_table(T.follow_in_buckets(valid, ["seg"]), "valid_reports")

    @cached_property
    def valid(self) -> DataFrame:
        """Valid reports; from the written table with the position fields only."""
        return R.valid_reports(self.reports, self.tasks) if self.work is None else self.followed.select(*S.POSITION_COLUMNS)

    @cached_property
    def congestion(self) -> DataFrame:
        return G.congestion_tolls(self.valid, None if self.work is None else G.VEHICLE_GROUPS, self.tasks)

    @cached_property
    def stopped(self) -> DataFrame:
        return A.stopped_vehicles(self.valid)

    @cached_property
    def accidents(self) -> DataFrame:
        return A.accidents(self.stopped)

    @cached_property
    def zones(self) -> DataFrame:
        # Written, the zones are known to be few before a join with them is planned.
        return self.stage_table(A.accident_zones(self.accidents), "zones")

    @cached_property
    def alerts(self) -> DataFrame:
        return A.accident_notifications(self.valid, self.zones, self.lag_minutes)

    @cached_property
    def segment_tolls(self) -> DataFrame:
        return T.segment_tolls(self.congestion, self.zones)

    @cached_property
    def quotes(self) -> DataFrame:
        return T.toll_quotes(self.valid, self.segment_tolls)

    @cached_property
    def notification_rows(self) -> DataFrame:
        # Which reports notify does not depend on tolls, so only these are quoted.
        return self.stage_table(T.toll_quotes(T.notifying(self.followed), self.segment_tolls), "notification_rows")

    @cached_property
    def notifications(self) -> DataFrame:
        return self.notification_rows.select("vid", "time", "xway", "dir", "seg", "lane", "lav", "toll")

    @cached_property
    def charges(self) -> DataFrame:
        return T.charge_rows(T.dealt_by_vehicle(self.notification_rows)).drop(T.BUCKET)

    @cached_property
    def balance_requests(self) -> DataFrame:
        return R.balance_requests(self.reports)

    @cached_property
    def expenditure_requests(self) -> DataFrame:
        return R.expenditure_requests(self.reports)

    @cached_property
    def balances(self) -> DataFrame:
        return C.account_balances(self.balance_requests, self.charges)

    @cached_property
    def expenditures(self) -> DataFrame:
        if self.history is None:
            raise ValueError("daily expenditures need the toll history")
        return C.daily_expenditures(self.expenditure_requests, self.history)

    def result_lines(self, emit: Column | None = None) -> DataFrame:
        """The four outputs as comma-separated text lines (see :func:`result_lines`)."""
        return result_lines(self.notifications, self.alerts, self.balances, self.expenditures, emit)


def _line(*cols: Column) -> Column:
    return F.concat_ws(",", *[c.cast("string") for c in cols])


def result_lines(
    notifications: DataFrame,
    alerts: DataFrame,
    balances: DataFrame,
    expenditures: DataFrame,
    emit: Column | None = None,
) -> DataFrame:
    """Merge the four outputs into text lines tagged by output type; duplicates kept.

    * ``0,vid,time,emit,lav,toll`` per toll notification (LAV with six
      decimals, empty when null);
    * ``1,time,emit,seg`` per accident alert (the report's segment);
    * ``2,time,emit,result_time,qid,balance`` per balance answer;
    * ``3,time,emit,qid,expenditure`` per expenditure answer.

    ``emit`` defaults to the record's own ``time``, which makes the output
    repeatable.
    """
    e = emit if emit is not None else F.col("time")
    c = F.col
    tolls = notifications.select(
        _line(F.lit(0), c("vid"), c("time"), e, format_lav("lav"), c("toll")).alias("line"))
    alert_lines = alerts.select(_line(F.lit(1), c("time"), e, c("seg")).alias("line"))
    balance_lines = balances.select(
        _line(F.lit(2), c("time"), e, c("result_time"), c("qid"), c("balance")).alias("line"))
    expenditure_lines = expenditures.select(
        _line(F.lit(3), c("time"), e, c("qid"), c("expenditure")).alias("line"))
    return tolls.unionByName(alert_lines).unionByName(balance_lines).unionByName(expenditure_lines)


def run_tolling_job(
    spark: SparkSession, reports_path: str, history_path: str, output_path: str,
    work_dir: str | None = None, file_format: str = "parquet",
) -> None:
    """Read both inputs, compute every output and write the lines, replacing ``output_path``.

    With ``file_format`` ``csv`` both inputs are headerless CSV files.
    ``work_dir`` keeps the job's intermediate tables; without it they lie below
    the session's checkpoint folder and are removed at the end.
    """
    if work_dir is None:
        with scratch_folder(spark, "tolling-job-work") as folder:
            return run_tolling_job(spark, reports_path, history_path, output_path, folder, file_format)
    if file_format == "csv":
        reports, history = read_reports_csv(spark, reports_path), read_toll_history_csv(spark, history_path)
    else:
        reports, history = read_car_reports(spark, reports_path), read_toll_history(spark, history_path)
    write_lines(Tolling(reports, history, work=work_dir, tasks=R.shuffle_tasks(reports)).result_lines(), output_path)


def run_feed_job(feed: DataFrame, history: DataFrame, output_path: str) -> DataFrame:
    """The whole job from raw text lines; returns the result lines written.

    Result lines go to ``lines`` and unusable input lines to ``quarantine``
    below ``output_path``, replacing both.  No other files stay.
    """
    spark = feed.sparkSession
    with scratch_folder(spark, "feed-job-work") as work:
        parsed = write_feed_ingest(feed, f"{work}/feed")
        bad_lines(parsed).write.mode("overwrite").parquet(f"{output_path}/quarantine")
        reports = good_records(parsed).select(*S.REPORT_COLUMNS)
        job = Tolling(reports, history, work=work, tasks=R.shuffle_tasks(reports))
        write_lines(job.result_lines(), f"{output_path}/lines")
    return read_lines(spark, f"{output_path}/lines")


def write_and_read_back(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Replace the text folder's contents with ``lines`` and read the folder back."""
    write_lines(lines, output_path)
    return read_lines(spark, output_path)


def response_times(answers: dict[str, DataFrame], also: Sequence[str] = ()) -> DataFrame:
    """Check each answer's response time, ``emit`` minus ``time``, against its limit.

    ``answers`` holds outputs of the job by name, each with an ``emit`` column.
    Limits: 5 s for toll notifications, accident alerts and balances, 10 s for
    daily expenditures.  Columns: ``output, time, emit, response_time, limit``,
    those named in ``also``, and ``on_time``.
    """
    checked = [
        df.select(
            F.lit(name).alias("output"), "time", "emit", (F.col("emit") - F.col("time")).alias("response_time"),
            F.lit(S.RESPONSE_LIMITS[name]).alias("limit"), *also,
        )
        for name, df in answers.items()
    ]
    return reduce(DataFrame.unionByName, checked).withColumn("on_time", F.col("response_time") <= F.col("limit"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Batch congestion-tolling job")
    parser.add_argument("--reports", required=True, help="record table: files of 15-field records")
    parser.add_argument("--history", required=True, help="toll history: files of vid, day, xway, toll")
    parser.add_argument("--output", required=True, help="text output folder (replaced)")
    parser.add_argument("--work", help="folder for intermediate tables (default: below spark.checkpoint.dir)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="of both inputs; CSV without header")
    args = parser.parse_args(argv)
    spark = tolling_session("tolling-job")
    run_tolling_job(spark, args.reports, args.history, args.output, args.work, args.format)


if __name__ == "__main__":
    main()


RESULT_LINES_SQL = f"""WITH {T.SEGMENT_TOLLS_CTE},
balance_requests AS (SELECT time, vid, qid FROM (SELECT DISTINCT * FROM car_reports WHERE type = 2)),
balances AS (
  SELECT r.time, r.vid, r.qid,
    COALESCE((SELECT max(c.time) FROM charges c WHERE c.vid = r.vid AND c.time <= r.time), -1) AS result_time,
    COALESCE((SELECT sum(c.amount) FROM charges c WHERE c.vid = r.vid AND c.time <= r.time), 0) AS balance
  FROM balance_requests r
),
expenditure_requests AS (
  SELECT time, vid, xway, qid, day FROM (SELECT DISTINCT * FROM car_reports WHERE type = 3)
),
totals AS (SELECT vid, day, xway, COALESCE(sum(toll), 0) AS total FROM toll_history GROUP BY ALL),
expenditures AS (
  SELECT r.time, r.qid, COALESCE(t.total, 0) AS expenditure
  FROM expenditure_requests r LEFT JOIN totals t ON t.vid = r.vid AND t.day = r.day AND t.xway = r.xway
)
SELECT concat_ws(',', 0, vid, time, time, COALESCE(printf('%.6f', lav), ''), toll) AS line FROM notifications
UNION ALL SELECT concat_ws(',', 1, time, time, seg) FROM alerts
UNION ALL SELECT concat_ws(',', 2, time, time, result_time, qid, balance) FROM balances
UNION ALL SELECT concat_ws(',', 3, time, time, qid, expenditure) FROM expenditures"""
