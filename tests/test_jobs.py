"""Incremental accounts, sinks, CSV readers, feed parsing and plan shapes."""

import os
import re

from tests.conftest import data
from tests.helpers import bag
from tollway import schema as S
from tollway.operators.reports import valid_reports
from tollway.plans import accounts_upsert as U
from tollway.plans.account_table import ACCOUNT_SCHEMA, AccountTable
from tollway.plans.tolling import Tolling, run_tolling_job
from tollway.sources import csv as CSV
from tollway.sources import feed as FD
from tollway.sources.sinks import read_lines, write_lines
from tollway.sources.tables import read_car_reports, read_toll_history


def test_remerging_an_hour_changes_nothing(spark, scratch):
    reports = read_car_reports(spark, os.path.join(data("sf0.001"), "car_reports.parquet"))
    staged = U.stage_valid_by_hour(Tolling(reports).valid, scratch)
    hours, table = U.hours_present(staged), AccountTable(f"{scratch}/accounts")
    assert len(hours) >= 2
    for step, hour in enumerate(hours, 1):
        U.upsert_hour(staged, table, hour, step)
    before = bag(table.read(spark, len(hours)).collect())
    U.upsert_hour(staged, table, hours[-1], len(hours))
    assert bag(table.read(spark, len(hours)).collect()) == before


def test_account_table_keeps_changes(spark, scratch):
    table, accounts = AccountTable(scratch), {}
    for step in range(1, 12):
        changed = {vid: (step, step, step, 5, 0) for vid in (range(50) if step == 1 else (step, 100 + step))}
        accounts |= changed
        table.write(step, spark.createDataFrame([(k, *v) for k, v in changed.items()], ACCOUNT_SCHEMA))
        assert {r[0]: tuple(r[1:]) for r in table.read(spark, step).collect()} == accounts
        rows = spark.read.parquet(table.step_path(step)).count()
        assert rows == 2 if step % 2 and step > 1 else rows <= 50 + 2 * step
    some = spark.createDataFrame([(3,), (111,), (999,)], "vid long")
    assert {r.vid: r.balance for r in table.read(spark, 11, some).collect()} == {3: 3, 111: 11}
    assert table.read(spark, 0).count() == 0 and len(table.steps_to_read(1023)) == 10


def test_hourly_accounts_equal_one_run(spark, scratch):
    reports = read_car_reports(spark, os.path.join(data("odd"), "car_reports.parquet"))
    job = Tolling(reports)
    final = U.upsert_all_hours(spark, reports, scratch)
    whole = U.advance_accounts(job.valid, None, None, 1 << 30).accounts
    assert bag(final.collect()) == bag(whole.collect())


def test_result_sink_replaces_output(spark, scratch):
    lines = spark.createDataFrame([("0,1,2,2,,0",), ("0,1,2,2,,0",), ("3,10,10,5,17",)], "line string")
    write_lines(lines, scratch)
    write_lines(lines, scratch)
    assert bag(read_lines(spark, scratch).collect()) == bag(lines.collect())


def test_tolling_job_entry_point_writes_text(spark, scratch):
    folder = data("sf0.001")
    run_tolling_job(spark, os.path.join(folder, "car_reports.parquet"), os.path.join(folder, "toll_history.parquet"), scratch)
    written = read_lines(spark, scratch)
    job = Tolling(read_car_reports(spark, os.path.join(folder, "car_reports.parquet")),
                  read_toll_history(spark, os.path.join(folder, "toll_history.parquet")))
    assert bag(written.collect()) == bag(job.result_lines().collect())
    # Each distinct request gets exactly one answer line.
    n_requests = job.balance_requests.count() + job.expenditure_requests.count()
    assert written.where("line LIKE '2,%' OR line LIKE '3,%'").count() == n_requests


def test_csv_round_trip(spark, scratch):
    reports = read_car_reports(spark, os.path.join(data("odd"), "car_reports.parquet"))
    CSV.write_reports_csv(reports, scratch)
    back = CSV.read_reports_csv(spark, scratch)
    assert bag(back.collect()) == bag(reports.collect())
    history = read_toll_history(spark, os.path.join(data("sf0.001"), "toll_history.parquet"))
    hpath = os.path.join(scratch, "history")
    history.write.mode("overwrite").csv(hpath)
    assert bag(CSV.read_toll_history_csv(spark, hpath).collect()) == bag(history.collect())


def test_feed_line_rules(spark):
    good = "0,1,2,3,4,1,0,5,26400,-1,-1,-1,-1,-1,-1"
    # Made-up feed lines for the test, one per rule.
    lines = [
        (1, f"  {good}\r"), (2, "\t"), (3, good.replace(",", ";")), (4, good + ",7"),
        (5, "﻿" + good), (6, good.replace("26400", "26400.5")), (7, good.replace("26400", "")),
        (8, good.replace("1,2,3", "1,99999999999999999999,3")), (9, good.replace(",5,", ",٥,")),
        (10, good.replace(",5,", ", 5\t,")), (11, good.replace("0,1,2", "0,1,9223372036854775807")),
        (12, good.replace("0,1,2", "0,2147483648,2")), (13, good.replace("0,1,2", "-0,1,2")),
    ]
    feed = spark.createDataFrame([(n, "f", line) for n, line in lines], S.FEED_SCHEMA)
    parsed = {r["line_no"]: r["status"] for r in FD.parse_feed(feed).collect()}
    assert parsed == {1: "good", 2: "blank", 3: "bad", 4: "bad", 5: "bad", 6: "bad", 7: "bad", 8: "bad",
                      9: "bad", 10: "good", 11: "good", 12: "bad", 13: "good"}
    counts = FD.feed_counts(FD.parse_feed(feed)).first()
    assert (counts["good"], counts["bad"], counts["blank"]) == (4, 8, 1)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_in_the_jvm(spark):
    folder = data("sf0.001")
    job = Tolling(read_car_reports(spark, os.path.join(folder, "car_reports.parquet")),
                  read_toll_history(spark, os.path.join(folder, "toll_history.parquet")))
    for df in (job.result_lines(), job.congestion, job.charges):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_valid_reports_are_shared(spark):
    reports = read_car_reports(spark, os.path.join(data("sf0.001"), "car_reports.parquet"))
    assert valid_reports(reports).columns == list(S.REPORT_COLUMNS)


def test_command_lines(spark, scratch):
    from tollway.plans import tolling
    from tollway.streaming import runs

    folder = data("sf0.001")
    reports = os.path.join(folder, "car_reports.parquet")
    history = os.path.join(folder, "toll_history.parquet")
    out = os.path.join(scratch, "lines")
    tolling.main(["--reports", reports, "--history", history, "--output", out, "--work", os.path.join(scratch, "w")])
    batch = bag(read_lines(spark, out).collect())
    stream_work = os.path.join(scratch, "stream")
    runs.main(["--reports", reports, "--history", history, "--work", stream_work, "--close"])
    streamed = bag(spark.read.text(os.path.join(stream_work, "horizon", "lines")).select("value").collect())
    assert batch == streamed and sum(batch.values()) > 0
    # The same inputs as headerless CSV files.
    csv = {name: os.path.join(scratch, f"{name}-csv") for name in ("reports", "history")}
    CSV.write_reports_csv(read_car_reports(spark, reports).coalesce(1), csv["reports"])
    read_toll_history(spark, history).write.csv(csv["history"])
    inputs = ["--reports", csv["reports"], "--history", csv["history"], "--format", "csv"]
    tolling.main([*inputs, "--output", out, "--work", os.path.join(scratch, "w2")])
    assert bag(read_lines(spark, out).collect()) == batch
    runs.main([*inputs, "--work", os.path.join(scratch, "stream2"), "--close"])
    assert bag(spark.read.text(os.path.join(scratch, "stream2", "horizon", "lines")).select("value").collect()) == batch
