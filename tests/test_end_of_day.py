import os

from tests.conftest import data
from tests.helpers import bag, report, reports_df
from tollway import schema as S
from tollway.operators import accidents as A
from tollway.operators import tolls as T
from tollway.operators.quality import late_rows
from tollway.operators.travel import travel_time_estimates
from tollway.plans import end_of_day as E
from tollway.plans.accounts_upsert import upsert_all_hours
from tollway.plans.tolling import Tolling, run_feed_job
from tollway.operators.reports import write_clean_reports
from tollway.sources.feed import bad_lines, good_records, write_feed_ingest
from tollway.sources.tables import read_car_reports


def test_travel_times(spark):
    ask = lambda qid, xway, a, b, tod: (4, 9, 1, -1, xway, -1, -1, -1, -1, qid, a, b, 2, tod, -1)
    reports = reports_df(spark, [
        ask(1, 0, 10, 11, 61), ask(1, 0, 10, 11, 61), ask(2, 0, 11, 10, 61), ask(3, 0, 10, 12, 61),
        ask(4, None, 10, 11, 61), ask(5, 0, 10, 11, 0), ask(6, 0, 11, 11, 120), ask(7, 0, 99, 2_000_000_000, 61), report(1, 1, 5),
    ])
    rows = [(0, 0, 10, 60), (0, 0, 11, 20), (0, 0, 11, 40), (0, 0, 11, 0), (0, 0, 11, None), (0, 1, 10, 36), (0, 1, 11, 36)]
    speeds = spark.createDataFrame([(i, x, d, s, 1, 2, 1, v) for i, (x, d, s, v) in enumerate(rows)], S.SPEED_HISTORY_SCHEMA)
    got = {r["qid"]: r["travel_time"] for r in travel_time_estimates(reports, speeds).collect()}
    assert got == {1: 180.0, 2: 200.0, 3: None, 4: None, 5: None, 6: 120.0, 7: None}


def test_history_grows_a_day_older(spark, scratch):
    history = spark.createDataFrame([(7, 1, 0, 10), (7, 69, 0, 5), (7, 68, 0, None), (7, 0, 0, 3)], S.TOLL_HISTORY_SCHEMA)
    charges = spark.createDataFrame([(7, 0, 8), (7, 0, 8)], "vid long, prev_xway int, amount long")
    want = bag([(7, 2, 0, 10), (7, 69, 0, None), (7, 1, 0, 8), (7, 1, 0, 8)])
    for _ in range(2):  # a rerun changes nothing
        assert bag(E.write_next_history(history, charges, scratch).collect()) == want


def test_settlement_counts_late_reports(spark, scratch):
    """Late reports move a vehicle on, and so add a charge."""
    reports = read_car_reports(spark, os.path.join(data("sf0.001"), "car_reports.parquet"))
    got = E.account_settlement(reports, scratch, delay=60).collect()
    on_time = late_rows(reports, 60).where("NOT late").select(*S.REPORT_COLUMNS)
    sums = [{r["vid"]: r["s"] for r in Tolling(x).charges.groupBy("vid").agg({"amount": "sum"}).toDF("vid", "s").collect()} for x in (on_time, reports)]
    vids = {r["vid"] for r in Tolling(reports).valid.select("vid").distinct().collect()}
    assert bag(got) == bag([(v, sums[0].get(v, 0), sums[1].get(v, 0), sums[1].get(v, 0) - sums[0].get(v, 0)) for v in vids])


def test_settlement_shuffles_all_reports_once(spark, scratch):
    """A report is on time if one of its copies is, and both runs start from the same written reports."""
    rows = [report(10, 1, 50, seg=1), report(40, 1, 50, seg=2), report(900, 2, 50), report(40, 1, 50, seg=2), report(70, 1, 50, seg=3)]
    reports_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/reports")
    got = E.account_settlement(read_car_reports(spark, f"{scratch}/reports"), f"{scratch}/work", delay=60).collect()
    assert bag(got) == bag([(1, 0, 0, 0), (2, 0, 0, 0)])
    written = spark.read.parquet(f"{scratch}/work/valid_reports").groupBy("run").count().collect()
    assert bag(written) == bag([(0, 4), (1, 3)])
    assert not os.path.exists(f"{scratch}/work/on-time/valid_reports")


def test_hours_are_merged_without_a_shuffle_of_all_reports(spark, scratch):
    """Repeated reports are staged as they are, and count once in the accounts."""
    rows = [report(10, 1, 50, seg=1), report(40, 1, 50, seg=2), report(3700, 1, 50, seg=3), report(3700, 2, 50)]
    once = upsert_all_hours(spark, reports_df(spark, rows), f"{scratch}/once").collect()
    twice = upsert_all_hours(spark, reports_df(spark, rows + rows), f"{scratch}/twice").collect()
    assert bag(once) == bag(twice) and len(once) == 2
    assert spark.read.parquet(f"{scratch}/twice/_valid").count() == 8


def test_feed_job_leaves_only_its_results(spark, scratch):
    ride = [f"0,{t},1,50,0,1,0,{seg},-1,-1,-1,-1,-1,-1,-1" for t, seg in ((10, 3), (40, 4))]
    # Made-up feed lines, one of them unreadable.
    lines = [ride[0] + "\r", ride[0], ride[1], "2,50,1,-1,-1,-1,-1,-1,-1,9,-1,-1,-1,-1,-1", "0;bad", ""]
    feed = spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], S.FEED_SCHEMA)
    got = run_feed_job(feed, spark.createDataFrame([], S.TOLL_HISTORY_SCHEMA), scratch)
    assert sorted(r["line"] for r in got.collect()) == ["0,1,10,10,,0", "0,1,40,40,,0", "2,50,50,40,9,0"]
    assert [r["line_no"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [4]


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], S.REPORT_SCHEMA)
    assert upsert_all_hours(spark, none, f"{scratch}/accounts").count() == 0
    assert write_clean_reports(none, f"{scratch}/clean").count() == 0
    parsed = write_feed_ingest(spark.createDataFrame([], S.FEED_SCHEMA), f"{scratch}/feed")
    assert good_records(parsed).count() == 0 and bad_lines(parsed).count() == 0


def test_quarantine_holds_the_reasons(spark, scratch):
    rows = [report(1, 1, 50), report(1, 1, 50), report(2, 1, 500), report(3, 1, None), report(4, 1, 5, type=9)]
    assert write_clean_reports(reports_df(spark, rows), scratch).count() == 1
    written = spark.read.parquet(scratch).groupBy("disposition").count().collect()
    assert bag(written) == bag([("clean", 1), ("out_of_range", 1), ("null_field", 1), ("junk_type", 1)])


def test_summaries_of_charges_and_alerts(spark):
    charges = spark.createDataFrame([(0, 0, 5, 8), (0, 0, 5, 0), (0, 0, 5, 2), (0, 1, 6, 0)], "prev_xway int, prev_dir int, charged_seg int, amount long")
    assert bag(T.toll_revenue(charges).collect()) == bag([(0, 0, 5, 2, 10), (0, 1, 6, 0, 0)])
    alerts = spark.createDataFrame([(60, 1), (90, 1), (90, 2), (120, 2)], "time int, vid long").selectExpr("*", "0 xway", "1 dir", "9 seg", "8 accident_seg")
    assert bag(A.accident_exposure(alerts).collect()) == bag([(0, 1, 8, 1, 2, 3), (0, 1, 8, 2, 1, 1)])


def test_trip_summary(spark):
    job = Tolling(reports_df(spark, [report(0, 1, 50, seg=1), report(30, 1, 50, seg=2), report(30, 1, 50, seg=2), report(60, 1, 50, seg=2, lane=4), report(5, 2, 50)]))
    got = T.vehicle_trips(job.quotes, job.notification_rows, job.charges).collect()
    assert bag(got) == bag([(1, 0, 60, 3, 2, 0, True), (2, 5, 5, 1, 1, 0, False)])
