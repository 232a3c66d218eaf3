"""What the plans do with every report, seen in the physical plan."""

import pytest

from tests.helpers import bag, report, reports_df
from tollway.operators import reports as R
from tollway.operators import segments as G
from tollway.operators.reports import valid_reports
from tollway.plans.tolling import Tolling


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("result", [G.segment_statistics, G.latest_average_velocity, G.congestion_tolls])
def test_vehicles_are_summed_before_windows_fan_out(spark, result):
    lines = plan(result(valid_reports(reports_df(spark, [report(0, 1, 50)])))).splitlines()
    fanned = [line for line in lines if "Generate " in line]
    assert fanned and not any("vid#" in line for line in fanned)


def test_one_shuffle_removes_repeats_and_orders_the_reports_of_vehicles(spark):
    job = Tolling(reports_df(spark, [report(0, 1, 50)]))
    assert plan(job.followed).count("Exchange ") == 1


def test_groups_of_vehicles_do_not_change_statistics(spark):
    rows = [report(30 * i + vid % 7, vid, vid + i % 9, seg=i // 5) for i in range(20) for vid in range(25)]
    valid = valid_reports(reports_df(spark, rows))
    assert bag(G.congestion_tolls(valid, groups=3).collect()) == bag(G.congestion_tolls(valid).collect())


def test_a_task_holds_a_bounded_number_of_reports(spark, monkeypatch):
    monkeypatch.setattr(R, "TASK_REPORTS", 10)
    reports = reports_df(spark, [report(30 * i, vid, 50) for i in range(10) for vid in range(9)])
    tasks = R.shuffle_tasks(reports)
    job = Tolling(reports, tasks=tasks)
    assert tasks == 9 and job.valid.rdd.getNumPartitions() == job.followed.rdd.getNumPartitions() == 9
    # The statistics use the reports as they are dealt out.
    assert plan(G.latest_average_velocity(job.valid, tasks)).count("Exchange ") == 2
    assert bag(job.congestion.collect()) == bag(Tolling(reports).congestion.collect())
