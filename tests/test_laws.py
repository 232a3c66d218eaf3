"""Laws of the job: results do not depend on row order, partitioning or repeated records."""

import os

from pyspark.sql import functions as F

from tests.conftest import data
from tests.helpers import bag
from tollway.plans.tolling import Tolling
from tollway.sources.tables import read_car_reports, read_toll_history


def test_lines_ignore_order_partitioning_and_repeats(spark):
    folder = data("sf0.001")
    reports = read_car_reports(spark, os.path.join(folder, "car_reports.parquet"))
    history = read_toll_history(spark, os.path.join(folder, "toll_history.parquet"))
    base = bag(Tolling(reports, history).result_lines().collect())
    shuffled = reports.repartition(7, F.rand(11)).union(reports.where(F.col("vid") % 3 == 0)).repartition(5)
    assert bag(Tolling(shuffled, history).result_lines().collect()) == base


def test_history_repeats_do_count(spark):
    folder = data("sf0.001")
    reports = read_car_reports(spark, os.path.join(folder, "car_reports.parquet"))
    history = read_toll_history(spark, os.path.join(folder, "toll_history.parquet"))
    once = {r["qid"]: r["expenditure"] for r in Tolling(reports, history).expenditures.collect()}
    twice = {r["qid"]: r["expenditure"] for r in Tolling(reports, history.union(history)).expenditures.collect()}
    assert once.keys() == twice.keys()
    assert all(twice[q] == 2 * once[q] for q in once)
    assert any(v > 0 for v in once.values())


def test_balances_never_fall(spark):
    folder = data("sf0.01")
    reports = read_car_reports(spark, os.path.join(folder, "car_reports.parquet"))
    rows = sorted((r["vid"], r["time"], r["balance"]) for r in Tolling(reports).balances.collect())
    for (v1, _, b1), (v2, _, b2) in zip(rows, rows[1:]):
        if v1 == v2:
            assert b2 >= b1
