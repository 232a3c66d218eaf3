"""Data-quality and dashboard queries against brute-force computations in pandas."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.conftest import data
from tollway.operators.quality import approx_distinct_vehicles, flag_late, late_rows, report_quality
from tollway.operators.reports import valid_reports
from tollway.sources.tables import read_car_reports


def _valid_mask(t):
    return ((t["type"] == 0) & t["time"].notna() & t["vid"].notna() & t["xway"].notna()
            & t["spd"].between(0, 100) & t["lane"].between(0, 4) & t["dir"].between(0, 1) & t["seg"].between(0, 99))


NULL_KEY = -999_999  # stands for a null xway while grouping in pandas


def _brute_quality(path, threshold=60):
    t = pq.read_table(path).to_pandas()
    times = t["time"].to_numpy()
    prior = np.maximum.accumulate(np.concatenate([[np.iinfo(np.int64).min // 2], times[:-1]]))
    late = times < prior - threshold
    key = t["xway"].fillna(NULL_KEY).astype("int64")
    out = {}
    for k, g in pd.DataFrame({"key": key, "late": late}).groupby("key"):
        out[k] = [len(g), 0, 0, 0, int(g["late"].sum())]
    distinct = t.drop_duplicates()
    dkey = distinct["xway"].fillna(NULL_KEY).astype("int64")
    for k, g in distinct.groupby(dkey):
        row = out[k]
        row[1] = row[0] - len(g)
        row[2] = int(((g["type"] == 0) & ~_valid_mask(g)).sum())
        row[3] = int((~g["type"].isin([0, 2, 3, 4])).sum())
    return {(None if k == NULL_KEY else int(k)): tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_quality_matches_brute_force(spark, folder):
    path = os.path.join(data(folder), "car_reports.parquet")
    got = {r["xway"]: (r["rows"], r["repeats"], r["invalid"], r["junk_types"], r["late"])
           for r in report_quality(read_car_reports(spark, path)).collect()}
    assert got == _brute_quality(path)


def test_late_scan_is_independent_of_chunk_size(spark):
    path = os.path.join(data("odd"), "car_reports.parquet")
    rows = read_car_reports(spark, path).select("*", "_metadata.file_path", "_metadata.row_index")
    rows = rows.withColumnRenamed("file_path", "src_file").withColumnRenamed("row_index", "src_row")
    small = {r["src_row"] for r in flag_late(rows, 300, chunk_rows=1000).where("late").select("src_row").collect()}
    whole = {r["src_row"] for r in flag_late(rows, 300).where("late").select("src_row").collect()}
    assert small == whole and len(small) > 0


def test_late_rows_are_found_inside_and_across_chunks(spark):
    times = [0, 50, 400, 90, 101, None, 99, 900, 599, 600, 601, 350, 1000, 699, 700, 20]
    rows = [("a" if i < 9 else "b", i if i < 9 else i - 9, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "src_file string, src_row long, time int")
    for first in (None, 450):
        expected = {(f, r) for i, (f, r, t) in enumerate(rows) if t is not None and t < max(
            [x for x in times[:i] if x is not None] + [first or 0]) - 300}
        for size in (2, 4, 100):
            got = flag_late(df, 300, initial_max=first, chunk_rows=size)
            assert got.count() == len(rows) and {(r.src_file, r.src_row) for r in got.where("late").collect()} == expected


def test_rows_are_judged_where_they_are_read(spark):
    rows = late_rows(read_car_reports(spark, os.path.join(data("odd"), "car_reports.parquet")), 300)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    settled = plan.split("Union")[1].split("BroadcastExchange")[0]
    assert "FileScan" in settled and "Exchange" not in settled and "Sort" not in settled


def test_approx_ignores_repeats(spark):
    path = os.path.join(data("odd"), "car_reports.parquet")
    df = read_car_reports(spark, path)
    a = {tuple(r) for r in approx_distinct_vehicles(df.where("type = 0 AND spd BETWEEN 0 AND 100")).collect()}
    b = {tuple(r) for r in approx_distinct_vehicles(df.where("type = 0 AND spd BETWEEN 0 AND 100").union(df.where("type = 0 AND spd BETWEEN 0 AND 100"))).collect()}
    assert a == b
