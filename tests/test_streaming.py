"""The staged stream gives the batch results over the input without its late rows.

The source table is split into several files in stored order; the stream
reads one file per micro-batch, is stopped half-way and restarted from its
checkpoints, and finally closes its open windows.
"""

import os
import shutil
from itertools import count
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data
from tests.helpers import bag, report
from tollway import schema as S
from tollway.operators import accounts as C
from tollway.operators import tolls as T
from tollway.operators.quality import drop_late_rows
from tollway.operators.reports import valid_reports
from tollway.plans.tolling import Tolling
from tollway.sources import feed as FD
from tollway.sources.tables import read_report_feed, read_toll_history
from tollway.streaming import feed as FS
from tollway.streaming import runs as RUN

DELAY = 60  # short, so that the small table has late rows to exclude
PARTS = 4


def silences(rows):
    """Where vehicles fell silent outside the exit lane, found report by report."""
    newest = max((r.time for r in rows), default=0)
    reports = {}
    for r in rows:
        known = None not in (r.vid, r.xway, r.spd, r.lane, r.dir, r.seg)
        if r.type == 0 and known and r.spd <= 100 and r.lane <= 4 and r.dir <= 1 and r.seg <= 99:
            reports.setdefault(r.vid, []).append((r.time, r.xway, r.dir, r.seg, r.lane, r.spd))
    found = []
    for vid, own in reports.items():
        own.sort()
        for now, after in zip(own, [*own[1:], (1 << 40,)]):
            if after[0] > now[0] + 120 and newest > now[0] + 120 and now[4] != 4:
                found.append((vid, *now[:5]))
    return found


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("stream"))
    table = pq.read_table(os.path.join(data("sf0.001"), "car_reports.parquet"))
    parts = os.path.join(base, "parts")
    os.makedirs(parts)
    step = -(-table.num_rows // PARTS)
    for i in range(PARTS):
        pq.write_table(table.slice(i * step, step), os.path.join(parts, f"part-{i}.parquet"))
    source = os.path.join(base, "source")
    os.makedirs(source)
    work = os.path.join(base, "work")
    history = read_toll_history(spark, os.path.join(data("sf0.001"), "toll_history.parquet"))

    def feed(i):
        shutil.copy(os.path.join(parts, f"part-{i}.parquet"), os.path.join(source, f"part-{i}.parquet"))

    for i in range(2):
        feed(i)
    RUN.admit(spark, source, work, DELAY, max_files_per_trigger=1, history=history, with_horizon=True)
    for name in RUN.W.WINDOWED:
        RUN.run_windowed(spark, work, name, DELAY)
    RUN.run_expenditure_answers(spark, work, history, DELAY)
    RUN.run_accident_alerts(spark, work, DELAY)
    for i in range(2, PARTS):
        feed(i)
    RUN.admit(spark, source, work, DELAY, max_files_per_trigger=1, history=history, with_horizon=True)
    RUN.end_of_input(spark, work, DELAY, with_horizon=True, history=history)
    # Closing twice changes nothing.
    RUN.end_of_input(spark, work, DELAY, with_horizon=True, history=history)
    batch_input = drop_late_rows(spark.read.schema(S.REPORT_SCHEMA).parquet(parts), DELAY)
    return {"work": work, "job": Tolling(batch_input, history), "history": history}


def test_stream_static_expenditures_equal_batch(spark, staged):
    got = RUN.run_expenditure_answers(spark, staged["work"], staged["history"], DELAY).drop("batch")
    assert bag(got.collect()) == bag(staged["job"].expenditures.collect())


def test_late_rows_are_excluded_not_lost(spark, staged):
    late = spark.read.parquet(f"{staged['work']}/staging/late")
    admitted = spark.read.parquet(f"{staged['work']}/staging/rows").where("type <> -1")
    assert late.count() > 0
    assert late.count() + admitted.count() == spark.read.parquet(os.path.join(data("sf0.001"), "car_reports.parquet")).count()


def test_feed_stream_equals_batch_parse(spark, tmp_path):
    path = os.path.join(data("sf0.001"), "report_feed.parquet")
    work = str(tmp_path / "feed")
    FS.run_feed_stream(spark, path, work)
    FS.run_feed_stream(spark, path, work)  # a restart finds nothing new
    parsed = FD.parse_feed(read_report_feed(spark, path))
    assert bag(FS.feed_good_rows(spark, work).collect()) == bag(FD.good_records(parsed).collect())
    assert bag(FS.feed_quarantine(spark, work).collect()) == bag(FD.bad_lines(parsed).collect())


def test_history_totals_are_reused(spark, staged):
    totals = spark.read.parquet(f"{staged['work']}/horizon/_history_totals")
    assert bag(totals.collect()) == bag(C.daily_toll_totals(staged["history"]).collect())


def _write(folder, name, rows, age):
    """One source file, written ``age`` seconds after a fixed moment."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    columns = list(zip(*rows))
    types = [pa.int64() if c in S.LONG_REPORT_COLUMNS else pa.int32() for c in S.REPORT_COLUMNS]
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=list(S.REPORT_COLUMNS)), path)
    os.utime(path, (1_700_000_000 + age, 1_700_000_000 + age))


def test_the_limit_on_files_holds_for_a_table_that_spark_wrote(spark, scratch):
    reports = spark.read.schema(S.REPORT_SCHEMA).parquet(os.path.join(data("sf0.001"), "car_reports.parquet"))
    source, work, sizes = f"{scratch}/source", f"{scratch}/work", []
    reports.repartition(12).write.parquet(source)
    RUN.admit(spark, source, work, DELAY, max_files_per_trigger=1, each_batch=lambda: sizes.append(1))
    assert len(sizes) == 12
    on_time = drop_late_rows(spark.read.schema(S.REPORT_SCHEMA).parquet(source), DELAY)
    admitted = spark.read.parquet(f"{work}/staging/rows").select(*S.REPORT_COLUMNS)
    assert bag(admitted.collect()) == bag(on_time.collect())
    assert spark.read.parquet(f"{work}/staging/maxes").count() == 12


def test_a_vehicle_falls_silent(spark, scratch):
    source, work = f"{scratch}/source", f"{scratch}/work"
    alerts = lambda: RUN.run_windowed(spark, work, "silent_vehicles", DELAY)
    rows = [report(t, 1, 50) for t in (30, 150, 300)] + [report(100, 2, 50, lane=4), report(100, 3, 0), report(220, 3, 0), report(299, 4, 9)]
    _write(source, "a.parquet", sorted(rows, key=lambda r: r[1]), 0)
    RUN.admit(spark, source, work, DELAY, each_batch=alerts)
    assert alerts().count() == 0  # nothing is certain yet
    _write(source, "b.parquet", [report(t, 5, 50) for t in (360, 420)], 1)
    RUN.admit(spark, source, work, DELAY, each_batch=alerts)
    assert bag(alerts().collect()) == bag([(1, 150, 0, 0, 0, 1), (3, 220, 0, 0, 0, 1)])  # raised before the end
    RUN.end_of_input(spark, work, DELAY)
    assert bag(alerts().collect()) == bag([(1, 150, 0, 0, 0, 1), (3, 220, 0, 0, 0, 1), (4, 299, 0, 0, 0, 1)])


def test_answers_of_a_micro_batch_share_one_clock_reading(spark, scratch, monkeypatch):
    readings = count(1000, 7)
    clock = SimpleNamespace(time=lambda: next(readings))  # seven seconds from each reading to the next
    for module in ("admission", "horizon"):
        monkeypatch.setattr(f"tollway.streaming.{module}.time", clock)
    source, work = f"{scratch}/source", f"{scratch}/work"
    _write(source, "a.parquet", [report(30, 1, 50, seg=1), report(40, 2, 50, seg=1), report(400, 1, 50, seg=2)], 0)
    _write(source, "b.parquet", [report(800, 1, 50, seg=3)], 1)
    RUN.admit(spark, source, work, DELAY, max_files_per_trigger=1, with_horizon=True)
    RUN.end_of_input(spark, work, DELAY, with_horizon=True)
    got = RUN.horizon_stage(work, DELAY).response_times(spark).select("time", "emit", "wall_emit").collect()
    assert sorted(map(tuple, got)) == [(30, 400, 7), (40, 400, 7), (400, 800, 21), (800, 800, 28)]
