"""Hand-computed cases for every threshold and rule."""

from tests.helpers import bag, report, reports_df, request
from tollway.functions.expressions import congestion_toll
from tollway.operators import accidents as A
from tollway.operators import accounts as C
from tollway.operators import reports as R
from tollway.operators import segments as G
from tollway.operators import tolls as T
from tollway.operators.quality import expressway_load
from tollway.plans.tolling import Tolling, response_times, result_lines


def _two_minutes(spark):
    """Three vehicles near segment 33; one of them moves on, one also shows up on the other side."""
    return R.valid_reports(reports_df(spark, [
        report(5, 11, 20, seg=33), report(42, 11, 40, seg=33), report(65, 11, 55, seg=34),
        report(59, 12, 90, seg=33), report(60, 13, 0, seg=33), report(61, 13, 70, dir=1, seg=33),
    ]))


def test_vehicles_count_once_a_minute(spark):
    got = bag(G.vehicle_counts(_two_minutes(spark)).collect())
    assert got == bag([(60, 0, 0, 33, 2), (120, 0, 0, 33, 1), (120, 0, 0, 34, 1), (120, 0, 1, 33, 1)])


def test_speeds_are_averaged_by_vehicle_first(spark):
    valid = R.valid_reports(reports_df(spark, [
        report(10, 5, 20, seg=71), report(40, 5, 40, seg=71), report(130, 6, 90, seg=71)]))
    speeds = {(r["window_end"], r["vid"]): r["avg_spd"] for r in G.vehicle_mean_speeds(valid).collect()}
    assert speeds == {**{(60 * m, 5): 30.0 for m in range(1, 6)}, **{(60 * m, 6): 90.0 for m in range(3, 8)}}
    lav = {r["window_end"]: r["lav"] for r in G.latest_average_velocity(valid).collect()}
    assert lav == {60: 30.0, 120: 30.0, 180: 60.0, 240: 60.0, 300: 60.0, 360: 90.0, 420: 90.0}
    statistics = {r["window_end"]: (r["nov"], r["lav"]) for r in G.segment_statistics(valid).collect()}
    assert statistics == {60: (1, 30.0), 180: (1, 60.0)}


def test_expressway_load(spark):
    got = {(r["xway"], r["minute"]): (r["n_reports"], r["n_vehicles"], r["n_standstill"])
           for r in expressway_load(_two_minutes(spark)).collect()}
    assert got == {(0, 0): (3, 2, 0), (0, 1): (3, 2, 1)}


def test_statistics_shuffle_the_reports_once(spark):
    # One exchange deals out reports by segment and vehicle, one brings the vehicles of a segment together.
    plan = G.congestion_tolls(_two_minutes(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_exact_repeats_count_once_and_invalid_rows_are_ignored(spark):
    rows = [report(0, 1, 30), report(0, 1, 30), report(10, 1, 150), report(20, 1, 50, seg=120),
            report(30, 1, 40, lane=7), report(40, 1, 40, dir=2)]
    valid = R.position_reports(reports_df(spark, rows))
    assert valid.count() == 1


def test_congestion_toll_thresholds(spark):
    cases = [(50, 10.0, 0), (51, 39.9, 2), (51, 40.0, 0), (52, 10.0, 8), (60, 10.0, 200), (150, 5.0, 20000)]
    df = spark.createDataFrame([(n, lav) for n, lav, _ in cases], "nov long, lav double")
    got = [r[0] for r in df.select(congestion_toll("nov", "lav")).collect()]
    assert got == [t for _, _, t in cases]


def test_stopped_needs_four_distinct_times(spark):
    four = reports_df(spark, [report(t, 1, 0, seg=5) for t in (0, 30, 60, 90)])
    got = A.stopped_vehicles(R.valid_reports(four)).collect()
    assert [(r["window_end"], r["vid"], r["seg"]) for r in got] == [(120, 1, 5)]
    three = reports_df(spark, [report(t, 1, 0, seg=5) for t in (0, 30, 60)] + [report(60, 1, 0, seg=5, lane=2)])
    assert A.stopped_vehicles(R.valid_reports(three)).count() == 0


def test_accident_needs_two_vehicles_same_direction(spark):
    same = [report(t, v, 0, lane=v, seg=7) for v in (1, 2) for t in (0, 30, 60, 90)]
    job = Tolling(reports_df(spark, same))
    assert [(r["window_end"], r["seg"], r["n_stopped"]) for r in job.accidents.collect()] == [(120, 7, 2)]
    opposite = [report(t, v, 0, dir=v - 1, seg=7) for v in (1, 2) for t in (0, 30, 60, 90)]
    assert Tolling(reports_df(spark, opposite)).accidents.count() == 0
    single = [report(t, 1, 0, seg=7) for t in (0, 30, 60, 90)]
    assert Tolling(reports_df(spark, single)).accidents.count() == 0


def test_zone_is_direction_aware_and_clipped(spark):
    acc = spark.createDataFrame([(120, 0, 0, 10, 2), (120, 1, 1, 10, 2), (120, 2, 0, 2, 2), (120, 3, 1, 98, 2)],
                                "window_end int, xway int, dir int, seg int, n_stopped long")
    got = {}
    for r in A.accident_zones(acc).collect():
        got.setdefault(r["xway"], []).append(r["seg"])
    assert {k: sorted(v) for k, v in got.items()} == {0: [6, 7, 8, 9, 10], 1: [10, 11, 12, 13, 14], 2: [0, 1, 2], 3: [98, 99]}


def test_alerts_apply_in_the_minute_after_detection(spark):
    zones = spark.createDataFrame([(120, 0, 0, 9, 10)], "window_end int, xway int, dir int, seg int, accident_seg int")
    reports = R.valid_reports(reports_df(spark, [report(t, 5, 30, lane=2, seg=9) for t in (119, 120, 179, 180)]))
    got = sorted(r["time"] for r in A.accident_notifications(reports, zones).collect())
    assert got == [120, 179]


def test_overlapping_zones_alert_per_accident_and_waive_once(spark):
    zones = spark.createDataFrame([(120, 0, 0, 9, 10), (120, 0, 0, 9, 12), (90, 0, 0, 9, 10)],
                                  "window_end int, xway int, dir int, seg int, accident_seg int")
    reports = R.valid_reports(reports_df(spark, [report(130, 5, 30, seg=9)]))
    assert sorted(r["accident_seg"] for r in A.accident_notifications(reports, zones).collect()) == [10, 12]
    congestion = spark.createDataFrame([(120, 0, 0, 9, 60, 10.0, 200)],
                                       "window_end int, xway int, dir int, seg int, nov long, lav double, toll long")
    rows = T.segment_tolls(congestion, zones).collect()
    assert len(rows) == 1 and rows[0]["toll"] == 0


def test_quotes_use_the_previous_minute(spark):
    tolls = spark.createDataFrame([(60, 0, 0, 3, 60, 10.0, 8)],
                                  "window_end int, xway int, dir int, seg int, nov long, lav double, toll long")
    reports = R.valid_reports(reports_df(spark, [report(t, 9, 30, seg=3) for t in (59, 60, 119, 120)]))
    got = sorted((r["time"], r["toll"]) for r in T.toll_quotes(reports, tolls).collect())
    assert got == [(59, 0), (60, 8), (119, 8), (120, 0)]


def _quotes(spark, rows):
    return spark.createDataFrame(
        [(t, 1, 50, lane, 0, 0, seg, 30.0, toll) for t, seg, toll, lane in rows],
        "time int, vid long, spd int, lane int, xway int, dir int, seg int, lav double, toll long",
    )


def test_charging_and_exit_lane(spark):
    quotes = _quotes(spark, [(0, 1, 8, 1), (30, 1, 18, 1), (60, 2, 2, 1), (90, 3, 50, 1)])
    notes = T.notification_rows(quotes)
    assert sorted(r["time"] for r in notes.collect()) == [0, 60, 90]
    charges = T.toll_assessments(T.charge_rows(notes)).collect()
    assert sorted((r["time"], r["charged_seg"], r["amount"]) for r in charges) == [(60, 1, 8), (90, 2, 2)]
    balances = T.running_balances(T.charge_rows(notes)).collect()
    assert sorted((r["time"], r["balance"]) for r in balances) == [(60, 8), (90, 10)]

    exit_quotes = _quotes(spark, [(0, 1, 8, 1), (30, 1, 18, 1), (60, 2, 2, 1), (90, 3, 50, 4)])
    exit_notes = T.notification_rows(exit_quotes)
    assert sorted(r["time"] for r in exit_notes.collect()) == [0, 60, 90]
    assert [(r["time"], r["amount"]) for r in T.charge_rows(exit_notes).collect()] == [(60, 8)]


def test_balances_as_of_request_time(spark):
    quotes = _quotes(spark, [(0, 1, 8, 1), (30, 1, 18, 1), (60, 2, 2, 1), (90, 3, 50, 1)])
    charges = T.charge_rows(T.notification_rows(quotes))
    requests = spark.createDataFrame([(59, 1, 10), (60, 1, 11), (100, 1, 12), (100, 77, 13)],
                                     "time int, vid long, qid long")
    got = sorted((r["qid"], r["balance"], r["result_time"]) for r in C.account_balances(requests, charges).collect())
    assert got == [(10, 0, -1), (11, 8, 60), (12, 10, 90), (13, 0, -1)]


def test_daily_expenditure_sums_repeats_and_defaults_to_zero(spark):
    history = spark.createDataFrame([(1, 5, 0, 10), (1, 5, 0, 7), (1, 5, 1, 99), (1, 5, 0, None), (2, 3, 0, None)],
                                    "vid long, day int, xway int, toll int")
    reqs = R.expenditure_requests(reports_df(spark, [
        request(3, 10, 1, 1, xway=0, day=5), request(3, 10, 1, 1, xway=0, day=5),
        request(3, 11, 1, 2, xway=0, day=6), request(3, 12, 2, 3, xway=0, day=3)]))
    got = sorted((r["qid"], r["expenditure"]) for r in C.daily_expenditures(reqs, history).collect())
    assert got == [(1, 17), (2, 0), (3, 0)]
    totals = {(r["vid"], r["day"], r["xway"]): r["total"] for r in C.daily_toll_totals(history).collect()}
    assert totals == {(1, 5, 0): 17, (1, 5, 1): 99, (2, 3, 0): 0}


def test_accident_episodes_split_on_gaps(spark):
    acc = spark.createDataFrame([(w, 0, 0, 4, n) for w, n in ((30, 2), (60, 3), (90, 2), (150, 2))] + [(60, 0, 1, 4, 2)],
                                "window_end int, xway int, dir int, seg int, n_stopped long")
    got = sorted(tuple(r) for r in A.accident_episodes(acc).collect())
    assert got == [(0, 0, 4, 30, 90, 3, 3), (0, 0, 4, 150, 150, 1, 2), (0, 1, 4, 60, 60, 1, 2)]


def test_result_lines_format(spark):
    notes = spark.createDataFrame([(7, 60, None, 0), (8, 61, 39.5, 2)], "vid long, time int, lav double, toll long")
    alerts = spark.createDataFrame([(120, 9)], "time int, seg int")
    balances = spark.createDataFrame([(100, 60, 11, 8)], "time int, result_time int, qid long, balance long")
    exps = spark.createDataFrame([(10, 1, 17)], "time int, qid long, expenditure long")
    got = sorted(r["line"] for r in result_lines(notes, alerts, balances, exps).collect())
    assert got == ["0,7,60,60,,0", "0,8,61,61,39.500000,2", "1,120,120,9", "2,100,100,60,11,8", "3,10,10,1,17"]


def test_requests_keep_unknown_vehicles_and_drop_other_types(spark):
    rows = [request(2, 5, 42, 1), request(2, 5, 42, 1), request(4, 6, 42, 2), report(0, 1, 10, type=9)]
    df = reports_df(spark, rows)
    assert R.balance_requests(df).count() == 1
    assert R.expenditure_requests(df).count() == 0
    classified = {r["type"]: r["disposition"] for r in R.classify_records(df).collect()}
    assert classified == {2: "clean", 4: "dropped", 9: "junk_type"}


def test_bucket_width_does_not_change_vehicle_results(spark):
    import os

    from tests.conftest import data
    from tollway.sources.tables import read_car_reports

    job = Tolling(read_car_reports(spark, os.path.join(data("sf0.001"), "car_reports.parquet")))
    quotes = job.quotes
    results = []
    for width in (30, 600, 1 << 20):
        notes = T.notification_rows(quotes, bucket_seconds=width)
        charges = T.charge_rows(notes, bucket_seconds=width)
        results.append((bag(notes.collect()), bag(charges.collect()),
                        bag(T.running_balances(charges, bucket_seconds=width).collect())))
    assert results[0] == results[1] == results[2]
    assert sum(results[0][1].values()) > 0
