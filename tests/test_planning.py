"""Trips, jams, speed surveys and tariffs on small made-up traffic."""

from tests.helpers import bag, report, reports_df
from tollway.operators import jams as J
from tollway.operators import speeds as SP
from tollway.operators.reports import valid_reports
from tollway.plans.tariffs import tariff_scenarios

STATISTICS = "window_end int, xway int, dir int, seg int, nov long, lav double"


def test_jams_join_what_touches(spark):
    cells = [(60, 10), (120, 9), (180, 8), (60, 30), (180, 30), (120, 50), (120, 51), (60, 52), (180, 52), (240, 53)]
    rows = [(end, 0, 0, seg, 60 + seg, 20.0 + seg / 10) for end, seg in cells]
    rows += [(60, 0, 1, 10, 51, 39.9), (60, 0, 1, 11, 50, 1.0), (60, 0, 1, 12, 99, 40.0)]
    jams = J.traffic_jams(spark.createDataFrame(rows, STATISTICS)).select(
        "dir", "first_window_end", "first_seg", "last_window_end", "min_seg", "max_seg", "n_congested", "max_nov")
    assert bag(jams.collect()) == bag([
        (0, 60, 10, 180, 8, 10, 3, 70), (0, 60, 30, 60, 30, 30, 1, 90), (0, 180, 30, 180, 30, 30, 1, 90),
        (0, 60, 52, 240, 50, 53, 5, 113), (1, 60, 10, 60, 10, 10, 1, 51)])
    assert J.traffic_jams(spark.createDataFrame([], STATISTICS)).count() == 0


def test_speed_counts_merge_into_longer_periods(spark):
    rows = [report(t, vid, spd) for t, vid, spd in ((1, 1, 10), (2, 1, 20), (3, 1, 30), (4, 1, 40), (3600, 1, 0), (3600, 2, 0))]
    rows.append(report(3600, 2, 0, pos=7))  # differs only in a field that no rule reads
    hourly = SP.hourly_speeds(reports_df(spark, rows))
    found = SP.speed_percentiles(hourly.unionByName(SP.merged_speeds(hourly)))
    assert bag(found.collect()) == bag([
        (0, 0, 0, 0, 4, 10, 20, 40), (0, 0, 0, 1, 2, 0, 0, 0), (0, 0, 0, None, 6, 0, 10, 40)])


def test_tariffs_price_the_same_charges(spark):
    # 60 vehicles crawl through segment 5 at 30 mph and go on to segment 6 a minute later.
    rows = [report(60 * minute, vid, 30, seg=5) for minute in (1, 2) for vid in range(60)] + [report(180, vid, 30, seg=6) for vid in range(60)]
    found = {(r.min_vehicles, r.max_speed): (r.n_charges, r.n_vehicles, r.revenue) for r in tariff_scenarios(reports_df(spark, rows)).collect()}
    # Nobody was quoted a toll for segment 5 on entering it: no minute came before.
    assert found == {(n, s): (0, 0, 0) for n in (25, 50, 100) for s in (20, 40, 60)}
    late = [report(120, 99, 45, seg=5), report(180, 99, 45, seg=6)]
    found = {(r.min_vehicles, r.max_speed): (r.n_charges, r.n_vehicles, r.revenue) for r in tariff_scenarios(reports_df(spark, rows + late)).collect()}
    priced = {(25, 40): (1, 1, 2 * 35**2), (25, 60): (1, 1, 2 * 35**2), (50, 40): (1, 1, 200), (50, 60): (1, 1, 200)}
    assert found == {(n, s): priced.get((n, s), (0, 0, 0)) for n in (25, 50, 100) for s in (20, 40, 60)}
