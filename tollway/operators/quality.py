"""Traffic load, data quality and dashboard estimates over the record stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.functions.expressions import floor_div, is_valid_report, minute_of
from tollway.operators.reports import VALID_REPORTS_CTE
from tollway.sources.tables import with_stored_order

# Rows per chunk of the stored-order scan used to find late rows.
LATE_SCAN_CHUNK_ROWS = 1 << 20


def expressway_load(valid: DataFrame) -> DataFrame:
    """Per expressway and minute: distinct valid reports, vehicles and standstill reports.

    Counts are partially aggregated before the shuffle; the distinct vehicle
    count is planned as a two-level aggregation keyed by ``vid`` first, so a
    busy expressway does not end up in one task.
    """
    return valid.groupBy("xway", minute_of("time").alias("minute")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct("vid").alias("n_vehicles"),
        F.count_if(F.col("spd") == 0).cast("long").alias("n_standstill"),
    )


EXPRESSWAY_LOAD_SQL = f"""WITH {VALID_REPORTS_CTE}
SELECT xway, CAST(time // 60 AS INTEGER) AS minute, CAST(count(*) AS BIGINT) AS n_reports,
       CAST(count(DISTINCT vid) AS BIGINT) AS n_vehicles,
       CAST(count(*) FILTER (WHERE spd = 0) AS BIGINT) AS n_standstill
FROM valid GROUP BY ALL"""


def approx_distinct_vehicles(valid_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles per expressway and hour (HyperLogLog++).

    For dashboards, never for tolling.  Repeated rows do not change a set of
    vehicles, so the input need not be de-duplicated: pass valid rows with
    or without repeats.  The sketch merges map-side, so only one small sketch
    per group and task crosses the shuffle.
    """
    return valid_rows.groupBy("xway", floor_div("time", 3600).alias("hour")).agg(
        F.approx_count_distinct("vid", rsd=rsd).alias("approx_vehicles")
    )


def first_rows_of_times(rows: DataFrame, chunk_rows: int = LATE_SCAN_CHUNK_ROWS) -> DataFrame:
    """The first row of each time in every ``chunk_rows`` consecutive rows: ``src_file, chunk, time, src_row``."""
    return rows.groupBy("src_file", _chunk(chunk_rows).alias("chunk"), "time").agg(F.min("src_row").alias("src_row"))


def _chunk(chunk_rows: int) -> Column:
    return F.floor(F.col("src_row") / F.lit(chunk_rows))


def flag_late(rows: DataFrame, threshold: int, initial_max: int | None = None,
              chunk_rows: int = LATE_SCAN_CHUNK_ROWS, firsts: DataFrame | None = None) -> DataFrame:
    """Flag rows whose time is more than ``threshold`` below the newest earlier row.

    ``rows`` carries its stored order in ``src_file`` and ``src_row``.  A row
    is late when ``time < max(time of all rows stored before it) - threshold``;
    ``initial_max`` is the newest time of rows stored before all of ``rows``
    (for example earlier micro-batches of a stream).  With ``firsts``, the stored
    result of :func:`first_rows_of_times` over a whole input, ``rows`` may be a part of it.

    The running maximum over the stored order is a prefix scan, computed in
    parallel: rows are cut into chunks of ``chunk_rows`` consecutive rows.  The
    newest time of each chunk and of all chunks before it make a table of one row
    per chunk, small at any scale.  It settles nearly every row where the row is read.
    Only rows that are late or not by their place inside the chunk are shuffled, to be
    put in order with the first row of each time there.  Returns the input columns
    plus ``late``.
    """
    firsts = first_rows_of_times(rows, chunk_rows) if firsts is None else firsts
    earlier = Window.orderBy("src_file", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    bounds = firsts.groupBy("src_file", "chunk").agg(F.max("time").alias("chunk_max")).select(
        "src_file", "chunk", "chunk_max",
        F.greatest(F.lit(initial_max).cast("int"), F.max("chunk_max").over(earlier)).alias("before_chunk"))
    placed = rows.withColumn("chunk", _chunk(chunk_rows)).join(F.broadcast(bounds), on=["src_file", "chunk"], how="inner")

    def older_than(newest: str) -> Column:
        return F.coalesce(F.col("time") < F.col(newest) - F.lit(threshold), F.lit(False))

    undecided = ~older_than("before_chunk") & older_than("chunk_max")
    settled = placed.where(~undecided).select(*rows.columns, older_than("before_chunk").alias("late"))
    in_chunk = Window.partitionBy("src_file", "chunk").orderBy("src_row").rowsBetween(Window.unboundedPreceding, -1)
    in_order = (
        placed.where(undecided).select(*rows.columns, "chunk", F.lit(True).alias("undecided"))
        .unionByName(firsts.select("src_file", "chunk", "time", "src_row"), allowMissingColumns=True)
        .withColumn("newest", F.max("time").over(in_chunk))
    )
    return settled.unionByName(in_order.where("undecided").select(*rows.columns, older_than("newest").alias("late")))


def late_rows(reports: DataFrame, threshold: int, chunk_rows: int = LATE_SCAN_CHUNK_ROWS) -> DataFrame:
    """:func:`flag_late` over a Parquet table in its stored order.

    Returns the input columns plus ``src_file``, ``src_row`` and ``late``.
    """
    return flag_late(with_stored_order(reports), threshold, chunk_rows=chunk_rows)


def _invalid_report() -> Column:
    return (F.col("type") == S.POSITION_REPORT) & ~is_valid_report()


def report_quality(reports: DataFrame, late_threshold: int = 60) -> DataFrame:
    """Per stored ``xway`` (null and -1 included): rows, repeats, invalid, junk types, late.

    * ``repeats``: rows minus distinct rows;
    * ``invalid``: distinct type 0 rows that are not valid reports;
    * ``junk_types``: distinct rows of a type other than 0, 2, 3 or 4;
    * ``late``: rows more than ``late_threshold`` seconds older than the
      newest row stored before them.
    """
    flagged = late_rows(reports, late_threshold)
    per_row = flagged.groupBy("xway").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("late").cast("long").alias("late")
    )
    per_distinct = reports.dropDuplicates().groupBy("xway").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(_invalid_report()).cast("long").alias("invalid"),
        F.count_if(~F.col("type").isin(0, 2, 3, 4)).cast("long").alias("junk_types"),
    )
    joined = per_row.alias("r").join(
        per_distinct.alias("d"), F.col("r.xway").eqNullSafe(F.col("d.xway")), "inner"
    )
    return joined.select(
        F.col("r.xway").alias("xway"),
        F.col("rows"),
        (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
        F.col("invalid"),
        F.col("junk_types"),
        F.col("late"),
    )


def drop_late_rows(reports: DataFrame, threshold: int) -> DataFrame:
    """The record table without its late rows, in the original columns."""
    return late_rows(reports, threshold).where(~F.col("late")).select(*reports.columns)
