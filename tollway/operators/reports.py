"""Selections from the mixed record stream.

Every rule downstream reads *valid reports*: the distinct type 0 rows whose
seven position fields are present and in range.  Exact repeated rows count
once, so the selection de-duplicates on all 15 fields; two different reports
of one vehicle at one time both stay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.functions.expressions import is_valid_report, valid_report_condition

# DuckDB form of the valid-report selection, shared by the reference SQL of
# every query that reads valid reports.
VALID_REPORTS_CTE = """valid AS (
  SELECT DISTINCT * FROM car_reports
  WHERE type = 0 AND time IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL
    AND spd BETWEEN 0 AND 100 AND lane BETWEEN 0 AND 4
    AND dir BETWEEN 0 AND 1 AND seg BETWEEN 0 AND 99
)"""


# Reports that a task sorts or aggregates at a time, in memory.
TASK_REPORTS = 1 << 18


def shuffle_tasks(reports: DataFrame) -> int:
    """Tasks to deal ``reports`` out to, so that each holds about :data:`TASK_REPORTS`.

    Stored reports take few bytes, and many more once they are sorted.  Left to choose
    by bytes, Spark gives a task millions of them, which then spill.  A stored
    Parquet table knows its number of rows.
    """
    return max(1, -(-reports.count() // TASK_REPORTS))


def dealt_out(rows: DataFrame, by: Sequence[str], tasks: int | None) -> DataFrame:
    """Rows with equal ``by`` in one task, of ``tasks`` in all; Spark chooses their number if there is none."""
    return rows.repartition(*by) if tasks is None else rows.repartition(tasks, *by)


def valid_reports(reports: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct valid position reports, all 15 fields kept.

    The filter runs before the de-duplication so that it is pushed into the
    Parquet scan and invalid rows never reach the shuffle.  Rows are dealt out
    by segment and vehicle: that serves the de-duplication, since equal rows
    agree on them, and the per-vehicle statistics that follow it.
    """
    return reports.where(valid_report_condition()).transform(dealt_out, [*S.LOCATION, "vid"], tasks).dropDuplicates()


# Fields of small range that share a number in the shuffle, and the bits of each but the first.
PACKED = {"xway": 0, "dir": 1, "seg": 7, "lane": 3, "spd": 7}


def packed(fields: Mapping[str, int]) -> Column:
    """Fields of valid reports as one number; each but the first takes the given bits."""
    number = F.lit(0).cast("long")
    for name, bits in fields.items():
        number = F.shiftleft(number, bits) + F.col(name).cast("long")
    return number


def unpacked(number: str, fields: Mapping[str, int]) -> dict[str, Column]:
    """The fields that :func:`packed` put into the column ``number``, by name."""
    shift, found = sum(fields.values()), {}
    for name, bits in fields.items():
        shift -= bits
        value = F.shiftright(number, shift)
        found[name] = (value.bitwiseAND(F.lit((1 << bits) - 1)) if bits else value).cast("int").alias(name)
    return found


def distinct_positions(reports: DataFrame, by: Sequence[str], tasks: int | None = None, flag: str | None = None) -> DataFrame:
    """Valid reports as of :func:`valid_reports`, with the position fields and ``by`` only.

    Still compares all fields, but shuffles a third less: expressway, direction,
    segment, lane and speed travel as one number.  The column ``flag`` is not compared:
    it is true if it is for any of the equal reports.
    """
    rest = [c for c in reports.columns if c not in PACKED]
    rows = dealt_out(reports.where(valid_report_condition()).select(packed(PACKED).alias("_place"), *rest), by, tasks)
    if flag is None:
        distinct = rows.dropDuplicates()
    else:
        distinct = rows.groupBy(*[c for c in rows.columns if c != flag]).agg(F.max(flag).alias(flag))
    fields = unpacked("_place", PACKED)
    columns = dict.fromkeys((*S.POSITION_COLUMNS, *by, *([flag] if flag else [])))
    return distinct.select(*[fields.get(c, F.col(c)) for c in columns])


def position_reports(reports: DataFrame) -> DataFrame:
    """Valid reports with the fields the tolling and accident rules read."""
    return valid_reports(reports).select(*S.POSITION_COLUMNS)


POSITION_REPORTS_SQL = f"""WITH {VALID_REPORTS_CTE}
SELECT time, vid, spd, xway, lane, dir, seg FROM valid"""


def standstill_reports(reports: DataFrame) -> DataFrame:
    """Valid reports with speed 0: the input of stop detection."""
    return position_reports(reports).where(F.col("spd") == 0)


STANDSTILL_REPORTS_SQL = f"""WITH {VALID_REPORTS_CTE}
SELECT time, vid, spd, xway, lane, dir, seg FROM valid WHERE spd = 0"""


def _requests(reports: DataFrame, rtype: int) -> DataFrame:
    return reports.where(F.col("type") == rtype).dropDuplicates()


def balance_requests(reports: DataFrame) -> DataFrame:
    """Distinct type 2 rows: ``time, vid, qid``.

    Requests from vehicles that never reported are kept; they are answered
    with a zero balance.
    """
    return _requests(reports, S.BALANCE_REQUEST).select("time", "vid", "qid")


BALANCE_REQUESTS_SQL = """SELECT time, vid, qid FROM (SELECT DISTINCT * FROM car_reports WHERE type = 2)"""


def expenditure_requests(reports: DataFrame) -> DataFrame:
    """Distinct type 3 rows: ``time, vid, xway, qid, day`` (the day asked about)."""
    return _requests(reports, S.EXPENDITURE_REQUEST).select("time", "vid", "xway", "qid", "day")


EXPENDITURE_REQUESTS_SQL = """SELECT time, vid, xway, qid, day FROM (SELECT DISTINCT * FROM car_reports WHERE type = 3)"""


def classify_records(reports: DataFrame) -> DataFrame:
    """Distinct records with a ``disposition``: clean, dropped or a quarantine reason.

    * ``clean``: a valid position report, or a balance / expenditure request;
    * ``dropped``: a travel-time request, which the job does not answer;
    * ``null_field`` / ``out_of_range``: a type 0 row that is not valid;
    * ``junk_type``: any other type.
    """
    c = F.col
    any_null = F.lit(False)
    for name in S.POSITION_COLUMNS:
        any_null = any_null | c(name).isNull()
    disposition = (
        F.when(c("type") == S.POSITION_REPORT,
               F.when(is_valid_report(), "clean").when(any_null, "null_field").otherwise("out_of_range"))
        .when(c("type").isin(S.BALANCE_REQUEST, S.EXPENDITURE_REQUEST), "clean")
        .when(c("type") == S.TRAVEL_TIME_REQUEST, "dropped")
        .otherwise("junk_type")
    )
    return reports.dropDuplicates().withColumn("disposition", disposition)


def write_clean_reports(reports: DataFrame, path: str) -> DataFrame:
    """Write the classified records once, a folder per disposition; return the clean ones.

    The other folders but ``dropped`` are the quarantine, with the reason as
    their name.
    """
    classify_records(reports).write.mode("overwrite").partitionBy("disposition").parquet(path)
    written = reports.sparkSession.read.schema(f"{reports.schema.toDDL()}, disposition string").parquet(path)
    return written.where(F.col("disposition") == "clean").select(*S.REPORT_COLUMNS)


CLEAN_REPORTS_SQL = """SELECT * FROM (SELECT DISTINCT * FROM car_reports)
WHERE (type = 0 AND time IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL
       AND spd BETWEEN 0 AND 100 AND lane BETWEEN 0 AND 4
       AND dir BETWEEN 0 AND 1 AND seg BETWEEN 0 AND 99)
   OR type IN (2, 3)"""
