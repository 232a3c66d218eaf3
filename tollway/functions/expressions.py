"""Column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollway import schema as S


def floor_div(col: Column | str, n: int) -> Column:
    """Integer division rounding towards minus infinity (``div`` truncates)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(n)).cast("int")


def minute_of(col: Column | str = "time") -> Column:
    """Minute number of a time in seconds: ``time div 60``."""
    return floor_div(col, S.MINUTE)


def valid_report_condition() -> Column:
    """Filter condition for a usable position report (null counts as false in ``where``).

    A valid report has type 0, no null among the seven fields the rules read,
    and every position field inside its range.  Written as plain comparisons
    so that the whole condition is pushed into the Parquet scan.
    """
    c = F.col
    return (
        (c("type") == S.POSITION_REPORT)
        & c("time").isNotNull()
        & c("vid").isNotNull()
        & c("spd").between(*S.SPEED_RANGE)
        & c("xway").isNotNull()
        & c("lane").between(*S.LANE_RANGE)
        & c("dir").between(*S.DIR_RANGE)
        & c("seg").between(*S.SEG_RANGE)
    )


def is_valid_report() -> Column:
    """True for a usable position report, false (never null) otherwise."""
    return F.coalesce(valid_report_condition(), F.lit(False))


def congestion_toll(nov: Column | str = "nov", lav: Column | str = "lav") -> Column:
    """``2 * (nov - 50)^2`` when ``nov > 50`` and ``lav < 40`` (both strict), else 0.

    Computed in 64-bit arithmetic: ``^`` would be XOR, and squaring an int
    overflows under ANSI mode for large counts.
    """
    nov = F.col(nov) if isinstance(nov, str) else nov
    lav = F.col(lav) if isinstance(lav, str) else lav
    excess = nov.cast("long") - F.lit(S.TOLL_MIN_VEHICLES)
    return (
        F.when((nov > S.TOLL_MIN_VEHICLES) & (lav < S.TOLL_MAX_LAV), F.lit(2) * excess * excess)
        .otherwise(F.lit(0))
        .cast("long")
    )


def round_lav(col: Column) -> Column:
    """Round an average velocity to the fixed number of decimals used everywhere."""
    return F.round(col, S.LAV_DECIMALS)


def format_lav(col: Column | str = "lav") -> Column:
    """LAV as text with exactly six digits after the point; empty when null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string("%.6f", c)).otherwise(F.lit(""))

