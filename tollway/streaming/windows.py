"""Watermarked window aggregations over the admitted rows.

Event time is ``ts = timestamp_seconds(time + ORIGIN)``; the origin shift keeps
the first second of the run away from the Unix epoch.  Every
admitted row is at most the admission delay older than the newest row before
it.  The watermark lags one second more, because Spark also drops rows exactly
at the watermark; so it never drops an admitted row, and a window is emitted
once, in append mode, as soon as no admitted row can still fall into it.

The staged files carry no time order among themselves.  A query must therefore
take all files of an admitted micro-batch at once, which it does when it runs
after each of them without a limit of its own.

Silent vehicles, and the join of reports with accident zones, are built here.
The other windows are in :mod:`~tollway.streaming.spans`.  Filters are written so that the end-of-input heartbeat still reaches
the watermark: a filter that does not mention ``ts`` would be pushed below
the watermark and hide the heartbeat from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollway import schema as S
from tollway.functions.expressions import is_valid_report
from tollway.streaming.admission import DEFAULT_DELAY, HEARTBEAT_TYPE, closing_lead, rows_path
from tollway.streaming.fs import ensure_folder
from tollway.streaming.spans import RESULTS as SPANS

ORIGIN = 1704067200  # 2024-01-01T00:00:00Z, a whole minute
LOC = list(S.LOCATION)
STAGED_SCHEMA = "type int, time int, vid bigint, spd int, xway int, lane int, dir int, seg int, pos int, " \
                "qid bigint, s_init int, s_end int, dow int, tod int, day int, src_file string, src_row bigint, " \
                "batch bigint, hour int"


def staged_stream(spark: SparkSession, staging: str, delay: int = DEFAULT_DELAY, close_all: bool = True) -> DataFrame:
    """Admitted rows as a watermarked stream with event time ``ts``.

    At the end of input the watermark passes every window.  Without ``close_all``
    it stops at the newest time, so what would only end later stays open.
    """
    beat = F.col("type") == HEARTBEAT_TYPE
    early = F.when(beat, closing_lead(delay) - delay - 1).otherwise(0) if not close_all else F.lit(0)
    return (
        spark.readStream.schema(STAGED_SCHEMA).parquet(ensure_folder(spark, rows_path(staging)))
        .select(*S.REPORT_COLUMNS)
        .withColumn("ts", F.timestamp_seconds(F.col("time") - early + F.lit(ORIGIN)))
        .withWatermark("ts", f"{delay + 1} seconds")
    )


def _keep(cond: Column) -> Column:
    """``cond`` or a heartbeat; mentions ``ts`` so the filter stays above the watermark."""
    return cond | (F.col("type") == HEARTBEAT_TYPE) | F.col("ts").isNull()


def valid_stream(staged: DataFrame) -> DataFrame:
    """Distinct valid reports (and heartbeats); repeats are dropped within the watermark.

    ``ts`` is part of the de-duplication key, so the state for a row is freed
    once the watermark passes it; an exact repeat carries the same ``ts`` and
    is admitted only while that state still exists.
    """
    return staged.where(_keep(is_valid_report())).dropDuplicates([*S.REPORT_COLUMNS, "ts"])


def _real(df: DataFrame) -> DataFrame:
    return df.where(F.col("xway").isNotNull())


def silent_vehicles(staged: DataFrame) -> DataFrame:
    """Vehicles that send no report for two minutes after one outside the exit lane.

    A session window holds reports of a vehicle that follow each other within
    the allowed silence.  It ends, and is emitted, once no admissible report can
    continue it; its last report is where the vehicle fell silent.
    """
    sessions = staged.where(_keep(is_valid_report())).groupBy(
        F.session_window("ts", f"{S.SILENCE_SECONDS + 1} seconds"), "vid"
    ).agg(F.max(F.struct("time", *LOC, "lane", "spd")).alias("last"))
    return _real(sessions.select("vid", *[F.col(f"last.{c}").alias(c) for c in ("time", *LOC, "lane")])).where(
        F.col("lane") != S.EXIT_LANE)


def write_append(df: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file-sink commits."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


WINDOWED = (*[name for name in SPANS if name != "accident_alerts"], "silent_vehicles")


ZONES_SCHEMA = "window_end int, xway int, dir int, seg int, accident_seg int, batch bigint"


def accident_alerts(staged: DataFrame, zones: DataFrame, zone_delay: int = S.MINUTE) -> DataFrame:
    """Alerts as a watermarked stream-stream inner join of reports and accident zones.

    ``zones`` is the stream of accident zones, its beats included (the output
    folder of the ``accident_zones`` query read as a stream).  A zone found in minute ``m``
    applies to reports with ``ts`` in ``[60 (m + 1), 60 (m + 2))``; the time
    range lets Spark drop join state once both watermarks have passed it, and the
    beats move the zones' watermark on while there are no accidents.
    Both sides are made distinct first (zones per applied minute, reports on the
    alerted fields), so every alert is emitted exactly once, as soon as both
    sides have arrived.
    """
    applied = (F.floor((F.col("window_end") - 1) / S.MINUTE) + 1) * S.MINUTE
    z = (
        zones.select(
            F.timestamp_seconds(applied + F.lit(ORIGIN)).alias("zts"),
            F.col("xway").alias("z_xway"), F.col("dir").alias("z_dir"), F.col("seg").alias("z_seg"), "accident_seg",
        )
        .withWatermark("zts", f"{zone_delay} seconds")
        .dropDuplicates(["zts", "z_xway", "z_dir", "z_seg", "accident_seg"])
    )
    r = (
        valid_stream(staged)
        .select("time", "vid", *LOC, "ts")
        .dropDuplicates(["time", "vid", *LOC, "ts"])
    )
    cond = (
        (F.col("xway") == F.col("z_xway")) & (F.col("dir") == F.col("z_dir")) & (F.col("seg") == F.col("z_seg"))
        & (F.col("ts") >= F.col("zts")) & (F.col("ts") < F.col("zts") + F.expr(f"INTERVAL {S.MINUTE} SECONDS"))
    )
    return r.join(z, cond, "inner").select("time", "vid", *LOC, "accident_seg")
