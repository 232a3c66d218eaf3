"""Running the staged stream: admission, windowed queries, horizon stage, end of input.

Each run lives in one work folder (below the session's checkpoint folder for
jobs started from :mod:`tollway.jobs`)::

    <work>/staging     lists of input files, admitted rows, late rows, per-batch maxima
    <work>/checkpoints one checkpoint folder per streaming query
    <work>/windowed    one output folder per windowed result
    <work>/horizon     outputs and accounts of the horizon stage
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.operators.accounts import HISTORY_KEY, answer_expenditures, daily_toll_totals
from tollway.streaming import windows as W
from tollway.streaming.admission import DEFAULT_DELAY, close_input, start_admission
from tollway.streaming.fs import committed
from tollway.streaming.horizon import HorizonStage
from tollway.streaming.quality import count_batch
from tollway.streaming.spans import RESULTS as SPANS
from tollway.streaming.spans import advance, without_beats


def staging_dir(work: str) -> str:
    return f"{work}/staging"


def horizon_stage(work: str, delay: int = DEFAULT_DELAY) -> HorizonStage:
    return HorizonStage(staging=staging_dir(work), out=f"{work}/horizon", delay=delay)


def admit(
    spark: SparkSession,
    source_path: str,
    work: str,
    delay: int = DEFAULT_DELAY,
    max_files_per_trigger: int | None = None,
    history: DataFrame | None = None,
    with_horizon: bool = False,
    each_batch: Callable[[], object] | None = None,
    file_format: str = "parquet",
    with_counts: bool = False,
) -> None:
    """Admit what the source holds now (and advance the horizon stage if asked); then stop.

    ``with_counts`` adds each micro-batch's admitted, late and repeated rows to
    ``<work>/counts``.  ``each_batch`` runs after each admitted micro-batch.  Run the windowed
    queries there, and each holds no more than one micro-batch of new rows.
    Calling it again later resumes from the checkpoint and admits only new
    input files; after :func:`end_of_input` new rows are an error.
    """
    stage = horizon_stage(work, delay) if with_horizon else None
    if stage is not None and history is not None:
        stage.load_history(history)

    def after(df: DataFrame, batch_id: int) -> None:
        if stage is not None:
            stage.step(df.sparkSession, batch_id)
        if with_counts:
            count_batch(df.sparkSession, staging_dir(work), f"{work}/counts", batch_id)
        if each_batch is not None:
            each_batch()

    q = start_admission(
        spark, source_path, staging_dir(work), f"{work}/checkpoints/admission", delay,
        max_files_per_trigger=max_files_per_trigger, after_batch=after, file_format=file_format,
    )
    q.awaitTermination()


def end_of_input(spark: SparkSession, work: str, delay: int = DEFAULT_DELAY, with_horizon: bool = False,
                 history: DataFrame | None = None) -> None:
    """Close every open window: heartbeat for the windowed queries, final span for the horizon stage."""
    close_input(spark, staging_dir(work), delay)
    if with_horizon:
        stage = horizon_stage(work, delay)
        if history is not None:
            stage.load_history(history)
        stage.finish(spark)


def run_windowed(spark: SparkSession, work: str, name: str, delay: int = DEFAULT_DELAY) -> DataFrame:
    """Run the windowed query ``name`` over what is staged now; return its output so far."""
    out = f"{work}/windowed/{name}"
    if name in SPANS:
        return without_beats(advance(spark, staging_dir(work), out, name, delay))
    if name != "silent_vehicles":
        raise ValueError(f"unknown windowed stream {name!r}")
    staged = W.staged_stream(spark, staging_dir(work), delay, close_all=False)
    return _appended(W.silent_vehicles(staged), out, f"{work}/checkpoints/windowed-{name}")


def state_rows(spark: SparkSession, checkpoint: str) -> int:
    """Rows that the stateful operators of a stopped query hold."""
    operators = spark.read.format("state-metadata").load(checkpoint).select("operatorId", "stateStoreName").collect()
    return sum(
        spark.read.format("statestore").option("operatorId", op).option("storeName", store).load(checkpoint).count()
        for op, store in operators)


def _appended(rows: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append the stream's new rows to ``out``; return all it holds."""
    W.write_append(rows, out, checkpoint).awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(out)


def run_accident_alerts(spark: SparkSession, work: str, delay: int = DEFAULT_DELAY) -> DataFrame:
    """Alert reports in accident zones with a stream-stream join; return the alerts so far.

    Reads the admitted rows and the output of the ``accident_zones`` query as
    two streams, so :func:`run_windowed` for ``accident_zones`` must have run.
    """
    zones = spark.readStream.schema(W.ZONES_SCHEMA).parquet(f"{work}/windowed/accident_zones")
    staged = W.staged_stream(spark, staging_dir(work), delay)
    return _appended(W.accident_alerts(staged, zones), f"{work}/windowed/accident_notifications", f"{work}/checkpoints/accident-alerts")


def run_expenditure_answers(spark: SparkSession, work: str, history: DataFrame,
                            delay: int = DEFAULT_DELAY) -> DataFrame:
    """Answer expenditure requests as they are admitted: a stream-static join.

    The history is aggregated once into daily totals (a static table); each
    distinct request is answered as soon as it is admitted.
    """
    totals_path = f"{work}/history_totals"
    if not committed(spark, totals_path):
        daily_toll_totals(history).write.mode("overwrite").parquet(totals_path)
    totals = spark.read.parquet(totals_path)
    staged = W.staged_stream(spark, staging_dir(work), delay)
    requests = (
        staged.where((F.col("type") == S.EXPENDITURE_REQUEST) | F.col("ts").isNull())
        .dropDuplicates([*S.REPORT_COLUMNS, "ts"])
        .select(*S.REPORT_COLUMNS)
    )
    answers = answer_expenditures(requests.select("time", "vid", "xway", "qid", "day"), totals.select(*HISTORY_KEY, "total"))
    return _appended(answers, f"{work}/windowed/daily_expenditures", f"{work}/checkpoints/daily-expenditures")


def main(argv: list[str] | None = None) -> None:
    """Run the tolling stream over what the input holds now; optionally close it.

    Run it again later to admit new input files: every stage resumes from its
    checkpoint.  The result lines accumulate in ``<work>/horizon/lines``.
    """
    from tollway.session import tolling_session
    from tollway.sources.csv import read_toll_history_csv
    from tollway.sources.tables import read_toll_history

    parser = argparse.ArgumentParser(description="Congestion-tolling stream")
    parser.add_argument("--reports", required=True, help="file or folder of 15-field records")
    parser.add_argument("--history", required=True, help="toll history (static)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="of both inputs; CSV without header")
    parser.add_argument("--work", required=True, help="work folder on shared storage: staging, checkpoints, outputs")
    parser.add_argument("--delay", type=int, default=DEFAULT_DELAY, help="seconds after which a row is late")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--close", action="store_true", help="the input has ended: close every open window")
    args = parser.parse_args(argv)
    spark = tolling_session("tolling-stream")
    read_history = read_toll_history_csv if args.format == "csv" else read_toll_history
    history = read_history(spark, args.history)
    admit(spark, args.reports, args.work, args.delay, args.max_files_per_trigger, history=history, with_horizon=True,
          file_format=args.format)
    if args.close:
        end_of_input(spark, args.work, args.delay, with_horizon=True, history=history)


if __name__ == "__main__":
    main()
