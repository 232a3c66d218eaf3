"""The horizon stage: per-vehicle tolling state advanced over finished spans of event time.

Every admitted row is at most ``delay`` seconds older than the newest row
admitted before it.  So once the newest admitted time is ``M``, no row with
time below ``M - delay`` can still arrive: event time before the *horizon*
``H = 60 * ((M - delay) div 60)`` is final.  After each admitted micro-batch
this stage takes the span ``[previous H, H)`` and, with the same batch
operators as the batch job:

* alerts the span's reports that lie in an accident zone;
* quotes, notifies and charges the span's reports, continuing each vehicle
  from its account (last segment, pending toll, balance) as of the span's
  start;
* answers the span's balance and expenditure requests.

Outputs are written per micro-batch (``<out>/<name>/batch=<id>``) and the
accounts that the span changed to the account table ``<out>/_accounts``.  A small log
entry, written last, commits the step and tells when its answers were given; replaying a committed step does
nothing, and replaying an uncommitted one rewrites the same folders from the
same inputs.  :func:`finish` closes the last span at the end of input.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.functions.expressions import floor_div
from tollway.operators import accounts as C
from tollway.operators import reports as R
from tollway.operators import tolls as T
from tollway.plans.account_table import ACCOUNT_SCHEMA, AccountTable
from tollway.plans.accounts_upsert import CONTEXT_SECONDS, advance_accounts
from tollway.plans.tolling import response_times, result_lines
from tollway.session import scratch_folder
from tollway.streaming.admission import DEFAULT_DELAY, END_BATCH, previous_max, rows_path, staged_max, staged_maxes
from tollway.streaming.fs import committed, ensure_folder, path_exists

OUTPUTS = {
    "accident_notifications": "time int, vid bigint, xway int, dir int, seg int, accident_seg int",
    "toll_notifications": "vid bigint, time int, xway int, dir int, seg int, lane int, lav double, toll bigint",
    "toll_assessments": "vid bigint, time int, charged_seg int, amount bigint",
    "account_balances": "time int, vid bigint, qid bigint, result_time int, balance bigint",
    "daily_expenditures": "time int, vid bigint, xway int, qid bigint, day int, expenditure bigint",
}
# Minutes past the last report covered by the final span, so that trailing
# five-minute windows are closed too.
TRAILING_MINUTES = S.LAV_WINDOW // S.MINUTE + 2


def final_until(newest: int, delay: int, closed: bool) -> int:
    """Event time before which nothing can change any more, a whole minute.

    ``newest`` is the newest admitted time; ``closed`` tells that the input has ended.
    """
    return (newest // S.MINUTE + TRAILING_MINUTES if closed else (newest - delay) // S.MINUTE) * S.MINUTE


def span_rows(spark: SparkSession, staging: str, batch_id: int, prev_h: int | None, h: int) -> DataFrame:
    """Rows admitted up to micro-batch ``batch_id`` in ``[prev_h - context, h)``, pruned by hour."""
    rows = spark.read.parquet(rows_path(staging)).where(F.col("batch") <= batch_id)
    lo = None if prev_h is None else prev_h - CONTEXT_SECONDS
    rows = rows.where(F.col("hour") <= floor_div(F.lit(h - 1), 3600))
    rows = rows.where(F.col("time") < h)
    if lo is not None:
        rows = rows.where((F.col("hour") >= lo // 3600) & (F.col("time") >= lo))
    return rows.select(*S.REPORT_COLUMNS)


@dataclass
class HorizonStage:
    """Configuration of the horizon stage of one stream."""

    staging: str
    out: str
    totals_path: str | None = None
    delay: int = DEFAULT_DELAY

    # -- bookkeeping -----------------------------------------------------

    def _log(self) -> str:
        return f"{self.out}/_horizon"

    def _last_entry(self, spark: SparkSession, batch_id: int):
        if not path_exists(spark, self._log()):
            return None
        rows = (spark.read.parquet(self._log()).where(F.col("batch") < batch_id)
                .orderBy(F.col("batch").desc()).limit(1).collect())
        return rows[0] if rows else None

    def _commit(self, spark: SparkSession, batch_id: int, prev_h, h, state_step) -> None:
        spark.createDataFrame(
            [(prev_h, h, state_step, int(time.time()))],
            "prev_horizon int, horizon int, state_step int, answered bigint",
        ).write.mode("overwrite").parquet(f"{self._log()}/batch={batch_id}")

    # -- history ---------------------------------------------------------

    def load_history(self, history: DataFrame) -> None:
        """Aggregate the static toll history once into daily totals for lookups."""
        if self.totals_path is None:
            self.totals_path = f"{self.out}/_history_totals"
        if not committed(history.sparkSession, self.totals_path):
            C.daily_toll_totals(history).write.mode("overwrite").parquet(self.totals_path)

    # -- one step --------------------------------------------------------

    def step(self, spark: SparkSession, batch_id: int, final: bool = False) -> bool:
        """Advance to the horizon reached after micro-batch ``batch_id``."""
        if committed(spark, f"{self._log()}/batch={batch_id}"):
            return False
        last = self._last_entry(spark, batch_id)
        prev_h = last["horizon"] if last is not None else None
        state_step = last["state_step"] if last is not None else 0
        newest = staged_max(spark, self.staging) if final else previous_max(spark, self.staging, batch_id + 1)
        if newest is None:
            self._commit(spark, batch_id, prev_h, prev_h, state_step)
            return True
        h = final_until(newest, self.delay, final)
        if prev_h is not None and h <= prev_h:
            self._commit(spark, batch_id, prev_h, prev_h, state_step)
            return True

        with scratch_folder(spark, "tolling-span") as work:
            self._advance(spark, batch_id, prev_h, h, state_step, work)
        self._commit(spark, batch_id, prev_h, h, state_step + 1)
        return True

    def _advance(self, spark: SparkSession, batch_id: int, prev_h: int | None, h: int, state_step: int, work: str) -> None:
        """Write the span's outputs and the accounts after it; ``work`` holds intermediate tables."""
        staged = span_rows(spark, self.staging, batch_id, prev_h, h)
        table = AccountTable(f"{self.out}/_accounts")
        accounts = None
        if state_step:
            # Only vehicles with a row in the span can be charged or ask.
            table.read(spark, state_step, staged.select("vid").distinct()).write.parquet(f"{work}/accounts")
            accounts = spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{work}/accounts")
        step = advance_accounts(staged, accounts, prev_h, h, work=work)

        def in_span(col: str, df: DataFrame) -> DataFrame:
            c = F.col(col)
            cond = c < h
            if prev_h is not None:
                cond = cond & (c >= prev_h)
            return df.where(cond)

        span = in_span("time", staged)
        alerts = in_span("time", step.job.alerts)
        notifications = step.notifications.select("vid", "time", "xway", "dir", "seg", "lane", "lav", "toll")
        assessments = T.toll_assessments(step.charges)
        balances = C.account_balances(R.balance_requests(span), step.charges, opening=accounts)
        outputs = {
            "accident_notifications": alerts,
            "toll_notifications": notifications,
            "toll_assessments": assessments,
            "account_balances": balances,
        }
        if self.totals_path is not None:
            totals = spark.read.parquet(self.totals_path)
            outputs["daily_expenditures"] = C.answer_expenditures(R.expenditure_requests(span), totals)
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{self.out}/{name}/batch={batch_id}")
        if self.totals_path is not None:
            # The lines are formatted from the outputs just written, not recomputed.
            written = {name: spark.read.parquet(f"{self.out}/{name}/batch={batch_id}") for name in outputs}
            lines = result_lines(written["toll_notifications"], written["accident_notifications"],
                                 written["account_balances"], written["daily_expenditures"])
            lines.select(F.col("line").alias("value")).write.mode("overwrite").text(
                f"{self.out}/lines/batch={batch_id}")
        table.write(state_step + 1, step.accounts)

    # -- end of input ----------------------------------------------------

    def finish(self, spark: SparkSession) -> bool:
        """Close the last span once the input has ended (idempotent)."""
        return self.step(spark, END_BATCH, final=True)

    def read(self, spark: SparkSession, name: str, with_batch: bool = False) -> DataFrame:
        """Everything the stage emitted under ``name``, across micro-batches."""
        lines = name == "lines"
        schema = "value string" if lines else OUTPUTS[name]
        if path_exists(spark, f"{self.out}/{name}"):
            found = (spark.read.text(f"{self.out}/lines") if lines
                     else spark.read.schema(f"{schema}, batch bigint").parquet(f"{self.out}/{name}"))
        else:  # nothing was due yet
            found = spark.createDataFrame([], f"{schema}, batch bigint")
        if not with_batch:
            found = found.drop("batch")
        return found.withColumnRenamed("value", "line") if lines else found

    def response_times(self, spark: SparkSession) -> DataFrame:
        """How long after its record each answer came.

        ``emit`` is the newest record time that the stream had admitted when it
        gave the answer, so it shows how far answers lag behind the traffic.
        ``wall_emit`` is the answer's time on the wall clock, in whole seconds since the
        stream's first micro-batch began.  All answers of a micro-batch share it.  With
        live records, whose time starts with the stream, ``wall_emit - time`` is the
        delay that a driver sees.
        """
        seen = staged_maxes(spark, self.staging)
        start = seen.agg(F.min("began")).first()[0]
        last = spark.createDataFrame([(END_BATCH, None)], "batch bigint, max_time int")
        so_far = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        newest = seen.where(F.col("batch") != END_BATCH).select("batch", "max_time").unionByName(last).select(
            "batch", F.max("max_time").over(so_far).alias("emit"))  # a row per micro-batch
        log = spark.read.schema("answered bigint, batch bigint").parquet(ensure_folder(spark, self._log()))
        steps = newest.join(log.select("batch", (F.col("answered") - F.lit(start)).cast("int").alias("wall_emit")), "batch", "left")
        return response_times({
            name: self.read(spark, name, with_batch=True).join(steps, "batch") for name in S.RESPONSE_LIMITS
        }, also=["wall_emit"])
