"""Admission: read the record table as a stream and keep the rows that are not late.

A row is late when its time is more than ``delay`` seconds below the largest
time of all rows stored before it.  Spark's watermark only tracks the maximum
seen in *earlier* micro-batches, so it cannot apply this rule inside a
micro-batch.  Admission applies it exactly, whatever the micro-batch sizes:
each micro-batch is scanned in stored order (file, then row index) starting
from the largest time of all earlier micro-batches.

The stored order of files is that of their names, but Spark's file stream takes
them by modification time, which parallel writers leave in any order.  The
stream therefore reads an index: a list of data files for every micro-batch to
come, ``<staging>/index/<n>``, written in the order of the names.  Micro-batch
``n`` reads the files of list ``n``.

Admitted rows go to ``<staging>/rows/batch=<id>``, partitioned by hour of
event time so that later stages read only the hours they need; late rows go
to ``<staging>/late/batch=<id>``; each micro-batch's largest time, and when on the
wall clock it began, go to ``<staging>/maxes/batch=<id>``, and the first row of each time,
from which lateness is told, to ``<staging>/times/batch=<id>``.  A micro-batch whose rows are already
committed is skipped, so replaying it after a failure writes nothing twice.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollway import schema as S
from tollway.functions.expressions import floor_div
from tollway.operators.quality import first_rows_of_times, flag_late
from tollway.sources.csv import csv_options
from tollway.streaming.fs import committed, data_files, ensure_folder, path_exists

# Rows older than this many seconds below the newest earlier row are late.
DEFAULT_DELAY = 1800
# Record type of the end-of-input marker rows; no rule selects it.
HEARTBEAT_TYPE = -1
# Batch id given to the end-of-input marker in the staging table.
END_BATCH = (1 << 62)

STAGED_COLUMNS = list(S.REPORT_COLUMNS) + ["src_file", "src_row"]


def rows_path(staging: str) -> str:
    return f"{staging}/rows"


def previous_max(spark: SparkSession, staging: str, batch_id: int) -> int | None:
    """Largest time of all micro-batches before ``batch_id`` (one small aggregate)."""
    return staged_maxes(spark, staging).where(F.col("batch") < batch_id).agg(F.max("max_time")).first()[0]


def staged_maxes(spark: SparkSession, staging: str) -> DataFrame:
    """Each micro-batch so far: ``max_time`` (null without rows), ``began`` (Unix seconds), ``batch``."""
    return spark.read.schema("max_time int, began bigint, batch bigint").parquet(ensure_folder(spark, f"{staging}/maxes"))


def admit_batch(df: DataFrame, batch_id: int, staging: str, delay: int) -> bool:
    """Admit one micro-batch; returns False when it had already been committed."""
    spark = df.sparkSession
    target = f"{rows_path(staging)}/batch={batch_id}"
    if committed(spark, target):
        return False
    if committed(spark, f"{rows_path(staging)}/batch={END_BATCH}") and not df.isEmpty():
        raise ValueError(f"the input staged in {staging} was closed; start a new work folder for more rows")
    began = int(time.time())
    prior = previous_max(spark, staging, batch_id)
    firsts = first_rows_of_times(df)
    firsts.write.mode("overwrite").parquet(f"{staging}/times/batch={batch_id}")
    firsts = spark.read.schema(firsts.schema).parquet(f"{staging}/times/batch={batch_id}")
    batch_max = firsts.agg(F.max("time")).first()[0]
    (spark.range(1).coalesce(1).select(F.lit(batch_max).cast("int").alias("max_time"), F.lit(began).cast("long").alias("began"))
     .write.mode("overwrite").parquet(f"{staging}/maxes/batch={batch_id}"))
    # A row this close to the newest one of all is not late, wherever it is stored.
    newest = max((t for t in (prior, batch_max) if t is not None), default=0)
    recent = F.coalesce(F.col("time") >= newest - delay, F.lit(True))
    older = flag_late(df.where(~recent), delay, initial_max=prior, firsts=firsts)
    (older.where(F.col("late")).select(*STAGED_COLUMNS)
     .write.mode("overwrite").parquet(f"{staging}/late/batch={batch_id}"))
    admitted = df.where(recent).select(*STAGED_COLUMNS).unionByName(older.where(~F.col("late")).select(*STAGED_COLUMNS))
    (admitted.select("*", floor_div("time", 3600).alias("hour"))
     .write.mode("overwrite").partitionBy("hour").parquet(target))
    return True


def index_files(spark: SparkSession, source_path: str, staging: str, limit: int | None = None) -> None:
    """List the source's files that no list holds yet, at most ``limit`` to a list.

    A file that arrives later follows all listed ones, whatever its name.
    """
    folder = ensure_folder(spark, f"{staging}/index")
    lists = data_files(spark, folder)
    known = {name for row in (spark.read.text(lists, wholetext=True).collect() if lists else []) for name in json.loads(row[0])}
    new = [name for name in data_files(spark, source_path) if name not in known]
    size, jvm = limit or max(1, len(new)), spark.sparkContext._jvm
    for n, at in enumerate(range(0, len(new), size), len(lists)):
        target, draft = (jvm.org.apache.hadoop.fs.Path(f"{folder}/{x}{n}") for x in ("", "_"))
        fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        with_names = fs.create(draft, True)
        with_names.write(json.dumps(new[at : at + size]).encode())
        with_names.close()
        fs.rename(draft, target)  # a list is complete or absent


def listed_files(spark: SparkSession, staging: str, n: int) -> list[str]:
    return json.loads(spark.read.text(f"{staging}/index/{n}", wholetext=True).first()[0])


def read_listed(spark: SparkSession, files: list[str], file_format: str = "parquet") -> DataFrame:
    """Records of the files with their stored position, ``src_file`` and ``src_row``."""
    reader = spark.read.schema(S.REPORT_SCHEMA)
    rows = csv_options(reader).csv(files) if file_format == "csv" else reader.parquet(*files)
    row = F.col("_metadata.file_block_start" if file_format == "csv" else "_metadata.row_index")
    stored = rows.select(*S.REPORT_COLUMNS, F.col("_metadata.file_path").alias("src_file"), row.alias("src_row"))
    return numbered_in_blocks(stored) if file_format == "csv" else stored


def numbered_in_blocks(rows: DataFrame) -> DataFrame:
    """Text rows in stored order by ``src_row``, which comes as the start of their block.

    A task reads a block's rows in order, and counts fewer rows than the block has bytes.
    """
    counted = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return rows.withColumn("src_row", F.col("src_row") + counted)


def start_admission(
    spark: SparkSession,
    source_path: str,
    staging: str,
    checkpoint: str,
    delay: int = DEFAULT_DELAY,
    max_files_per_trigger: int | None = None,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start the admission of what the source holds now.

    The query stops when that is done; start it again for files that have come
    since.  A micro-batch takes at most ``max_files_per_trigger`` files, whatever
    wrote them.  ``after_batch`` runs once a micro-batch is admitted.
    """
    index_files(spark, source_path, staging, max_files_per_trigger)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        rows = read_listed(df.sparkSession, listed_files(df.sparkSession, staging, batch_id), file_format)
        admit_batch(rows, batch_id, staging, delay)
        if after_batch is not None:
            after_batch(rows, batch_id)

    lists = spark.readStream.option("maxFilesPerTrigger", 1).option("wholetext", True).text(f"{staging}/index")
    return (lists.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def staged_max(spark: SparkSession, staging: str) -> int | None:
    """Largest time admitted so far."""
    return previous_max(spark, staging, END_BATCH)


def closing_lead(delay: int) -> int:
    """How far the end-of-input marker lies beyond the newest time."""
    return 4 * delay + S.LAV_WINDOW + 2 * S.MINUTE


def close_input(spark: SparkSession, staging: str, delay: int = DEFAULT_DELAY) -> None:
    """Mark the end of input: append heartbeat rows far beyond the last admitted time.

    The heartbeat advances every downstream watermark past all open windows,
    so the watermarked stages emit their last windows.  It has a record type
    that no rule selects.  Writing it twice replaces the same folder.
    """
    last = staged_max(spark, staging)
    if last is None:
        return
    beat = last + closing_lead(delay)
    row = [HEARTBEAT_TYPE, beat] + [None] * (len(S.REPORT_COLUMNS) - 2)
    hb = spark.createDataFrame([tuple(row)], S.REPORT_SCHEMA).select(
        *S.REPORT_COLUMNS, F.lit("end-of-input").alias("src_file"), F.lit(0).cast("long").alias("src_row"),
        floor_div("time", 3600).alias("hour"),
    )
    hb.write.mode("overwrite").partitionBy("hour").parquet(f"{rows_path(staging)}/batch={END_BATCH}")

