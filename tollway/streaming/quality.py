"""Counts of admitted, late and repeated rows, for operating the record stream.

They are taken from what admission has written of each micro-batch.  A repeated
row is on time but equal to a row stored before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway import schema as S
from tollway.functions.expressions import minute_of
from tollway.streaming.admission import END_BATCH, rows_path
from tollway.streaming.fs import ensure_folder
from tollway.streaming.windows import STAGED_SCHEMA

COUNTS = ["n_rows", "admitted", "late", "repeated"]


def count_batch(spark: SparkSession, staging: str, out: str, batch_id: int) -> None:
    """Write the counts of a micro-batch, by minute and in total; counting it again replaces them."""
    rows = spark.read.schema(STAGED_SCHEMA).parquet(rows_path(staging)).where(F.col("batch") <= batch_id)
    hours = [r[0] for r in rows.where(F.col("batch") == batch_id).select("hour").distinct().collect()]
    # Equal rows have equal times, so only the batch's own hours can hold a row's earlier copy.
    copies = rows.where(F.col("hour").isin(hours)).groupBy(*S.REPORT_COLUMNS).agg(
        F.count_if(F.col("batch") == batch_id).alias("copies"), F.max(F.col("batch") < batch_id).alias("known")
    ).where(F.col("copies") > 0)
    first = F.when(F.col("known"), 0).otherwise(1)
    on_time = copies.select("time", first.alias("admitted"), F.lit(0).alias("late"), (F.col("copies") - first).alias("repeated"))
    late = spark.read.schema(STAGED_SCHEMA).parquet(f"{staging}/late/batch={batch_id}").select(
        "time", F.lit(0).alias("admitted"), F.lit(1).alias("late"), F.lit(0).cast("long").alias("repeated"))
    by_minute = on_time.unionByName(late).groupBy(minute_of("time").alias("minute")).agg(
        F.sum(F.col("admitted") + F.col("late") + F.col("repeated")).alias("n_rows"), *[F.sum(c).alias(c) for c in COUNTS[1:]])
    by_minute.write.mode("overwrite").parquet(f"{out}/minutes/batch={batch_id}")
    written = spark.read.schema(by_minute.schema).parquet(f"{out}/minutes/batch={batch_id}")
    total = written.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:]])
    total.select(F.lit(batch_id).cast("long").alias("batch_id"), "*").write.mode("overwrite").parquet(f"{out}/metrics/batch={batch_id}")


def minute_totals(spark: SparkSession, out: str) -> DataFrame:
    """Counts of all micro-batches so far: ``minute, n_rows, admitted, late, repeated``."""
    schema = "minute int, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", batch bigint"
    found = spark.read.schema(schema).parquet(ensure_folder(spark, f"{out}/minutes")).where(F.col("batch") != END_BATCH)
    return found.groupBy("minute").agg(*[F.sum(c).alias(c) for c in COUNTS])
