"""The table of vehicle accounts, kept as changes.

Step ``n`` writes only the accounts that changed in it, so its cost follows
the vehicles on the road and not all vehicles ever seen.  Every second step
also takes in the changes of the step before, every fourth those of the last
three, and so on.  That keeps the tables to read for the current accounts few:
at most one for each binary digit of ``n``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCOUNT_COLUMNS = ["vid", "balance", "result_time", "last_time", "last_seg", "pending_toll"]
ACCOUNT_SCHEMA = "vid bigint, balance bigint, result_time int, last_time int, last_seg int, pending_toll bigint"


@dataclass
class AccountTable:
    """Accounts below ``path``; steps are numbered from 1."""

    path: str

    def step_path(self, step: int) -> str:
        return f"{self.path}/step={step}"

    @staticmethod
    def steps_to_read(step: int, after: int = 0) -> list[int]:
        """Steps whose tables hold all changes after step ``after`` up to ``step``, latest first."""
        found = []
        while step > after:
            found.append(step)
            step -= step & -step
        return found

    def _changes(self, spark: SparkSession, steps: list[int]) -> DataFrame:
        tables = [spark.read.schema(ACCOUNT_SCHEMA).parquet(self.step_path(n)).withColumn("step", F.lit(n)) for n in steps]
        return reduce(DataFrame.unionByName, tables)

    def read(self, spark: SparkSession, step: int, vehicles: DataFrame | None = None) -> DataFrame:
        """The accounts after ``step``, of the given ``vehicles`` (``vid``) only if there are any given."""
        if not step:
            return spark.createDataFrame([], ACCOUNT_SCHEMA)
        changes = self._changes(spark, self.steps_to_read(step))
        if vehicles is not None:
            changes = changes.join(vehicles, "vid", "left_semi")
        return _latest(changes)

    def write(self, step: int, changed: DataFrame) -> None:
        """Store the accounts that ``step`` changed; writing a step again replaces it."""
        covered = self.steps_to_read(step - 1, after=step - (step & -step))
        if covered:
            own = changed.select(*ACCOUNT_COLUMNS, F.lit(step).alias("step"))
            changed = _latest(own.unionByName(self._changes(changed.sparkSession, covered)))
        changed.select(*ACCOUNT_COLUMNS).write.mode("overwrite").parquet(self.step_path(step))


def _latest(changes: DataFrame) -> DataFrame:
    last = changes.groupBy("vid").agg(F.max_by(F.struct(*ACCOUNT_COLUMNS[1:]), "step").alias("account"))
    return last.select("vid", "account.*")
