"""Validity intervals of program attributes over the yearly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["program_id", "valid_from", "valid_to", "capes_grade", "modality", "is_current"]


def _joined_runs(intervals: DataFrame) -> DataFrame:
    """Join a program's intervals that follow each other without a gap and hold equal values.

    `intervals` never overlap within a program. The window is partitioned by
    program, so each task sorts only a program's few yearly rows.
    """
    w = Window.partitionBy("program_id").orderBy("valid_from")
    starts = (
        F.lag("valid_to").over(w).isNull()
        | (F.col("valid_from") != F.lag("valid_to").over(w) + 1)
        | ~F.col("capes_grade").eqNullSafe(F.lag("capes_grade").over(w))
        | ~F.col("modality").eqNullSafe(F.lag("modality").over(w))
    )
    flagged = intervals.withColumn("_start", starts.cast("int"))
    numbered = flagged.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = numbered.groupBy("program_id", "_run").agg(
        F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        F.min("capes_grade").alias("capes_grade"),
        F.min("modality").alias("modality"),
    )
    last = F.max("valid_to").over(Window.partitionBy("program_id"))
    return runs.withColumn("is_current", F.col("valid_to") == last).select(*HISTORY_COLUMNS)


def _snapshot_intervals(programs: DataFrame) -> DataFrame:
    return programs.select("program_id", F.col("year").alias("valid_from"), F.col("year").alias("valid_to"), "capes_grade", "modality")


def program_grade_history(programs: DataFrame) -> DataFrame:
    """Runs of unchanged grade and modality per program, as [valid_from, valid_to] year intervals.

    A run continues while the next snapshot is the following year and both
    values are unchanged (NULL equal to NULL); a missing year ends it.
    """
    return _joined_runs(_snapshot_intervals(programs))


def merge_grade_history(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge newer yearly snapshots (one row per program and year) into a history.

    A program's last run goes on when its next snapshot is the following year
    with equal values; otherwise it is closed and a new run begins. Snapshots
    of years up to the program's last known one change nothing, so merging
    the same snapshots again gives the same history.
    """
    known = history.groupBy("program_id").agg(F.max("valid_to").alias("_known"))
    newer = snapshots.join(known, "program_id", "left").where(F.col("_known").isNull() | (F.col("year") > F.col("_known")))
    return _joined_runs(history.drop("is_current").unionByName(_snapshot_intervals(newer)))
