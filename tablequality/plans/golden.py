"""The table that analysts use: one repaired row for each reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.operators.base import tasks_for
from tablequality.operators.repair import before_and_after, changed_cells, has_replaced, known_spellings, merge_versions, respell, value_before, with_replaced
from tablequality.plans.common import INCOMING_COLUMNS, incoming, trusted
from tablequality.plans.duplicates import arrival_order
from tablequality.plans.reports import REPORT_COLUMNS, ReadingProfile
from tablequality.sources.store import job_folder, new_run_id, write_table
from tablequality.sources.tables import CATEGORICAL


def build_golden_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each reading with the newest usable value of every column and the spellings of the trusted readings.

    A measured value is usable within the trusted range, any other where it is not null. Each run writes three tables to a
    folder of its own: ``readings``, ``changes`` with the old and new value of every cell that differs from the newest
    version, and ``scores`` of the newest versions before and after the repair.
    """
    readings, clean = incoming(spark, data_dir), trusted(spark, data_dir)
    profile, tasks = ReadingProfile.learn(clean), tasks_for(readings)
    usable = {c: F.col(c).isNotNull() for c in INCOMING_COLUMNS if c != "reading_id"}
    usable |= {c: ~outside for c, outside in profile.ranges.outside(readings).items()}
    versions = merge_versions(readings, "reading_id", arrival_order(), usable, tasks)
    # The learned proportions name every text of the trusted readings.
    spellings = known_spellings(readings, profile.occurrences.profile.select("subject", "value"), CATEGORICAL)

    folder = f"{job_folder(spark, 'golden_readings', data_dir)}/{new_run_id()}"
    golden = write_table(with_replaced(respell(versions, spellings, CATEGORICAL), INCOMING_COLUMNS), f"{folder}/readings")
    changed = before_and_after(golden.where(has_replaced(INCOMING_COLUMNS)), INCOMING_COLUMNS)
    write_table(changed.select("after.reading_id", F.inline(changed_cells(INCOMING_COLUMNS))), f"{folder}/changes")
    write_table(score_stages(profile, golden, tasks), f"{folder}/scores")
    return golden.select(*INCOMING_COLUMNS)


def score_stages(profile: ReadingProfile, golden: DataFrame, tasks: int) -> DataFrame:
    """Scores of the newest versions, in ``stage`` before, and of the repaired readings, in ``stage`` after, from the same scans."""
    each = F.explode(F.array(F.lit(False), F.lit(True))).alias("repaired")
    stage = F.when(F.col("repaired"), "after").otherwise("before").alias("stage")
    if golden.isEmpty():  # there is nothing to group, and yet each subject has its scores
        return profile.score(golden.select(*INCOMING_COLUMNS), tasks=tasks).select("*", each).select(*REPORT_COLUMNS, stage)
    cells = [F.when(F.col("repaired"), F.col(c)).otherwise(value_before(c)).alias(c) for c in INCOMING_COLUMNS]
    rows = golden.select("*", each).select("repaired", *cells)
    return profile.score(rows, ["repaired"], 2 * tasks).select(*REPORT_COLUMNS, stage)
