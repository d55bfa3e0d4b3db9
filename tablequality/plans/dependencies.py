"""Columns that determine others, as a device does its site, and the readings that contradict this."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.functions.columns import normalize_text
from tablequality.operators.dependencies import ColumnDependencies
from tablequality.plans.common import incoming, trusted
from tablequality.sources.store import job_folder, new_run_id, write_table


def reading_dependencies() -> ColumnDependencies:
    """Texts are compared normalised, and places by both coordinates; a place that lacks one counts as null."""
    # Adding 0.0 turns -0.0 into 0.0, which equals it but is written otherwise.
    lat, lon = (F.nanvl(F.col(f"location.{c}"), F.lit(None)) + F.lit(0.0) for c in ("lat", "lon"))
    texts = {c: normalize_text(c) for c in ("site", "status", "firmware")}
    return ColumnDependencies({"device_id": F.col("device_id"), **texts, "location": F.concat(lat.cast("string"), F.lit(" "), lon.cast("string"))})


def learn_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far incoming readings keep to the rules learned from trusted ones; readings that break a rule are written as a table."""
    scores, broken = reading_dependencies().fit(trusted(spark, data_dir)).check(incoming(spark, data_dir))
    write_table(broken, f"{job_folder(spark, 'broken_dependencies', data_dir)}/{new_run_id()}")
    return scores
