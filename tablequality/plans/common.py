"""Building blocks shared by the reading jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.functions.columns import quoted, range_condition
from tablequality.operators.accuracy import RangeAccuracy, RangeModel
from tablequality.operators.base import score_conditions
from tablequality.sources.specs import ResolvedRange
from tablequality.sources.tables import MEASURED, SCHEMAS, read_table


def trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trusted_readings")


def incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_readings")


def incoming_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming readings plus their stored position ``_file``, ``_row`` (arrival order).

    Files are taken in name order and rows in file order, so the pair orders
    rows uniquely and the same way on every read.
    """
    df = incoming(spark, data_dir)
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


INCOMING_COLUMNS = tuple(f.name for f in SCHEMAS["incoming_readings"].fields)


def learned_ranges(spark: SparkSession, data_dir: str, inclusive: bool = True) -> RangeModel:
    """Trusted minimum and maximum of the measured columns (null and NaN ignored)."""
    return RangeAccuracy(MEASURED, inclusive=inclusive).fit(trusted(spark, data_dir))


def score_ranges(
    df: DataFrame, ranges: Sequence[ResolvedRange], by: Sequence[str] = ()
) -> DataFrame:
    """Score every resolved range in one aggregate; ``spec_set, subject, low, high, a, b, x``."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    conditions = {
        str(i): range_condition(quoted(r.column), dtypes[r.column], r.low, r.high, r.inclusive)
        for i, r in enumerate(ranges)
    }
    scores = score_conditions(df, conditions, by)
    specs = df.sparkSession.createDataFrame(
        [(str(i), r.spec_set, r.column, float(r.low), float(r.high)) for i, r in enumerate(ranges)],
        "subject string, spec_set string, column_name string, low double, high double",
    )
    # One row per spec row: a size fixed by the specs, safe to broadcast.
    return scores.join(F.broadcast(specs), "subject").select(
        *[quoted(c) for c in by],
        "spec_set",
        F.col("column_name").alias("subject"),
        "low",
        "high",
        "a",
        "b",
        "x",
    )
