"""User-defined measures over the sensor readings that choose their columns and learn what they are not told."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablequality.functions.columns import finite, quoted
from tablequality.operators.base import HIGHER, LearnedCondition, StatisticMeasure
from tablequality.plans.common import incoming, trusted
from tablequality.sources.tables import MEASURED

#: The largest grade of a value outside its interval, however near it is.
BELOW_ONE = 1 - 2.0**-53


def _finite(c: str) -> Column:
    return F.when(finite(quoted(c)), quoted(c))


def near_miss(value: Column, parameters: Mapping[str, Column]) -> Column:
    """1.0 from ``low`` to ``high``, falling to 0.0 at a distance of ``margin`` from there; null for null and NaN."""
    low, high, margin = (parameters[name] for name in ("low", "high", "margin"))
    apart = F.when(value > high, value - high).otherwise(low - value)
    outside = F.when(margin > 0, F.greatest(F.lit(0.0), F.least(F.lit(BELOW_ONE), 1 - apart / margin))).otherwise(0.0)
    known = value.isNotNull() & ~F.isnan(value) & low.isNotNull() & high.isNotNull()
    return F.when(known, F.when((value >= low) & (value <= high), 1.0).otherwise(outside))


def graded_range() -> LearnedCondition:
    """Range accuracy that grades near misses: the interval and the margin are those of the trusted finite values.

    Temperatures may fall to 30 degrees below zero, whatever the trusted ones do.
    """
    return LearnedCondition(
        condition=near_miss,
        learn=lambda c: {"low": F.min(_finite(c)), "high": F.max(_finite(c)), "margin": F.max(_finite(c)) - F.min(_finite(c))},
        given={"low": {"temperature": -30.0}},
        types=(T.DoubleType,),
        measure_id="graded_range",
    )


def custom_learned_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade of every measured cell of the incoming readings; near misses of the interval count in part."""
    graded = graded_range().fit(trusted(spark, data_dir)).predict(incoming(spark, data_dir))
    return graded.select("reading_id", "batch_id", *[f"{c}_u" for c in MEASURED])


def value_spread() -> StatisticMeasure:
    """How much of the trusted width of a column its values span; near zero for a sensor that is stuck.

    Only finite values count. The score is null without any, and where the trusted width is 0 or unknown.
    """
    return StatisticMeasure(
        columns=None,
        learn=lambda c: {"width": F.max(_finite(c)) - F.min(_finite(c))},
        observe=lambda c: {"n": F.count(_finite(c)), "lowest": F.min(_finite(c)), "highest": F.max(_finite(c))},
        statistic=lambda learned, seen: F.try_divide(seen["highest"] - seen["lowest"], learned["width"]),
        measure_id="value_spread",
        orientation=HIGHER,
        types=(T.DoubleType,),
    )


def stuck_sensor_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spread of each device's incoming values in every measured column, to find stuck sensors."""
    scores = value_spread().fit(trusted(spark, data_dir)).score(incoming(spark, data_dir), by="device_id")
    return scores.select("device_id", "subject", F.col("n").cast("long").alias("n"), "x")


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views under their names.

_LEARNED = "SELECT " + ", ".join(
    f"min({c}) FILTER (WHERE isfinite({c})) AS {c}_lo, max({c}) FILTER (WHERE isfinite({c})) AS {c}_hi" for c in MEASURED
) + " FROM trusted_readings"


def _grade_sql(c: str) -> str:
    low = "-30.0" if c == "temperature" else f"{c}_lo"
    return (
        f"CASE WHEN {c} IS NULL OR isnan({c}) OR {c}_hi IS NULL THEN NULL WHEN {c} >= {low} AND {c} <= {c}_hi THEN 1.0 "
        f"WHEN {c}_hi = {c}_lo OR isinf({c}) THEN 0.0 "
        f"ELSE greatest(0.0, 1 - CASE WHEN {c} > {c}_hi THEN {c} - {c}_hi ELSE {low} - {c} END / ({c}_hi - {c}_lo)) END AS {c}_u"
    )


CUSTOM_LEARNED_CONDITION_SQL = (
    f"WITH learned AS ({_LEARNED}) SELECT reading_id, batch_id, {', '.join(map(_grade_sql, MEASURED))} FROM incoming_readings, learned"
)

STUCK_SENSOR_SPREAD_SQL = f"WITH learned AS ({_LEARNED}) " + " UNION ALL ".join(
    f"SELECT device_id, '{c}' AS subject, count({c}) FILTER (WHERE isfinite({c})) AS n, "
    f"(max({c}) FILTER (WHERE isfinite({c})) - min({c}) FILTER (WHERE isfinite({c}))) / nullif(any_value({c}_hi - {c}_lo), 0) AS x "
    f"FROM incoming_readings, learned GROUP BY device_id"
    for c in MEASURED
)
