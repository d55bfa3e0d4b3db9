"""Readings that are missing altogether: devices that fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablequality.operators.gaps import find_gaps
from tablequality.plans.common import incoming, trusted


def find_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device sent nothing for over ten times its usual distance between readings, or never sent anything."""
    readings = incoming(spark, data_dir)
    devices = trusted(spark, data_dir).select("device_id").unionByName(readings.select("device_id"))
    return find_gaps(readings, "device_id", "ts", devices)


# Reference SQL (DuckDB) for the job above, over the tables registered as views under their names.

FIND_REPORTING_GAPS_SQL = (
    "WITH times AS (SELECT DISTINCT device_id, ts FROM incoming_readings), "
    "usual AS (SELECT device_id, median(d) / 1e6 AS usual_s FROM (SELECT device_id, epoch_us(ts) - "
    "epoch_us(lag(ts) OVER (PARTITION BY device_id ORDER BY ts)) AS d FROM times) WHERE d IS NOT NULL GROUP BY device_id), "
    "devices AS (SELECT device_id FROM trusted_readings UNION SELECT device_id FROM incoming_readings), "
    "ends AS (SELECT min(ts) AS ts FROM times UNION SELECT max(ts) FROM times), "
    "every AS (SELECT * FROM times UNION SELECT device_id, ts FROM devices, ends WHERE ts IS NOT NULL), "
    "stretches AS (SELECT device_id, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS silent_from, ts AS silent_to FROM every) "
    "SELECT device_id, silent_from, silent_to, (epoch_us(silent_to) - epoch_us(silent_from)) / 1e6 AS silent_s, usual_s "
    "FROM stretches LEFT JOIN usual USING (device_id) WHERE silent_from IS NOT NULL AND (usual_s IS NULL OR silent_s > 10 * usual_s)"
)
