"""Where bad readings come from: sites, firmware versions, device models and file schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.functions.columns import site_key
from tablequality.operators.slices import as_of_join, score_slices
from tablequality.plans.common import incoming, learned_ranges
from tablequality.sources.tables import MEASURED, read_table


def find_bad_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range cells of each site, firmware, device model and file schema, alone and in pairs, against the average.

    A device has the model of its latest registration at the time of the reading. The three measured columns count
    together. Site names are normalised after the readings are counted, so only distinct names are.
    """
    readings = incoming(spark, data_dir)
    outside = learned_ranges(spark, data_dir).outside(readings)
    count = lambda conditions: sum((F.coalesce(c, F.lit(False)).cast("int") for c in conditions), F.lit(0))
    cells = readings.select("device_id", "ts", "batch_id", "site", "firmware", count(outside.values()).alias("a"),
                            count(c.isNotNull() for c in outside.values()).alias("b"))
    devices = read_table(spark, data_dir, "devices")
    known = as_of_join(cells, devices, "device_id", "ts", "installed_at", ["registration_id"], ["model"])
    schemas = read_table(spark, data_dir, "ingest_batches").select("batch_id", "schema_version")
    rows = known.join(schemas, "batch_id", "left").groupBy("site", "firmware", "model", "schema_version").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    named = rows.withColumn("site", site_key(F.col("site")))
    return score_slices(named, ["site", "firmware", "model", "schema_version"], F.col("a"), F.col("b"))

