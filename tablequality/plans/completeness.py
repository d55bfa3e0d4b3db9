"""Completeness, conformance and timeliness jobs over the sensor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.functions.columns import normalize_text, trim_white_space
from tablequality.operators.agreement import pair_agreement
from tablequality.operators.base import ConditionMeasure, join_on_keys, score_conditions
from tablequality.operators.completeness import (
    CellCompleteness,
    CompleteRecords,
    LabelCompleteness,
    RecordCompleteness,
)
from tablequality.operators.consistency import RuleConformance
from tablequality.plans.common import INCOMING_COLUMNS, incoming
from tablequality.sources.tables import read_table

SCORE_COLUMNS = ("subject", "a", "b", "x")

# The items of a reading whose presence is reported.
REPORTED_ITEMS = ("site", "received_at", "temperature", "humidity", "pressure", "status", "firmware", "tags",
                  "location")


def record_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of filled items per incoming row (Com-I-1)."""
    return RecordCompleteness(REPORTED_ITEMS).score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incoming rows with no empty reported item (Com-ML-4)."""
    return CompleteRecords(REPORTED_ITEMS).score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def cell_completeness_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of filled cells in each column of the incoming readings."""
    return CellCompleteness(INCOMING_COLUMNS).score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def record_completeness_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of filled items per row, per normalised site (site itself is the key).

    Rows are summed per raw site first; the normalisation then runs on the
    distinct names only and the sums are re-added per key.
    """
    items = [c for c in REPORTED_ITEMS if c != "site"]
    per_site = RecordCompleteness(items).score(incoming(spark, data_dir), by="site")
    keyed = per_site.select(normalize_text("site").alias("site_key"), "a", "b")
    summed = keyed.groupBy("site_key").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    return summed.select("site_key", "a", "b", F.try_divide("a", "b").alias("x"))


def label_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct incoming reading ids with a non-null annotation label (Com-ML-5)."""
    annotations = read_table(spark, data_dir, "annotations")
    scores = LabelCompleteness(key="reading_id").score(incoming(spark, data_dir), annotations)
    return scores.select(*SCORE_COLUMNS)


def annotator_label_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator, the share of annotations with a usable label.

    Unusable: null, empty after trimming white space, or 'N/A' in any case.
    """
    label = trim_white_space(F.col("label"))
    unusable = F.col("label").isNull() | (label == F.lit("")) | (F.upper(label) == F.lit("N/A"))
    annotations = read_table(spark, data_dir, "annotations")
    per = annotations.groupBy("annotator").agg(
        F.count_if(unusable).cast("double").alias("a"), F.count(F.lit(1)).cast("double").alias("b")
    )
    return per.select("annotator", "a", "b", (F.lit(1.0) - F.try_divide("a", "b")).alias("x"))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator, how often their labels agree with those that others gave the same reading; one row for all.

    Case, width and surrounding white space do not matter. Empty labels and 'N/A' count as none.
    """
    annotations = read_table(spark, data_dir, "annotations").select("reading_id", "annotator", "label")
    # Labels are few, so only the distinct ones are normalised.
    labels = annotations.select("label").distinct().withColumn("normal", normalize_text("label"))
    named = join_on_keys(annotations, labels, ["label"], "left")
    usable = F.when(~F.col("normal").isin("", "n/a"), F.col("normal"))
    return pair_agreement(named.withColumn("normal", usable), "reading_id", "annotator", "normal")


def registered_device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incoming readings whose device had an active registration at measurement time.

    A semi join keeps each reading at most once however many registrations
    match; its count and the row count are added up in one small aggregate.
    """
    readings = incoming(spark, data_dir).select("device_id", "ts")
    devices = read_table(spark, data_dir, "devices").select(
        F.col("device_id").alias("d_id"), "installed_at", "retired_at"
    )
    active = (
        (readings["device_id"] == devices["d_id"])
        & (devices["installed_at"] <= readings["ts"])
        & (devices["retired_at"].isNull() | (readings["ts"] < devices["retired_at"]))
    )
    conforming = readings.join(devices, active, "left_semi").agg(F.count(F.lit(1)).alias("n"))
    total = readings.agg(F.count(F.lit(1)).alias("n"))
    both = conforming.select(F.lit("a").alias("part"), "n").unionByName(total.select(F.lit("b").alias("part"), "n"))
    summed = both.agg(
        F.sum(F.when(F.col("part") == "a", F.col("n"))).cast("double").alias("a"),
        F.sum(F.when(F.col("part") == "b", F.col("n"))).cast("double").alias("b"),
    )
    return summed.select(F.lit("device_registered").alias("subject"), "a", "b", F.try_divide("a", "b").alias("x"))


def hours_between(start: Column, end: Column) -> Column:
    """Wall-clock hours from ``start`` to ``end`` (timestamps without time zone)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def freshness(received_at: Column, ts: Column) -> Column:
    """1.0 when a reading arrived within an hour, 0.0 after a day or more, linear in between."""
    d = hours_between(ts, received_at)
    return (
        F.when(received_at.isNull(), F.lit(None).cast("double"))
        .when(d <= 1, F.lit(1.0))
        .when(d >= 24, F.lit(0.0))
        .otherwise((F.lit(24.0) - d) / F.lit(23.0))
    )


def custom_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-defined fractional freshness condition per row, scored like built-in measures."""
    measure = ConditionMeasure({"freshness": freshness(F.col("received_at"), F.col("ts"))}, measure_id="freshness")
    return measure.score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def _not_nan_and(c: Column, check: Column) -> Column:
    # NaN compares as false; null keeps the rule unknown.
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(~F.isnan(c) & check)


def reading_rules() -> dict[str, Column]:
    """Cross-column rules every reading should satisfy."""
    return {
        "arrival_after_measurement": F.col("received_at") >= F.col("ts"),
        "humidity_physical": _not_nan_and(F.col("humidity"), (F.col("humidity") >= 0) & (F.col("humidity") <= 100)),
        "pressure_hpa": _not_nan_and(F.col("pressure"), F.col("pressure") >= 800),
    }


def rule_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incoming rows satisfying each cross-column rule; unknown results are out of scope."""
    return RuleConformance(reading_rules()).score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def late_arrival_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of readings that reached the gateway more than 24 hours after measurement."""
    df = incoming(spark, data_dir).withColumn("day", F.to_date("ts"))
    late = F.when(
        F.col("received_at").isNotNull(),
        (F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at")) > F.lit(24 * 3_600_000_000)).cast("double"),
    )
    return score_conditions(df, {"late": late}, by="day").select("day", "a", "b", "x")


# Reference SQL (DuckDB) for the jobs above, over the tables registered as
# views under their names.

_DOUBLES = ("temperature", "humidity", "pressure")


def _filled_sql(c: str) -> str:
    check = f"{c} IS NOT NULL AND NOT isnan({c})" if c in _DOUBLES else f"{c} IS NOT NULL"
    return f"CASE WHEN {check} THEN 1 ELSE 0 END"


def _share_sql(items: tuple[str, ...]) -> str:
    return "(" + " + ".join(_filled_sql(c) for c in items) + f") / {float(len(items))}"


RECORD_COMPLETENESS_SQL = (
    f"SELECT 'table' AS subject, CAST(coalesce(sum({_share_sql(REPORTED_ITEMS)}), 0) AS DOUBLE) AS a, "
    f"CAST(count(*) AS DOUBLE) AS b, CASE WHEN count(*) > 0 THEN sum({_share_sql(REPORTED_ITEMS)}) / count(*) END AS x "
    "FROM incoming_readings"
)

_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" if c in _DOUBLES else f"{c} IS NOT NULL" for c in REPORTED_ITEMS
)
COMPLETE_RECORDS_SQL = (
    f"SELECT 'table' AS subject, CAST(count(*) FILTER (WHERE {_COMPLETE}) AS DOUBLE) AS a, "
    f"CAST(count(*) AS DOUBLE) AS b, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {_COMPLETE}) / count(*) END AS x "
    "FROM incoming_readings"
)

CELL_COMPLETENESS_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS subject, CAST(sum({_filled_sql(c)}) AS DOUBLE) AS a, CAST(count(*) AS DOUBLE) AS b, "
    f"CASE WHEN count(*) > 0 THEN sum({_filled_sql(c)}) / count(*) END AS x FROM incoming_readings"
    for c in INCOMING_COLUMNS
)

LABEL_COMPLETENESS_SQL = (
    "WITH units AS (SELECT DISTINCT reading_id FROM incoming_readings), "
    "labelled AS (SELECT DISTINCT reading_id FROM annotations WHERE label IS NOT NULL), "
    "t AS (SELECT count(*) FILTER (WHERE l.reading_id IS NULL) AS a, count(*) AS b "
    "FROM units u LEFT JOIN labelled l USING (reading_id)) "
    "SELECT 'label' AS subject, CAST(a AS DOUBLE) AS a, CAST(b AS DOUBLE) AS b, "
    "CASE WHEN b > 0 THEN 1 - a / b END AS x FROM t"
)

ANNOTATOR_LABEL_COMPLETENESS_SQL = (
    "WITH t AS (SELECT annotator, label, regexp_replace(label, '^[\\s\\x{00A0}\\x{000B}]+|"
    "[\\s\\x{00A0}\\x{000B}]+$', '', 'g') AS trimmed FROM annotations) "
    "SELECT annotator, CAST(count(*) FILTER (WHERE label IS NULL OR trimmed = '' OR upper(trimmed) = 'N/A') AS DOUBLE) AS a, "
    "CAST(count(*) AS DOUBLE) AS b, "
    "1 - count(*) FILTER (WHERE label IS NULL OR trimmed = '' OR upper(trimmed) = 'N/A') / count(*) AS x "
    "FROM t GROUP BY annotator"
)

REGISTERED_DEVICE_SHARE_SQL = (
    "WITH t AS (SELECT count(*) FILTER (WHERE EXISTS (SELECT 1 FROM devices d WHERE d.device_id = i.device_id "
    "AND d.installed_at <= i.ts AND (d.retired_at IS NULL OR i.ts < d.retired_at))) AS a, count(*) AS b "
    "FROM incoming_readings i) "
    "SELECT 'device_registered' AS subject, CAST(a AS DOUBLE) AS a, CAST(b AS DOUBLE) AS b, "
    "CASE WHEN b > 0 THEN a / b END AS x FROM t"
)

_HOURS = "(epoch_us(received_at) - epoch_us(ts)) / 3600000000.0"
CUSTOM_CONDITION_SQL = (
    f"WITH c AS (SELECT CASE WHEN received_at IS NULL THEN NULL WHEN {_HOURS} <= 1 THEN 1.0 "
    f"WHEN {_HOURS} >= 24 THEN 0.0 ELSE (24 - {_HOURS}) / 23 END AS u FROM incoming_readings) "
    "SELECT 'freshness' AS subject, CAST(coalesce(sum(u), 0) AS DOUBLE) AS a, CAST(count(u) AS DOUBLE) AS b, "
    "CASE WHEN count(u) > 0 THEN sum(u) / count(u) END AS x FROM c"
)

RULE_CONFORMANCE_SQL = (
    "WITH r AS (SELECT received_at >= ts AS arrival_after_measurement, "
    "CASE WHEN humidity IS NULL THEN NULL WHEN isnan(humidity) THEN false "
    "ELSE humidity >= 0 AND humidity <= 100 END AS humidity_physical, "
    "CASE WHEN pressure IS NULL THEN NULL WHEN isnan(pressure) THEN false ELSE pressure >= 800 END AS pressure_hpa "
    "FROM incoming_readings) " + " UNION ALL ".join(
        f"SELECT '{n}' AS subject, CAST(count(*) FILTER (WHERE {n}) AS DOUBLE) AS a, CAST(count({n}) AS DOUBLE) AS b, "
        f"CASE WHEN count({n}) > 0 THEN count(*) FILTER (WHERE {n}) / count({n}) END AS x FROM r"
        for n in ("arrival_after_measurement", "humidity_physical", "pressure_hpa")
    )
)

LATE_ARRIVAL_SHARE_SQL = (
    "SELECT CAST(ts AS DATE) AS day, "
    "CAST(count(*) FILTER (WHERE received_at IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 86400000000) "
    "AS DOUBLE) AS a, CAST(count(received_at) AS DOUBLE) AS b, "
    "CASE WHEN count(received_at) > 0 THEN count(*) FILTER (WHERE received_at IS NOT NULL AND "
    "epoch_us(received_at) - epoch_us(ts) > 86400000000) / count(received_at) END AS x "
    "FROM incoming_readings GROUP BY day"
)
