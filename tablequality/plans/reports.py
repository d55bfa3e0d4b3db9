"""End-to-end quality jobs: learn a profile, score, flag, quarantine and gate incoming data.

These are the jobs a data team schedules. Jobs that persist results write
under the session's shared checkpoint folder (see ``sources.store``): a stored
profile and curated tables are committed versions, run results are committed
runs, so a job that stops half-way leaves nothing half-visible and can simply
be started again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablequality.operators.accuracy import RangeAccuracy, RangeModel
from tablequality.operators.completeness import OccurrenceModel, ValueOccurrence
from tablequality.operators.consistency import RecordConsistency
from tablequality.plans import duplicates as duplicates_sql
from tablequality.plans import occurrences as occurrences_sql
from tablequality.plans import ranges as ranges_sql
from tablequality.plans.common import INCOMING_COLUMNS, incoming, learned_ranges, score_ranges, trusted
from tablequality.plans.duplicates import excess_copies
from tablequality.sources.specs import load_range_specs, occurrence_profile, resolve_ranges
from tablequality.sources.store import RunLog, VersionedTable, job_folder, new_run_id, write_table
from tablequality.sources.tables import CATEGORICAL, MEASURED, read_table

REPORT_COLUMNS = ("measure", "subject", "a", "b", "x", "orientation")

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("measure", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("proportion", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class ReadingProfile:
    """What good readings look like: intervals of the measured columns, proportions of the categorical ones."""

    ranges: RangeModel
    occurrences: OccurrenceModel

    @classmethod
    def learn(cls, clean: DataFrame) -> ReadingProfile:
        return cls(RangeAccuracy(MEASURED).fit(clean), ValueOccurrence(CATEGORICAL).fit(clean))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        ranges = self.ranges.profile(spark).select(
            F.lit(RangeAccuracy.iso_id).alias("measure"), "subject", F.lit(None).cast("string").alias("value"),
            "low", "high", F.lit(None).cast("double").alias("proportion"),
        )
        occ = self.occurrences.profile.select(
            F.lit(ValueOccurrence.iso_id).alias("measure"), "subject", "value",
            F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), "proportion",
        )
        return ranges.unionByName(occ)

    @classmethod
    def from_frame(cls, stored: DataFrame) -> ReadingProfile:
        """Rebuild a profile from its stored table; only the interval rows reach the driver."""
        rows = stored.where(F.col("measure") == RangeAccuracy.iso_id).select("subject", "low", "high").collect()
        bounds = {r["subject"]: (r["low"], r["high"]) for r in rows}
        missing = [c for c in MEASURED if c not in bounds]
        if missing:
            raise ValueError(f"stored profile lacks intervals for {missing}")
        ranges = RangeModel(MEASURED, {c: bounds[c][0] for c in MEASURED}, {c: bounds[c][1] for c in MEASURED})
        occ = stored.where(F.col("measure") == ValueOccurrence.iso_id).select("subject", "value", "proportion")
        return cls(ranges, OccurrenceModel(CATEGORICAL, occ))

    def score(self, df: DataFrame, by: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
        """Range, occurrence and duplicate rows of one quality report, or of one for each group.

        With ``tasks``, rows are dealt over so many before copies are counted, which suits large tables with few copies.
        """
        # The groups hold a copy of the table each, too much for a task to count before the shuffle.
        copies = RecordConsistency().fit(df).score(df, list(by), combine=not by and not tasks, tasks=tasks)
        scores = (self.ranges.score(df, list(by)), self.occurrences.score(df, list(by)), copies)
        ranges, occurrences, copies = (score.select(*by, *REPORT_COLUMNS) for score in scores)
        return ranges.unionByName(occurrences).unionByName(copies)


def _profile_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    return VersionedTable(spark, job_folder(spark, "reading_profile", data_dir), PROFILE_SCHEMA)


def learn_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the profile of the trusted readings and store it as a new committed version."""
    profile = ReadingProfile.learn(trusted(spark, data_dir))
    table = _profile_table(spark, data_dir)
    table.replace(profile.to_frame(spark))
    return table.read()


def score_incoming_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming readings against the stored profile (learned first if none is stored).

    The report rows are appended, with the run time, to the report table; the
    rows of this run are returned.
    """
    table = _profile_table(spark, data_dir)
    if table.current_version() is None:
        learn_reading_profile(spark, data_dir)
    profile = ReadingProfile.from_frame(table.read())
    report = profile.score(incoming(spark, data_dir)).withColumn("run_time", F.current_timestamp())
    schema = T.StructType(
        [T.StructField(c, T.StringType() if c in ("measure", "subject", "orientation") else T.DoubleType())
         for c in REPORT_COLUMNS] + [T.StructField("run_time", T.TimestampType())]
    )
    log = RunLog(spark, job_folder(spark, "quality_reports", data_dir), schema)
    run = log.append(report)
    return log.read_run(run).select(*REPORT_COLUMNS)


def trusted_self_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the trusted readings against their own profile: tier-one measures must be at their best."""
    clean = trusted(spark, data_dir)
    return ReadingProfile.learn(clean).score(clean).select("measure", "subject", "a", "b", "x")


def auto_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every applicable column without naming any.

    Numeric columns of the trusted schema get ranges, string columns get
    occurrences, and duplicates compare all incoming columns.
    """
    clean, dirty = trusted(spark, data_dir), incoming(spark, data_dir)
    parts = [
        RangeAccuracy().fit(clean).score(dirty),
        ValueOccurrence().fit(clean).score(dirty),
        RecordConsistency().fit(dirty).score(dirty),
    ]
    out = parts[0].select(*REPORT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*REPORT_COLUMNS))
    return out.select("measure", "subject", "a", "b", "x")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled report from expert specs: datasheet ranges, expected statuses, reading_id copies."""
    dirty = incoming(spark, data_dir)
    specs = load_range_specs(read_table(spark, data_dir, "range_specs"), "datasheet", MEASURED)
    ranges = score_ranges(dirty, resolve_ranges(specs, None)).select(
        F.lit(RangeAccuracy.iso_id).alias("measure"), "subject", "a", "b", "x",
        F.lit(RangeAccuracy.orientation).alias("orientation"),
    )
    expected = occurrence_profile(read_table(spark, data_dir, "occurrence_specs"), "status_expected")
    parts = [ranges]
    parts.append(ValueOccurrence(["status"], expected=expected).score(dirty))
    parts.append(RecordConsistency(["reading_id"]).score(dirty))
    out = parts[0].select(*REPORT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*REPORT_COLUMNS))
    return out


def daily_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report per measurement day (date of ts): ranges, occurrences and copies.

    Bounds and proportions are learned once from the trusted readings; every
    measure is then scored with the day as its group, so a day's rows carry
    the same ``a`` and ``b`` a report of that day alone would. Identical rows
    share their ts, so each copy group falls in one day and the days' copy
    counts add up to the table's. Readings without a ts form the null day.
    """
    profile = ReadingProfile.learn(trusted(spark, data_dir))
    df = incoming(spark, data_dir).withColumn("day", F.to_date("ts"))
    parts = [
        profile.ranges.score(df, by="day"),
        profile.occurrences.score(df, by="day"),
        RecordConsistency(INCOMING_COLUMNS).score(df, by="day"),
    ]
    out = parts[0].select("day", *REPORT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select("day", *REPORT_COLUMNS))
    return out


# ---------------------------------------------------------------------------
# Row-level flags and quarantine


def _flagged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, RangeModel]:
    model = learned_ranges(spark, data_dir)
    flagged = model.predict(excess_copies(spark, data_dir, name="excess_copy"), suffix="_ok")
    return flagged, model


def flag_incoming_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming reading with its per-cell range conditions and excess-copy flag, written as a table."""
    flagged, _ = _flagged(spark, data_dir)
    out = flagged.select(
        "reading_id", "batch_id", "received_at", *[f"{c}_ok" for c in MEASURED], "excess_copy"
    )
    return write_table(out, f"{job_folder(spark, 'flagged_readings', data_dir)}/{new_run_id()}")


def quarantine_incoming_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split incoming readings into accepted and quarantined rows with a reason.

    'out_of_range' when a measured value lies outside the trusted interval,
    else 'duplicate' for an excess copy. Both outcomes are written in one pass,
    as two partitions of one folder; the quarantined rows are returned.
    """
    flagged, model = _flagged(spark, data_dir)
    out_of_range = None
    for c in MEASURED:
        bad = F.col(f"{c}_ok") == F.lit(0.0)
        out_of_range = bad if out_of_range is None else (out_of_range | bad)
    reason = (
        F.when(F.coalesce(out_of_range, F.lit(False)), F.lit("out_of_range"))
        .when(F.col("excess_copy") == F.lit(1.0), F.lit("duplicate"))
    )
    rows = flagged.select(*INCOMING_COLUMNS, reason.alias("reason"))
    rows = rows.withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"))
    folder = f"{job_folder(spark, 'quarantine', data_dir)}/{new_run_id()}"
    rows.write.partitionBy("outcome").parquet(folder)
    # With the schema given, a load without quarantined rows reads as an empty table.
    written = spark.read.schema(rows.schema).parquet(folder)
    return written.where(F.col("outcome") == "quarantined").select(*INCOMING_COLUMNS, "reason")


# ---------------------------------------------------------------------------
# Load batches

BATCH_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("x", T.DoubleType()),
    ]
)


def score_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each load batch once against the trusted intervals; resumable and idempotent.

    Scored batches are the batch ids in committed runs of the results table. A
    run scores only batches not yet there and commits after writing, so a
    stopped run is invisible and its batches are scored by the next run.
    """
    log = RunLog(spark, job_folder(spark, "batch_range_scores", data_dir), BATCH_SCORE_SCHEMA)
    dirty = incoming(spark, data_dir)
    done = log.read().select("batch_id").distinct()
    new = dirty.select("batch_id").distinct().join(done, "batch_id", "left_anti")
    if not new.isEmpty():
        rows = dirty.join(new, "batch_id", "left_semi")
        scores = learned_ranges(spark, data_dir).score(rows, by="batch_id")
        log.append(scores.select("batch_id", "subject", "a", "b", "x"))
    return log.read().select("batch_id", "subject", "a", "b", "x")


def reconcile_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rows each batch announced with the rows present; written as a table."""
    batches = read_table(spark, data_dir, "ingest_batches").select(
        "batch_id", "declared_rows", "load_status", "attempt", F.lit(True).alias("_known")
    )
    actual = incoming(spark, data_dir).groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    joined = batches.join(actual, "batch_id", "full_outer")
    actual_rows = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long")
    verdict = (
        F.when(F.col("_known").isNull(), "unknown_batch")
        .when(actual_rows == F.col("declared_rows"), "complete")
        .when(actual_rows < F.col("declared_rows"), "short")
        .otherwise("over")
    )
    out = joined.select(
        "batch_id", "declared_rows", actual_rows.alias("actual_rows"), "load_status", "attempt",
        verdict.alias("verdict"),
    )
    return write_table(out, f"{job_folder(spark, 'batch_reconciliation', data_dir)}/{new_run_id()}")


def gate_batches(
    spark: SparkSession, data_dir: str, min_range: float = 0.95, max_dup: float = 0.05
) -> DataFrame:
    """Accept or reject each load batch by its range score and duplicate share.

    Decisions are written as a table and the rows of rejected batches are
    handed to a quarantine table.
    """
    dirty = incoming(spark, data_dir)
    ranges = learned_ranges(spark, data_dir).score(dirty, by="batch_id")
    range_x = ranges.groupBy("batch_id").agg(F.try_divide(F.sum("a"), F.sum("b")).alias("range_x"))
    dups = RecordConsistency().fit(dirty).score(dirty, by="batch_id").select("batch_id", F.col("x").alias("dup_x"))
    decided = range_x.join(dups, "batch_id").withColumn(
        "decision",
        F.when(F.coalesce(F.col("range_x") < min_range, F.lit(False)) | (F.col("dup_x") > max_dup), "reject")
        .otherwise("accept"),
    )
    folder = f"{job_folder(spark, 'batch_gate', data_dir)}/{new_run_id()}"
    decisions = write_table(decided.select("batch_id", "range_x", "dup_x", "decision"), f"{folder}/decisions")
    rejected = decisions.where(F.col("decision") == "reject").select("batch_id")
    dirty.join(rejected, "batch_id", "left_semi").write.parquet(f"{folder}/quarantine")
    return decisions


# Reference SQL (DuckDB) for the jobs above, over the tables registered as
# views under their names. The tier-one parts reuse the reference SQL of the
# single measures.

_ORIENTED = (
    ("Acc-I-7", "higher-is-better", ranges_sql.RANGE_SCORE_SQL),
    ("Com-ML-2", "higher-is-better", occurrences_sql.OCCURRENCE_SCORE_SQL),
    ("Con-ML-1", "lower-is-better", duplicates_sql.DUPLICATES_SCORE_SQL),
)

SCORE_INCOMING_READINGS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, subject, a, b, x, '{o}' AS orientation FROM ({q})" for m, o, q in _ORIENTED
)

TRUSTED_SELF_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, subject, a, b, x FROM ({q.replace('incoming_readings', 'trusted_readings')})"
    for m, _, q in _ORIENTED
)

LEARN_READING_PROFILE_SQL = (
    f"SELECT 'Acc-I-7' AS measure, subject, CAST(NULL AS VARCHAR) AS value, low, high, "
    f"CAST(NULL AS DOUBLE) AS proportion FROM ({ranges_sql.RANGE_FIT_SQL}) UNION ALL "
    f"SELECT 'Com-ML-2', subject, value, NULL, NULL, proportion FROM ({occurrences_sql.OCCURRENCE_FIT_SQL})"
)

_NUMERIC = ("reading_id", "device_id", "temperature", "humidity", "pressure")
AUTO_COLUMNS_SQL = (
    "WITH b AS (SELECT " + ", ".join(
        f"min({c}) FILTER (WHERE NOT isnan({c})) AS {c}_lo, max({c}) FILTER (WHERE NOT isnan({c})) AS {c}_hi"
        for c in _NUMERIC
    ) + " FROM trusted_readings), cells AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS subject, CAST({c} AS DOUBLE) AS v, {c}_lo AS lo, {c}_hi AS hi FROM incoming_readings, b"
        for c in _NUMERIC
    ) + ") SELECT 'Acc-I-7' AS measure, subject, "
    "CAST(count(v) FILTER (WHERE NOT isnan(v) AND v >= lo AND v <= hi) AS DOUBLE) AS a, "
    "CAST(count(v) FILTER (WHERE NOT isnan(v)) AS DOUBLE) AS b, "
    "count(v) FILTER (WHERE NOT isnan(v) AND v >= lo AND v <= hi) / count(v) FILTER (WHERE NOT isnan(v)) AS x "
    "FROM cells GROUP BY subject UNION ALL "
    f"SELECT 'Com-ML-2', subject, a, b, x FROM ({occurrences_sql.OCCURRENCE_SCORE_SQL}) UNION ALL "
    f"SELECT 'Con-ML-1', subject, a, b, x FROM ({duplicates_sql.DUPLICATES_SCORE_SQL})"
)

QUALITY_REPORT_SQL = (
    "SELECT 'Acc-I-7' AS measure, subject, a, b, x, 'higher-is-better' AS orientation "
    f"FROM ({ranges_sql.RANGE_COLUMN_BOUNDS_SQL}) UNION ALL "
    f"SELECT 'Com-ML-2', subject, a, b, x, 'higher-is-better' FROM ({occurrences_sql.OCCURRENCE_SPECIFIED_SQL}) "
    f"UNION ALL SELECT 'Con-ML-1', subject, a, b, x, 'lower-is-better' FROM ({duplicates_sql.DUPLICATES_BY_KEY_SQL})"
)

_ALL = ", ".join(INCOMING_COLUMNS)
_BOUNDS_ROW = "SELECT " + ", ".join(
    f"min({c}) FILTER (WHERE NOT isnan({c})) AS {c}_lo, max({c}) FILTER (WHERE NOT isnan({c})) AS {c}_hi"
    for c in MEASURED
) + " FROM trusted_readings"


def _ok(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL WHEN {c} >= {c}_lo AND {c} <= {c}_hi THEN 1.0 ELSE 0.0 END"


FLAG_INCOMING_READINGS_SQL = (
    f"WITH b AS ({_BOUNDS_ROW}) SELECT reading_id, batch_id, received_at, "
    + ", ".join(f"{_ok(c)} AS {c}_ok" for c in MEASURED)
    + f", CASE WHEN row_number() OVER (PARTITION BY {_ALL}) > 1 THEN 1.0 ELSE 0.0 END AS excess_copy "
    "FROM incoming_readings, b"
)

QUARANTINE_INCOMING_READINGS_SQL = (
    f"WITH b AS ({_BOUNDS_ROW}), r AS (SELECT {_ALL}, CASE WHEN "
    + " OR ".join(f"coalesce({_ok(c)} = 0.0, false)" for c in MEASURED)
    + f" THEN 'out_of_range' WHEN row_number() OVER (PARTITION BY {_ALL}) > 1 THEN 'duplicate' END AS reason "
    f"FROM incoming_readings, b) SELECT {_ALL}, reason FROM r WHERE reason IS NOT NULL"
)

SCORE_NEW_BATCHES_SQL = ranges_sql.range_score_sql(ranges_sql.INSIDE, "batch_id", "batch_id")

RECONCILE_BATCH_COUNTS_SQL = (
    "WITH a AS (SELECT batch_id, count(*) AS n FROM incoming_readings GROUP BY batch_id) "
    "SELECT coalesce(b.batch_id, a.batch_id) AS batch_id, b.declared_rows, "
    "CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rows, b.load_status, b.attempt, "
    "CASE WHEN b.batch_id IS NULL THEN 'unknown_batch' WHEN coalesce(a.n, 0) = b.declared_rows THEN 'complete' "
    "WHEN coalesce(a.n, 0) < b.declared_rows THEN 'short' ELSE 'over' END AS verdict "
    "FROM ingest_batches b FULL OUTER JOIN a ON a.batch_id = b.batch_id"
)

GATE_BATCHES_SQL = (
    f"WITH r AS (SELECT batch_id, CASE WHEN sum(b) > 0 THEN sum(a) / sum(b) END AS range_x FROM ("
    f"{SCORE_NEW_BATCHES_SQL}) GROUP BY batch_id), "
    f"d AS (SELECT batch_id, x AS dup_x FROM ({duplicates_sql.DUPLICATE_SHARE_BY_BATCH_SQL})) "
    "SELECT batch_id, range_x, dup_x, CASE WHEN range_x < 0.95 OR dup_x > 0.05 THEN 'reject' ELSE 'accept' END "
    "AS decision FROM r JOIN d USING (batch_id)"
)
