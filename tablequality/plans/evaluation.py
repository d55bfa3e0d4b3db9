"""Detection evaluation: how well range flags find cells known to be corrupted.

The injection log names cells by reading_id and column. It is turned into one
row per reading_id with a flag per measured column (a partial aggregate, so a
reading logged many times is one row), then left-joined to the readings on
the reading_id. Adaptive execution broadcasts the log's side when it is small
and otherwise uses a shuffled join; reading ids are not skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.operators.backtest import backtest
from tablequality.operators.calibration import calibrate_intervals
from tablequality.operators.evaluation import detection_eval as evaluate
from tablequality.operators.evaluation import dirty_copies
from tablequality.operators.evaluation import inject_outliers as inject
from tablequality.operators.accuracy import RangeAccuracy
from tablequality.plans.common import incoming, learned_ranges, trusted
from tablequality.plans.reports import ReadingProfile
from tablequality.sources.specs import load_range_specs
from tablequality.sources.tables import CATEGORICAL, MEASURED, read_table


def injected_by_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per logged reading_id with a boolean ``<column>_inj`` per measured column."""
    log = read_table(spark, data_dir, "injected_cells")
    return log.groupBy("reading_id").agg(
        *[F.max(F.col("column_name") == F.lit(c)).alias(f"{c}_inj") for c in MEASURED]
    )


def _evaluate(spark: SparkSession, data_dir: str, model) -> DataFrame:
    df = incoming(spark, data_dir).select("reading_id", *MEASURED)
    joined = df.join(injected_by_reading(spark, data_dir), "reading_id", "left")
    flagged = model.outside(joined)
    injected = {c: F.col(f"{c}_inj") for c in MEASURED}
    return evaluate(joined, flagged, injected)


def evaluate_range_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of learned-range flags against the injection log, per column."""
    scores = _evaluate(spark, data_dir, learned_ranges(spark, data_dir))
    return scores.select("subject", "injected", "flagged", "tp", "fp", "fn", "precision", "recall")


def detection_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the expert 'datasheet' range flags against the injection log."""
    specs = load_range_specs(read_table(spark, data_dir, "range_specs"), "datasheet", MEASURED)
    if len({s.inclusive for s in specs}) > 1:
        raise ValueError("the datasheet spec set mixes open and closed intervals")
    model = RangeAccuracy(
        [s.column for s in specs],
        low={s.column: s.low for s in specs},
        high={s.column: s.high for s in specs},
        inclusive=all(s.inclusive for s in specs),
    ).resolve()
    scores = _evaluate(spark, data_dir, model)
    return scores.select("subject", "tp", "fp", "fn", "precision", "recall")


def calibrate_range_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The limits of each measured column that best separate cells logged as corrupted from all others."""
    readings = incoming(spark, data_dir).select("reading_id", *MEASURED)
    logged = readings.join(injected_by_reading(spark, data_dir), "reading_id", "left")
    return calibrate_intervals(logged, {c: F.col(f"{c}_inj") for c in MEASURED})


def detection_recall_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of learned-range flags per injected column and error kind.

    Every log row counts the named column of every incoming row with its
    reading_id; the log is joined to the readings on reading_id. A kind whose
    readings are all gone has nothing injected and no recall.
    """
    model = learned_ranges(spark, data_dir)
    readings = incoming(spark, data_dir).select("reading_id", *MEASURED)
    flags = readings.select("reading_id", *[v.alias(f"{c}_out") for c, v in model.outside(readings).items()])
    log = read_table(spark, data_dir, "injected_cells").select("reading_id", "column_name", "error_kind")
    joined = log.join(flags.withColumn("found", F.lit(True)), "reading_id", "left")
    flag = F.coalesce(
        *[F.when(F.col("column_name") == F.lit(c), F.coalesce(F.col(f"{c}_out"), F.lit(False))) for c in MEASURED],
        F.lit(False),
    )
    per_kind = joined.groupBy("column_name", "error_kind").agg(
        F.count("found").alias("injected"), F.count_if(flag).alias("caught")
    )
    return per_kind.select(
        F.col("column_name").alias("subject"),
        "error_kind",
        "injected",
        "caught",
        F.try_divide(F.col("caught").cast("double"), F.col("injected").cast("double")).alias("recall"),
    )


def inject_outliers(spark: SparkSession, data_dir: str, error_rate: float = 0.1, seed: int = 42) -> DataFrame:
    """A corrupted copy of the trusted readings with exactly a tenth of each column's cells replaced."""
    return inject(trusted(spark, data_dir).select("reading_id", *MEASURED), MEASURED, error_rate, seed)


#: Readings from this day on are held out from learning where error rates are tried.
HELD_OUT_FROM = "2025-12-01"
ERROR_RATES = (0.0, 0.05, 0.1, 0.2)


def measure_response_curve(
    spark: SparkSession, data_dir: str, rates: Sequence[float] = ERROR_RATES, held_out_from: str = HELD_OUT_FROM, seed: int = 42
) -> DataFrame:
    """Quality reports of held-out trusted readings with outliers, unknown values or copied rows at rising error rates.

    Each kind of error should move its own measure only. Outliers lie outside the range of all trusted readings, and the
    unknown value is a text longer than any learned one.
    """
    readings = trusted(spark, data_dir)
    early = F.coalesce(F.col("ts") < F.lit(held_out_from).cast("timestamp_ntz"), F.lit(False))
    profile, everything = ReadingProfile.learn(readings.where(early)), learned_ranges(spark, data_dir)
    longest = profile.occurrences.profile.agg(F.max(F.length("value"))).collect()[0][0] or 0
    unknown = dict.fromkeys(CATEGORICAL, "never seen before".ljust(longest + 1, "."))
    bounds = {c: (float(everything.low[c]), float(everything.high[c])) for c in MEASURED}
    dirty = dirty_copies(readings.where(~early), rates, bounds, unknown, "reading_id", seed)
    by = ["error_kind", "error_rate"]
    return profile.score(dirty, by).select(*by, "measure", "subject", "a", "b", "x")


def backtest_trusted_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of each month of trusted readings against the profile of all earlier months."""
    month = F.to_date(F.date_trunc("month", "ts"))
    return backtest(trusted(spark, data_dir), month, MEASURED, CATEGORICAL).withColumnRenamed("period", "month")


# Reference SQL (DuckDB) for the jobs above, over the tables registered as
# views under their names.


def _detection_sql(bounds: str, columns: str) -> str:
    cells = " UNION ALL ".join(
        f"SELECT i.reading_id, '{c}' AS subject, "
        f"coalesce({c} IS NOT NULL AND NOT isnan({c}) AND ({c} < b.{c}_lo OR {c} > b.{c}_hi), false) AS flagged "
        f"FROM incoming_readings i, bounds b"
        for c in MEASURED
    )
    return (
        f"WITH bounds AS ({bounds}), cells AS ({cells}), "
        "inj AS (SELECT DISTINCT reading_id, column_name AS subject FROM injected_cells), "
        "j AS (SELECT c.subject, c.flagged, inj.reading_id IS NOT NULL AS injected FROM cells c "
        "LEFT JOIN inj ON inj.reading_id = c.reading_id AND inj.subject = c.subject), "
        "t AS (SELECT subject, count(*) FILTER (WHERE injected) AS injected, count(*) FILTER (WHERE flagged) AS flagged, "
        "count(*) FILTER (WHERE flagged AND injected) AS tp, count(*) FILTER (WHERE flagged AND NOT injected) AS fp, "
        "count(*) FILTER (WHERE injected AND NOT flagged) AS fn FROM j GROUP BY subject) "
        f"SELECT {columns}, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, "
        "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM t"
    )


_LEARNED_BOUNDS = "SELECT " + ", ".join(
    f"min({c}) FILTER (WHERE NOT isnan({c})) AS {c}_lo, max({c}) FILTER (WHERE NOT isnan({c})) AS {c}_hi"
    for c in MEASURED
) + " FROM trusted_readings"

_DATASHEET_BOUNDS = "SELECT " + ", ".join(
    f"any_value(low) FILTER (WHERE column_name = '{c}') AS {c}_lo, "
    f"any_value(high) FILTER (WHERE column_name = '{c}') AS {c}_hi"
    for c in MEASURED
) + " FROM range_specs WHERE spec_set = 'datasheet'"

_COUNTS = ", ".join(f"CAST({n} AS BIGINT) AS {n}" for n in ("injected", "flagged", "tp", "fp", "fn"))
EVALUATE_RANGE_DETECTION_SQL = _detection_sql(_LEARNED_BOUNDS, "subject, " + _COUNTS)
DETECTION_EVAL_SQL = _detection_sql(
    _DATASHEET_BOUNDS, "subject, " + ", ".join(f"CAST({n} AS BIGINT) AS {n}" for n in ("tp", "fp", "fn"))
)

DETECTION_RECALL_BY_KIND_SQL = (
    f"WITH b AS ({_LEARNED_BOUNDS}), j AS (SELECT l.column_name, l.error_kind, i.found, CASE l.column_name "
    + " ".join(
        f"WHEN '{c}' THEN coalesce(i.{c} IS NOT NULL AND NOT isnan(i.{c}) AND (i.{c} < b.{c}_lo OR i.{c} > b.{c}_hi), false)"
        for c in MEASURED
    )
    + " ELSE false END AS flagged FROM injected_cells l LEFT JOIN (SELECT *, true AS found FROM incoming_readings) i USING (reading_id), b) "
    "SELECT column_name AS subject, error_kind, CAST(count(found) AS BIGINT) AS injected, "
    "CAST(count(*) FILTER (WHERE flagged) AS BIGINT) AS caught, "
    "count(*) FILTER (WHERE flagged) / nullif(count(found), 0) AS recall FROM j GROUP BY column_name, error_kind"
)

_MONTHS = (
    "r AS (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM trusted_readings), "
    "months AS (SELECT month, count(*) AS n, (SELECT count(*) FROM r e WHERE e.month < m.month) AS earlier FROM r m GROUP BY month)"
)
BACKTEST_TRUSTED_PROFILE_SQL = f"WITH {_MONTHS}, scores AS (" + " UNION ALL ".join(
    f"SELECT r.month, 'Acc-I-7' AS measure, '{c}' AS subject, CASE WHEN any_value(lo) IS NOT NULL THEN "
    f"count(*) FILTER (WHERE NOT isnan({c}) AND {c} >= lo AND {c} <= hi) END AS a, count(*) FILTER (WHERE NOT isnan({c})) AS b FROM r JOIN "
    f"(SELECT m.month, min(e.{c}) FILTER (WHERE NOT isnan(e.{c})) AS lo, max(e.{c}) FILTER (WHERE NOT isnan(e.{c})) AS hi "
    f"FROM months m JOIN r e ON e.month < m.month GROUP BY m.month) USING (month) GROUP BY r.month"
    for c in MEASURED
) + " UNION ALL " + " UNION ALL ".join(
    f"SELECT m.month, 'Com-ML-2', '{c}', coalesce(sum(least(e, k)), 0), coalesce(sum(e), 0) FROM months m LEFT JOIN "
    f"(SELECT m.month, v.{c}, count(*) * any_value(m.n) / any_value(m.earlier) AS e, "
    f"(SELECT count(*) FROM r WHERE r.month = m.month AND r.{c} = v.{c}) AS k "
    f"FROM months m JOIN r v ON v.month < m.month WHERE v.{c} IS NOT NULL GROUP BY m.month, v.{c}) USING (month) WHERE m.earlier > 0 GROUP BY m.month"
    for c in CATEGORICAL
) + ") SELECT month, measure, subject, CAST(a AS DOUBLE) AS a, CAST(b AS DOUBLE) AS b, a / nullif(b, 0) AS x FROM scores"
