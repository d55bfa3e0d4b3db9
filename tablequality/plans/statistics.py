"""Distribution, drift and matrix statistics over the sensor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.functions.columns import finite, normalize_text, quoted
from tablequality.operators.base import StatisticMeasure, join_on_keys
from tablequality.operators.joint_drift import JointDrift
from tablequality.operators.statistics import DistributionDistance, SampleTightness, gram_matrix, paired_distance
from tablequality.plans.common import incoming, trusted
from tablequality.sources.tables import MEASURED


def _finite(c: str) -> Column:
    return F.when(finite(quoted(c)), quoted(c))


def mean_shift() -> StatisticMeasure:
    """Shift of the mean of each measured column, in trusted standard deviations.

    Learned: mean and population standard deviation of the trusted finite
    values. Score: ``|mean(scored finite values) - mean| / sd``, null when the
    scored column has no finite value or the deviation is 0.
    """
    return StatisticMeasure(
        columns=MEASURED,
        learn=lambda c: {"mean_trusted": F.avg(_finite(c)), "sd_trusted": F.stddev_pop(_finite(c))},
        observe=lambda c: {"mean_incoming": F.avg(_finite(c))},
        statistic=lambda learned, observed: F.try_divide(
            F.abs(observed["mean_incoming"] - learned["mean_trusted"]),
            F.when(learned["sd_trusted"] != 0, learned["sd_trusted"]),
        ),
        measure_id="mean_shift",
    )


def custom_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-defined score-only measure with its own learned profile: the mean shift."""
    fitted = mean_shift().fit(trusted(spark, data_dir))
    scores = fitted.score(incoming(spark, data_dir))
    return scores.select("subject", "mean_trusted", "sd_trusted", "mean_incoming", "x")


def distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total variation distance between trusted and incoming distributions per column (Con-ML-2)."""
    model = DistributionDistance(categorical=["status", "site"], numeric=MEASURED).fit(trusted(spark, data_dir))
    return model.score(incoming(spark, data_dir)).select("subject", "x")


def detect_joint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model tells incoming from trusted readings by all columns, and by all but each one.

    A column whose absence lowers the score is behind the drift.
    """
    drift = JointDrift("reading_id", categorical=["site", "status", "firmware"], numeric=MEASURED)
    return drift.score(trusted(spark, data_dir), incoming(spark, data_dir))


def distance_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each normalised site: its incoming distributions against its own trusted ones.

    Status, firmware and the binned measured columns (bins over the trusted
    range of all sites) are compared per site key (NFKC, trimmed,
    lower-cased), so a site whose readings moved stands out even when the
    table as a whole looks stable. Counts are taken per raw site name first;
    the normalisation then runs on the counted rows only and the counts are
    re-added per key. A site with no trusted value for a column gets a null x.
    """
    model = DistributionDistance(categorical=["status", "firmware"], numeric=MEASURED).fit(trusted(spark, data_dir))

    def keyed(df: DataFrame) -> DataFrame:
        counts = model.counts(df, by=["site"])
        return counts.select(normalize_text("site").alias("site_key"), "subject", "value", "k")

    scores = paired_distance(keyed(incoming(spark, data_dir)), keyed(trusted(spark, data_dir)), ["site_key"])
    return scores.select("site_key", "subject", "n", "x")


def drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly total variation distance of the incoming status distribution from the trusted one.

    Weeks start on Monday. A week with no non-null status has n = 0 and a null x.
    """
    df = incoming(spark, data_dir).withColumn("week", F.to_date(F.date_trunc("week", "ts")))
    model = DistributionDistance(categorical=["status"]).fit(trusted(spark, data_dir))
    per_week = model.score(df, by="week").select("week", "n", "x")
    weeks = df.select("week").distinct()
    return join_on_keys(weeks, per_week, ["week"], "left").select(
        "week", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "x"
    )


def sample_tightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the extreme eigenvalues of the Gram matrix of the measured columns (Sim-ML-2)."""
    return SampleTightness(MEASURED).score(incoming(spark, data_dir))


def gram_matrix_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gram matrix entries of the measured columns per site (as stored), rows with all values finite."""
    return gram_matrix(incoming(spark, data_dir), MEASURED, by="site").select("site", "col_i", "col_j", "n", "g")


# Reference SQL (DuckDB) for the jobs above, over the tables registered as
# views under their names.

CUSTOM_STATISTIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS subject, t.m AS mean_trusted, t.s AS sd_trusted, i.m AS mean_incoming, "
    f"CASE WHEN t.s <> 0 THEN abs(i.m - t.m) / t.s END AS x FROM "
    f"(SELECT avg({c}) FILTER (WHERE isfinite({c})) AS m, stddev_pop({c}) FILTER (WHERE isfinite({c})) AS s "
    f"FROM trusted_readings) t, (SELECT avg({c}) FILTER (WHERE isfinite({c})) AS m FROM incoming_readings) i"
    for c in MEASURED
)


def _freq(table: str) -> str:
    """Relative frequencies per subject of status and site values and of binned measured values."""
    bins = " UNION ALL ".join(
        f"SELECT '{c}' AS subject, CAST(CASE WHEN {c} < {c}_lo THEN 0 WHEN {c} > {c}_hi THEN 11 "
        f"ELSE least(floor(({c} - {c}_lo) / ({c}_hi - {c}_lo) * 10) + 1, 10) END AS BIGINT)::VARCHAR AS value "
        f"FROM {table}, edges WHERE {c} IS NOT NULL AND NOT isnan({c})"
        for c in MEASURED
    )
    cats = " UNION ALL ".join(
        f"SELECT '{c}' AS subject, {c} AS value FROM {table} WHERE {c} IS NOT NULL" for c in ("status", "site")
    )
    return (
        f"SELECT subject, value, count(*) / sum(count(*)) OVER (PARTITION BY subject) AS p "
        f"FROM ({cats} UNION ALL {bins}) GROUP BY subject, value"
    )


DISTRIBUTION_DISTANCE_SQL = (
    "WITH edges AS (SELECT " + ", ".join(
        f"min({c}) FILTER (WHERE NOT isnan({c})) AS {c}_lo, max({c}) FILTER (WHERE NOT isnan({c})) AS {c}_hi"
        for c in MEASURED
    ) + " FROM trusted_readings), "
    f"t AS ({_freq('trusted_readings')}), i AS ({_freq('incoming_readings')}) "
    "SELECT coalesce(t.subject, i.subject) AS subject, 0.5 * sum(abs(coalesce(t.p, 0) - coalesce(i.p, 0))) AS x "
    "FROM t FULL OUTER JOIN i ON t.subject = i.subject AND t.value = i.value GROUP BY ALL"
)

DRIFT_BY_WEEK_SQL = (
    "WITH t AS (SELECT status, count(*) / sum(count(*)) OVER () AS p FROM trusted_readings "
    "WHERE status IS NOT NULL GROUP BY status), "
    "w AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week, status FROM incoming_readings), "
    "weeks AS (SELECT week, count(status) AS n FROM w GROUP BY week), "
    "f AS (SELECT week, status, count(*) / sum(count(*)) OVER (PARTITION BY week) AS p FROM w "
    "WHERE status IS NOT NULL GROUP BY week, status), "
    "pairs AS (SELECT weeks.week, t.status FROM weeks, t WHERE weeks.n > 0 UNION "
    "SELECT week, status FROM f), "
    "d AS (SELECT pairs.week, 0.5 * sum(abs(coalesce(t.p, 0) - coalesce(f.p, 0))) AS x FROM pairs "
    "LEFT JOIN t ON t.status = pairs.status LEFT JOIN f ON f.week IS NOT DISTINCT FROM pairs.week "
    "AND f.status = pairs.status "
    "GROUP BY pairs.week) "
    "SELECT weeks.week, CAST(weeks.n AS BIGINT) AS n, d.x FROM weeks "
    "LEFT JOIN d ON d.week IS NOT DISTINCT FROM weeks.week"
)

_PAIRS = [(MEASURED[i], MEASURED[j]) for i in range(3) for j in range(i, 3)]
GRAM_MATRIX_BY_SITE_SQL = (
    "WITH r AS (SELECT * FROM incoming_readings WHERE "
    + " AND ".join(f"isfinite({c})" for c in MEASURED)
    + ") " + " UNION ALL ".join(
        f"SELECT site, '{a}' AS col_i, '{b}' AS col_j, CAST(count(*) AS BIGINT) AS n, sum({a} * {b}) AS g "
        f"FROM r GROUP BY site"
        for a, b in _PAIRS
    )
)
