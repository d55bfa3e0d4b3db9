"""Value-occurrence completeness jobs (Com-ML-2) over the sensor readings.

Profiles are learned from ``trusted_readings`` or taken from the expert
``occurrence_specs``; they stay DataFrames and are joined to value counts of
the scored table, so neither side of a large domain reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.functions.columns import normalize_text
from tablequality.operators.completeness import ValueOccurrence, value_counts
from tablequality.plans.common import incoming, trusted
from tablequality.sources.specs import occurrence_profile
from tablequality.sources.tables import CATEGORICAL, read_table

SCORE_COLUMNS = ("subject", "a", "b", "x")


def occurrence_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proportion of trusted rows holding each value of site, status and firmware."""
    return ValueOccurrence(CATEGORICAL).fit(trusted(spark, data_dir)).profile


def occurrence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the expected value occurrences that incoming readings contain, per column."""
    model = ValueOccurrence(CATEGORICAL).fit(trusted(spark, data_dir))
    return model.score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "occurrence_specs")


def occurrence_specified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of incoming readings against the expert 'status_expected' proportions."""
    expected = occurrence_profile(_specs(spark, data_dir), "status_expected")
    measure = ValueOccurrence(["status"], expected=expected)
    return measure.score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def occurrence_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expert status proportions; site and firmware proportions learned from trusted readings."""
    expected = occurrence_profile(_specs(spark, data_dir), "status_expected")
    model = ValueOccurrence(CATEGORICAL, expected=expected).fit(trusted(spark, data_dir))
    return model.score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def occurrence_score_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily status occurrence completeness (day of ts) against trusted proportions."""
    model = ValueOccurrence(["status"]).fit(trusted(spark, data_dir))
    df = incoming(spark, data_dir).withColumn("day", F.to_date("ts"))
    return model.score(df, by="day").select("day", "a", "b", "x")


def label_occurrence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation labels against the expert 'label_expected' proportions, exact spelling."""
    expected = occurrence_profile(_specs(spark, data_dir), "label_expected")
    measure = ValueOccurrence(["label"], expected=expected)
    return measure.score(read_table(spark, data_dir, "annotations")).select(*SCORE_COLUMNS)


def _status_key(values):
    key = normalize_text(values)
    return F.when(key != F.lit(""), key)


def status_occurrence_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status occurrence where case, width and surrounding white space do not matter."""
    model = ValueOccurrence(["status"], key=_status_key).fit(trusted(spark, data_dir))
    return model.score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def occurrence_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical column and trusted value: how far incoming readings fall short of its expectation.

    The per-value breakdown of the occurrence score, showing which sites,
    statuses or firmware versions are missing from a load.
    """
    model = ValueOccurrence(list(CATEGORICAL)).fit(trusted(spark, data_dir))
    return model.shortfalls(incoming(spark, data_dir))


def tag_occurrence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence completeness of installation tags, each list element one occurrence."""
    model = ValueOccurrence(["tags"], elements=True).fit(trusted(spark, data_dir))
    return model.score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def occurrence_score_per_spec_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expert occurrence spec set against the column it names, in one plan.

    The 'label' column is read from annotations, every other column from the
    incoming readings. Each table is counted once for all spec sets: value
    counts of the named columns are joined to the spec rows on (column,
    value), and one aggregate per (spec set, column) adds up the terms. Only
    the distinct column names reach the driver, which the table schemas bound.
    """
    specs = _specs(spark, data_dir).select(
        "spec_set", F.col("column_name").alias("subject"), "value", "proportion"
    )
    tables = {"annotations": read_table(spark, data_dir, "annotations"),
              "incoming_readings": incoming(spark, data_dir)}
    known = {c for df in tables.values() for c in df.columns}
    names = [r["subject"] for r in specs.select("subject").distinct().limit(len(known) + 1).collect()]
    unknown = sorted(str(c) for c in names if c not in known)
    if unknown:
        raise ValueError(f"occurrence specs name unknown columns {unknown}")
    by_table = {
        "annotations": sorted(c for c in names if c == "label"),
        "incoming_readings": sorted(c for c in names if c != "label"),
    }
    named = [(t, cols) for t, cols in sorted(by_table.items()) if cols]
    if not named:
        return spark.createDataFrame([], "spec_set string, subject string, a double, b double, x double")
    # n is the row count of the column's table: a scan that reads no columns.
    # One row per named column: the size bound that makes broadcasting safe.
    n = _union([
        tables[t].agg(F.count(F.lit(1)).alias("n")).select(
            F.explode(F.array(*[F.lit(c) for c in cols])).alias("subject"), "n")
        for t, cols in named
    ])
    observed = _union([value_counts(tables[t], cols).select("subject", "value", "k") for t, cols in named])
    terms = (
        specs.join(F.broadcast(n), "subject")
        .join(observed, ["subject", "value"], "left")
        .select("spec_set", "subject", (F.col("proportion") * F.col("n")).alias("e"),
                F.coalesce(F.col("k"), F.lit(0)).cast("double").alias("k"))
    )
    scored = terms.groupBy("spec_set", "subject").agg(
        F.sum(F.least("k", "e")).alias("a"), F.sum("e").alias("b")
    )
    return scored.select("spec_set", "subject", "a", "b", F.try_divide("a", "b").alias("x"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def firmware_occurrence_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the incoming firmware mix reaches the expert rollout plan.

    One row per planned value (expected e, observed k, met = min(k, e)) and a
    totals row with value null. Firmware counts (a partial aggregate, one row
    per distinct build) are joined to the plan rows, so a plan of any length
    stays on the executors; n comes from a scan that reads no columns.
    """
    plan = _specs(spark, data_dir).where(F.col("spec_set") == "firmware_rollout").select("value", "proportion")
    df = incoming(spark, data_dir)
    n = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(F.col("firmware").alias("value")).agg(F.count(F.lit(1)).alias("k"))
    per_value = (
        plan.join(counts, "value", "left")
        .select(
            "value",
            (F.col("proportion") * n).alias("expected"),
            F.coalesce(F.col("k"), F.lit(0)).cast("long").alias("observed"),
        )
        .withColumn("met", F.least(F.col("observed").cast("double"), F.col("expected")))
    )
    totals = per_value.agg(
        F.lit(None).cast("string").alias("value"),
        F.coalesce(F.sum("expected"), F.lit(0.0)).alias("expected"),
        F.coalesce(F.sum("observed"), F.lit(0)).cast("long").alias("observed"),
        F.coalesce(F.sum("met"), F.lit(0.0)).alias("met"),
    )
    return per_value.unionByName(totals)



# Reference SQL (DuckDB) for the jobs above, over the tables registered as
# views under their names. Profiles are paired with every scored group, the
# literal definition of the measure.


def _cells(table: str, columns: tuple[str, ...], group: str = "") -> str:
    extra = f"{group} AS g, " if group else ""
    return " UNION ALL ".join(
        f"SELECT {extra}'{c}' AS subject, CAST({c} AS VARCHAR) AS value FROM {table}" for c in columns
    )


def _occurrence_sql(
    profile: str, table: str, columns: tuple[str, ...], group: str = "", group_name: str = ""
) -> str:
    """Occurrence scores of ``table`` against the CTE body ``profile`` (subject, value, proportion)."""
    g = "g, " if group else ""
    join_g = " AND k.g = n.g" if group else ""
    return (
        f"WITH profile AS ({profile}), cells AS ({_cells(table, columns, group)}), "
        f"n AS (SELECT {g}subject, count(*) AS n FROM cells GROUP BY ALL), "
        f"k AS (SELECT {g}subject, value, count(*) AS k FROM cells WHERE value IS NOT NULL GROUP BY ALL), "
        f"terms AS (SELECT {'n.g, ' if group else ''}n.subject, p.proportion * n.n AS e, coalesce(k.k, 0) AS k "
        f"FROM n JOIN profile p ON p.subject = n.subject "
        f"LEFT JOIN k ON k.subject = n.subject AND k.value = p.value{join_g}), "
        f"scored AS (SELECT {'n.g, ' if group else ''}n.subject, coalesce(sum(least(t.k, t.e)), 0) AS a, "
        f"coalesce(sum(t.e), 0) AS b FROM n LEFT JOIN terms t ON t.subject = n.subject"
        f"{' AND t.g = n.g' if group else ''} GROUP BY ALL) "
        f"SELECT {'g AS ' + group_name + ', ' if group else ''}subject, CAST(a AS DOUBLE) AS a, "
        f"CAST(b AS DOUBLE) AS b, CASE WHEN b > 0 THEN a / b END AS x FROM scored"
    )


_LEARNED = (
    "SELECT subject, value, count(*) / any_value(total) AS proportion FROM ("
    + _cells("trusted_readings", ("site", "status", "firmware"))
    + ") c, (SELECT count(*) AS total FROM trusted_readings) t WHERE value IS NOT NULL GROUP BY subject, value"
)


def _spec(spec_set: str) -> str:
    return (
        "SELECT column_name AS subject, value, proportion FROM occurrence_specs "
        f"WHERE spec_set = '{spec_set}'"
    )


OCCURRENCE_FIT_SQL = _LEARNED
OCCURRENCE_SCORE_SQL = _occurrence_sql(_LEARNED, "incoming_readings", ("site", "status", "firmware"))
OCCURRENCE_SPECIFIED_SQL = _occurrence_sql(_spec("status_expected"), "incoming_readings", ("status",))
OCCURRENCE_PARTIAL_SQL = _occurrence_sql(
    f"SELECT * FROM ({_LEARNED}) WHERE subject <> 'status' UNION ALL {_spec('status_expected')}",
    "incoming_readings",
    ("site", "status", "firmware"),
)
LABEL_OCCURRENCE_SCORE_SQL = _occurrence_sql(_spec("label_expected"), "annotations", ("label",))
OCCURRENCE_SCORE_DAILY_SQL = (
    "SELECT day, a, b, x FROM ("
    + _occurrence_sql(
        f"SELECT * FROM ({_LEARNED}) WHERE subject = 'status'", "incoming_readings", ("status",),
        "CAST(ts AS DATE)",
        "day",
    )
    + ")"
)

TAG_OCCURRENCE_SCORE_SQL = (
    "WITH tn AS (SELECT count(*) AS n FROM trusted_readings), "
    "profile AS (SELECT tag AS value, count(*) / any_value(tn.n) AS proportion "
    "FROM (SELECT unnest(tags) AS tag FROM trusted_readings) t, tn WHERE tag IS NOT NULL GROUP BY tag), "
    "n AS (SELECT count(*) AS n FROM incoming_readings), "
    "k AS (SELECT tag AS value, count(*) AS k FROM (SELECT unnest(tags) AS tag FROM incoming_readings) "
    "WHERE tag IS NOT NULL GROUP BY tag), "
    "terms AS (SELECT p.proportion * n.n AS e, coalesce(k.k, 0) AS k FROM profile p CROSS JOIN n "
    "LEFT JOIN k USING (value)) "
    "SELECT 'tags' AS subject, CAST(coalesce(sum(least(k, e)), 0) AS DOUBLE) AS a, "
    "CAST(coalesce(sum(e), 0) AS DOUBLE) AS b, "
    "CASE WHEN sum(e) > 0 THEN sum(least(k, e)) / sum(e) END AS x FROM terms"
)

OCCURRENCE_SCORE_PER_SPEC_SET_SQL = (
    "WITH specs AS (SELECT spec_set, column_name AS subject, value, proportion FROM occurrence_specs), "
    "cells AS (SELECT 'label' AS subject, label AS value, count(*) OVER () AS n FROM annotations "
    "UNION ALL " + " UNION ALL ".join(
        f"SELECT '{c}', {c}, count(*) OVER () FROM incoming_readings" for c in ("site", "status", "firmware")
    ) + "), n AS (SELECT subject, any_value(n) AS n FROM cells GROUP BY subject), "
    "k AS (SELECT subject, value, count(*) AS k FROM cells WHERE value IS NOT NULL GROUP BY ALL), "
    "terms AS (SELECT s.spec_set, s.subject, s.proportion * n.n AS e, coalesce(k.k, 0) AS k FROM specs s "
    "JOIN n USING (subject) LEFT JOIN k ON k.subject = s.subject AND k.value = s.value) "
    "SELECT spec_set, subject, CAST(sum(least(k, e)) AS DOUBLE) AS a, CAST(sum(e) AS DOUBLE) AS b, "
    "CASE WHEN sum(e) > 0 THEN sum(least(k, e)) / sum(e) END AS x FROM terms GROUP BY spec_set, subject"
)

FIRMWARE_OCCURRENCE_ROLLOUT_SQL = (
    "WITH plan AS (SELECT value, proportion FROM occurrence_specs WHERE spec_set = 'firmware_rollout'), "
    "n AS (SELECT count(*) AS n FROM incoming_readings), "
    "k AS (SELECT firmware AS value, count(*) AS k FROM incoming_readings GROUP BY firmware), "
    "rows AS (SELECT p.value, p.proportion * n.n AS expected, CAST(coalesce(k.k, 0) AS BIGINT) AS observed, "
    "least(coalesce(k.k, 0), p.proportion * n.n) AS met FROM plan p CROSS JOIN n LEFT JOIN k USING (value)) "
    "SELECT value, expected, observed, met FROM rows UNION ALL "
    "SELECT NULL, sum(expected), CAST(sum(observed) AS BIGINT), sum(met) FROM rows"
)

OCCURRENCE_SHORTFALL_SQL = (
    f"WITH profile AS ({_LEARNED}), cells AS ({_cells('incoming_readings', ('site', 'status', 'firmware'))}), "
    "n AS (SELECT subject, count(*) AS n FROM cells GROUP BY subject), "
    "k AS (SELECT subject, value, count(*) AS k FROM cells WHERE value IS NOT NULL GROUP BY ALL), "
    "e AS (SELECT p.subject, p.value, p.proportion, p.proportion * n.n AS expected, coalesce(k.k, 0) AS observed "
    "FROM profile p JOIN n ON n.subject = p.subject LEFT JOIN k ON k.subject = p.subject AND k.value = p.value) "
    "SELECT subject, value, proportion, expected, observed, greatest(expected - observed, 0.0) AS shortfall, "
    "CASE WHEN expected <> 0 THEN least(observed, expected) / expected END AS covered FROM e"
)
