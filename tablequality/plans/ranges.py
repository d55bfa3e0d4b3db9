"""Range accuracy jobs over the sensor readings.

Each job takes the session and the folder holding the tables, and returns a
lazy DataFrame (jobs that must persist their result write it first and return
the written table). Bounds are learned from ``trusted_readings`` with one
aggregate and enter the scoring plans as literals, so every score below is a
single pruned scan of ``incoming_readings`` with a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablequality.functions.columns import finite, normalize_text, quoted, range_condition, without_nan
from tablequality.operators.accuracy import OutlierRisk, RangeAccuracy
from tablequality.operators.intervals import score_intervals
from tablequality.plans.common import incoming, learned_ranges, score_ranges, trusted
from tablequality.sources.specs import load_range_specs, resolve_range_table, resolve_ranges
from tablequality.sources.store import job_folder, new_run_id, write_table
from tablequality.sources.tables import MEASURED, read_table

SCORE_COLUMNS = ("subject", "a", "b", "x")
#: Tasks among which the readings of one device are dealt where they meet its own bounds.
SHARES = 16


def range_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required interval per measured column: trusted minimum and maximum."""
    return learned_ranges(spark, data_dir).profile(spark)


def range_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell range condition of every incoming reading (1.0 in, 0.0 out, null out of scope)."""
    model = learned_ranges(spark, data_dir)
    flagged = model.predict(incoming(spark, data_dir), suffix="_u")
    return flagged.select("reading_id", *[f"{c}_u" for c in MEASURED])


def range_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incoming cells inside the trusted interval, per measured column."""
    return learned_ranges(spark, data_dir).score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def range_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range score with open intervals: a value equal to a bound is outside."""
    model = learned_ranges(spark, data_dir, inclusive=False)
    return model.score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def range_scalar_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and humidity against one given interval [0, 100]; reads no trusted data."""
    measure = RangeAccuracy(["temperature", "humidity"], low=0.0, high=100.0)
    return measure.score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def _spec_scores(spark: SparkSession, data_dir: str, spec_set: str, learn: bool) -> DataFrame:
    specs = load_range_specs(read_table(spark, data_dir, "range_specs"), spec_set, MEASURED)
    resolved = resolve_ranges(specs, trusted(spark, data_dir) if learn else None)
    return score_ranges(incoming(spark, data_dir), resolved)


def range_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming readings against the expert 'datasheet' bounds, per column."""
    scores = _spec_scores(spark, data_dir, "datasheet", learn=False)
    return scores.select("subject", "low", "high", "a", "b", "x")


def range_partial_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'partial' spec set, each missing bound learned from trusted readings."""
    scores = _spec_scores(spark, data_dir, "partial", learn=True)
    return scores.select("subject", "low", "high", "a", "b", "x")


def range_score_per_spec_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expert range spec set at once, in one scan of the incoming readings whatever their number."""
    resolved = resolve_range_table(read_table(spark, data_dir, "range_specs"), trusted(spark, data_dir))
    intervals = resolved.select("spec_set", F.col("column_name").alias("subject"), "low", "high", "inclusive")
    return score_intervals(incoming(spark, data_dir), intervals).drop("inclusive")


def resolve_expert_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bounds actually used by every spec row, with missing ones learned; written as a table."""
    resolved = resolve_range_table(read_table(spark, data_dir, "range_specs"), trusted(spark, data_dir))
    return write_table(resolved, f"{job_folder(spark, 'resolved_ranges', data_dir)}/{new_run_id()}")


def range_score_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range score per device and column against bounds learned from all trusted readings."""
    scores = learned_ranges(spark, data_dir).score(incoming(spark, data_dir), by="device_id")
    return scores.select("device_id", *SCORE_COLUMNS)


def range_score_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range score per normalised site (NFKC, trimmed, lower-cased) and column.

    Scores are first summed per raw site name, so the normalisation runs on a
    handful of distinct names instead of every row, then re-added per key.
    """
    per_site = learned_ranges(spark, data_dir).score(incoming(spark, data_dir), by="site")
    keyed = per_site.select(normalize_text("site").alias("site_key"), "subject", "a", "b")
    summed = keyed.groupBy("site_key", "subject").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    return summed.select("site_key", "subject", "a", "b", F.try_divide("a", "b").alias("x"))


def range_score_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range score per load batch and measured column, against the trusted interval."""
    model = learned_ranges(spark, data_dir)
    return model.score(incoming(spark, data_dir), by="batch_id").select("batch_id", *SCORE_COLUMNS)


def out_of_range_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming cell of a measured column outside its trusted interval, one row per cell.

    The long list a data team inspects after a low range score. One pruned
    scan: the three cells of a row become rows with ``inline`` and only the
    cells whose condition is 0.0 are kept; null and NaN cells are out of scope.
    """
    model = learned_ranges(spark, data_dir)
    df = incoming(spark, data_dir)
    conditions = model.conditions(df)
    cells = [
        F.struct(
            F.lit(c).alias("subject"), quoted(c).cast("double").alias("value"),
            F.lit(float(model.low[c])).alias("low"), F.lit(float(model.high[c])).alias("high"),
            conditions[c].alias("u"),
        )
        for c in MEASURED
    ]
    long = df.select("reading_id", "batch_id", F.inline(F.array(*cells)))
    return long.where(F.col("u") == F.lit(0.0)).select("reading_id", "batch_id", "subject", "value", "low", "high")


def range_score_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range score per measurement day (date of ts) and column; late rows count on their day."""
    df = incoming(spark, data_dir).withColumn("day", F.to_date("ts"))
    return learned_ranges(spark, data_dir).score(df, by="day").select("day", *SCORE_COLUMNS)


def worst_devices_top10(spark: SparkSession, data_dir: str, min_cells: int = 100, top: int = 10) -> DataFrame:
    """The ten devices with the lowest combined range score, among devices with at least 100 cells."""
    per_device = learned_ranges(spark, data_dir).score(incoming(spark, data_dir), by="device_id")
    combined = (
        per_device.groupBy("device_id")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .where(F.col("b") >= min_cells)
        .withColumn("x", F.try_divide("a", "b"))
    )
    best = combined.orderBy("x", "device_id").limit(top)
    # A window over at most `top` rows.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy("x", "device_id")).cast("int"))
    return ranked.select("rank", "device_id", "a", "b", "x")


def location_range_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range accuracy of the nested latitude and longitude against the trusted extent."""
    fields = ["location.lat", "location.lon"]

    def flat(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f).alias(f) for f in fields])

    model = RangeAccuracy(fields).fit(flat(trusted(spark, data_dir)))
    return model.score(flat(incoming(spark, data_dir))).select(*SCORE_COLUMNS)


def device_profile_range_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's incoming readings against bounds learned from its own trusted readings.

    The bounds are one row per device. Each comes in ``SHARES`` copies, and the
    readings of a device are dealt over them, so that the busiest device is
    joined in as many tasks.
    """
    t = trusted(spark, data_dir)
    dtypes = {f.name: f.dataType for f in t.schema.fields}
    bounds = t.groupBy("device_id").agg(
        *[F.min(without_nan(quoted(c), dtypes[c])).alias(f"{c}__low") for c in MEASURED],
        *[F.max(without_nan(quoted(c), dtypes[c])).alias(f"{c}__high") for c in MEASURED],
    )
    bounds = bounds.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    readings = incoming(spark, data_dir).select("device_id", *MEASURED, F.pmod("reading_id", F.lit(SHARES)).cast("int").alias("share"))
    df = readings.join(bounds, ["device_id", "share"], "left")
    aggs = []
    for c in MEASURED:
        value = quoted(c)
        in_scope = value.isNotNull() & ~F.isnan(value)
        inside = (value >= F.col(f"{c}__low")) & (value <= F.col(f"{c}__high"))
        aggs += [
            F.first(f"{c}__low").alias(f"{c}__lo"),
            F.first(f"{c}__high").alias(f"{c}__hi"),
            F.count_if(in_scope).alias(f"{c}__b"),
            F.count_if(in_scope & inside).alias(f"{c}__a"),
        ]
    per_device = df.groupBy("device_id").agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("subject"),
            F.col(f"{c}__lo").alias("low"),
            F.col(f"{c}__hi").alias("high"),
            F.when(F.col(f"{c}__lo").isNotNull(), F.col(f"{c}__a").cast("double")).alias("a"),
            F.col(f"{c}__b").cast("double").alias("b"),
        )
        for c in MEASURED
    ]
    long = per_device.select("device_id", F.inline(F.array(*structs)))
    return long.select("device_id", "subject", "low", "high", "a", "b", F.try_divide("a", "b").alias("x"))


def _outliers(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    model = OutlierRisk(MEASURED, k=1.5, exact=exact).fit(trusted(spark, data_dir))
    scores = model.score(incoming(spark, data_dir))
    # Three fence rows, one per measured column.
    return scores.join(F.broadcast(model.fences(spark)), "subject").select(
        "subject", "low", "high", "a", "b", "x"
    )


def outlier_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incoming cells outside Tukey fences (k = 1.5) from exact trusted quartiles."""
    return _outliers(spark, data_dir, exact=True)


def outlier_risk_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier share with fences from approximate trusted quartiles (one aggregate)."""
    return _outliers(spark, data_dir, exact=False)


# Reference SQL (DuckDB) for the jobs above, over the tables registered as
# views under their names. Each states the result independently of the code.

_BOUNDS = "bounds AS (SELECT " + ", ".join(
    f"min({c}) FILTER (WHERE NOT isnan({c})) AS {c}_lo, max({c}) FILTER (WHERE NOT isnan({c})) AS {c}_hi"
    for c in MEASURED
) + " FROM trusted_readings)"


def _cells(by: str = "", by_name: str = "") -> str:
    """Measured cells of incoming readings with their trusted bounds, one row per cell."""
    extra = f"{by} AS {by_name}, " if by else ""
    return " UNION ALL ".join(
        f"SELECT {extra}'{c}' AS subject, {c} AS v, {c}_lo AS lo, {c}_hi AS hi FROM incoming_readings, bounds"
        for c in MEASURED
    )


def range_score_sql(inside: str, by: str = "", by_name: str = "") -> str:
    """Range scores against trusted bounds, optionally per group ``by`` named ``by_name``."""
    extra = f"{by_name}, " if by else ""
    in_scope = "v IS NOT NULL AND NOT isnan(v)"
    return (
        f"WITH {_BOUNDS}, cells AS ({_cells(by, by_name)}) "
        f"SELECT {extra}subject, "
        f"CAST(count(*) FILTER (WHERE {in_scope} AND {inside}) AS DOUBLE) AS a, "
        f"CAST(count(*) FILTER (WHERE {in_scope}) AS DOUBLE) AS b, "
        f"CASE WHEN count(*) FILTER (WHERE {in_scope}) > 0 THEN "
        f"count(*) FILTER (WHERE {in_scope} AND {inside}) / count(*) FILTER (WHERE {in_scope}) END AS x "
        f"FROM cells GROUP BY {extra}subject"
    )


INSIDE = "v >= lo AND v <= hi"

RANGE_FIT_SQL = f"WITH {_BOUNDS} " + " UNION ALL ".join(
    f"SELECT '{c}' AS subject, {c}_lo AS low, {c}_hi AS high FROM bounds" for c in MEASURED
)

RANGE_PREDICT_SQL = f"WITH {_BOUNDS} SELECT reading_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL WHEN {c} >= {c}_lo AND {c} <= {c}_hi THEN 1.0 ELSE 0.0 END "
    f"AS {c}_u"
    for c in MEASURED
) + " FROM incoming_readings, bounds"

RANGE_SCORE_SQL = range_score_sql(INSIDE)
RANGE_EXCLUSIVE_SQL = range_score_sql("v > lo AND v < hi")
RANGE_SCORE_BY_DEVICE_SQL = range_score_sql(INSIDE, "device_id", "device_id")
RANGE_SCORE_DAILY_SQL = range_score_sql(INSIDE, "CAST(ts AS DATE)", "day")

RANGE_SCORE_BY_BATCH_SQL = range_score_sql(INSIDE, "batch_id", "batch_id")

OUT_OF_RANGE_CELLS_SQL = f"WITH {_BOUNDS} " + " UNION ALL ".join(
    f"SELECT reading_id, batch_id, '{c}' AS subject, {c} AS value, {c}_lo AS low, {c}_hi AS high "
    f"FROM incoming_readings, bounds WHERE {c} IS NOT NULL AND NOT isnan({c}) AND ({c} < {c}_lo OR {c} > {c}_hi)"
    for c in MEASURED
)

RANGE_SCALAR_BOUNDS_SQL = (
    "WITH cells AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS subject, {c} AS v FROM incoming_readings" for c in ("temperature", "humidity")
    ) + ") SELECT subject, "
    "CAST(count(*) FILTER (WHERE v >= 0 AND v <= 100) AS DOUBLE) AS a, CAST(count(*) AS DOUBLE) AS b, "
    "CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE v >= 0 AND v <= 100) / count(*) END AS x "
    "FROM cells WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY subject"
)


def _resolved_specs(where: str) -> str:
    """Range specs with every missing bound filled from the trusted minimum or maximum."""
    learned = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}_lo AS t_lo, {c}_hi AS t_hi FROM bounds" for c in MEASURED
    )
    return (
        f"{_BOUNDS}, learned AS ({learned}), specs AS ("
        "SELECT s.spec_set, s.column_name, coalesce(s.low, l.t_lo) AS low, coalesce(s.high, l.t_hi) AS high, "
        "s.inclusive, s.low IS NULL AS low_learned, s.high IS NULL AS high_learned "
        f"FROM range_specs s JOIN learned l USING (column_name) {where})"
    )


def _spec_scores_sql(where: str, columns: str) -> str:
    cells = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM incoming_readings" for c in MEASURED)
    inside = "CASE WHEN inclusive THEN v >= low AND v <= high ELSE v > low AND v < high END"
    return (
        f"WITH {_resolved_specs(where)}, cells AS ({cells}), scored AS ("
        "SELECT spec_set, column_name AS subject, low, high, "
        f"CAST(count(v) FILTER (WHERE NOT isnan(v) AND {inside}) AS DOUBLE) AS a, "
        "CAST(count(v) FILTER (WHERE NOT isnan(v)) AS DOUBLE) AS b "
        "FROM specs JOIN cells USING (column_name) GROUP BY ALL) "
        f"SELECT {columns}, CASE WHEN b > 0 THEN a / b END AS x FROM scored"
    )


RANGE_COLUMN_BOUNDS_SQL = _spec_scores_sql("WHERE spec_set = 'datasheet'", "subject, low, high, a, b")
RANGE_PARTIAL_BOUNDS_SQL = _spec_scores_sql("WHERE spec_set = 'partial'", "subject, low, high, a, b")
RANGE_SCORE_PER_SPEC_SET_SQL = _spec_scores_sql("", "spec_set, subject, low, high, a, b")
RESOLVE_EXPERT_RANGES_SQL = (
    f"WITH {_resolved_specs('')} "
    "SELECT spec_set, column_name, low, high, inclusive, low_learned, high_learned FROM specs"
)

WORST_DEVICES_TOP10_SQL = (
    f"WITH per AS ({RANGE_SCORE_BY_DEVICE_SQL}), dev AS ("
    "SELECT device_id, sum(a) AS a, sum(b) AS b FROM per GROUP BY device_id HAVING sum(b) >= 100) "
    "SELECT CAST(row_number() OVER (ORDER BY a / b, device_id) AS INTEGER) AS rank, device_id, a, b, a / b AS x "
    "FROM dev ORDER BY rank LIMIT 10"
)

LOCATION_RANGE_SCORE_SQL = (
    "WITH b AS (SELECT "
    "min(location.lat) FILTER (WHERE NOT isnan(location.lat)) AS lat_lo, "
    "max(location.lat) FILTER (WHERE NOT isnan(location.lat)) AS lat_hi, "
    "min(location.lon) FILTER (WHERE NOT isnan(location.lon)) AS lon_lo, "
    "max(location.lon) FILTER (WHERE NOT isnan(location.lon)) AS lon_hi FROM trusted_readings), "
    "cells AS (SELECT 'location.lat' AS subject, location.lat AS v, lat_lo AS lo, lat_hi AS hi "
    "FROM incoming_readings, b UNION ALL "
    "SELECT 'location.lon', location.lon, lon_lo, lon_hi FROM incoming_readings, b) "
    "SELECT subject, CAST(count(v) FILTER (WHERE NOT isnan(v) AND v >= lo AND v <= hi) AS DOUBLE) AS a, "
    "CAST(count(v) FILTER (WHERE NOT isnan(v)) AS DOUBLE) AS b, "
    "CASE WHEN count(v) FILTER (WHERE NOT isnan(v)) > 0 THEN "
    "count(v) FILTER (WHERE NOT isnan(v) AND v >= lo AND v <= hi) / count(v) FILTER (WHERE NOT isnan(v)) END AS x "
    "FROM cells GROUP BY subject"
)

DEVICE_PROFILE_RANGE_SCORE_SQL = (
    "WITH bounds AS (SELECT device_id, " + ", ".join(
        f"min({c}) FILTER (WHERE NOT isnan({c})) AS {c}_lo, max({c}) FILTER (WHERE NOT isnan({c})) AS {c}_hi"
        for c in MEASURED
    ) + " FROM trusted_readings GROUP BY device_id), cells AS (" + " UNION ALL ".join(
        f"SELECT i.device_id, '{c}' AS subject, i.{c} AS v, b.{c}_lo AS low, b.{c}_hi AS high "
        f"FROM incoming_readings i LEFT JOIN bounds b USING (device_id)"
        for c in MEASURED
    ) + "), scored AS (SELECT device_id, subject, any_value(low) AS low, any_value(high) AS high, "
    "CASE WHEN any_value(low) IS NOT NULL THEN "
    "CAST(count(v) FILTER (WHERE NOT isnan(v) AND v >= low AND v <= high) AS DOUBLE) END AS a, "
    "CAST(count(v) FILTER (WHERE NOT isnan(v)) AS DOUBLE) AS b FROM cells GROUP BY device_id, subject) "
    "SELECT device_id, subject, low, high, a, b, CASE WHEN b > 0 THEN a / b END AS x FROM scored"
)


def _outlier_sql() -> str:
    quartiles = ", ".join(
        f"quantile_cont({c}, 0.25) FILTER (WHERE isfinite({c})) AS {c}_q1, "
        f"quantile_cont({c}, 0.75) FILTER (WHERE isfinite({c})) AS {c}_q3"
        for c in MEASURED
    )
    fences = " UNION ALL ".join(
        f"SELECT '{c}' AS subject, {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AS low, {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) AS high "
        f"FROM q"
        for c in MEASURED
    )
    cells = " UNION ALL ".join(f"SELECT '{c}' AS subject, {c} AS v FROM incoming_readings" for c in MEASURED)
    return (
        f"WITH q AS (SELECT {quartiles} FROM trusted_readings), fences AS ({fences}), cells AS ({cells}), "
        "scored AS (SELECT subject, any_value(low) AS low, any_value(high) AS high, "
        "CAST(count(v) FILTER (WHERE NOT isnan(v) AND (v < low OR v > high)) AS DOUBLE) AS a, "
        "CAST(count(v) FILTER (WHERE NOT isnan(v)) AS DOUBLE) AS b "
        "FROM cells JOIN fences USING (subject) GROUP BY subject) "
        "SELECT subject, low, high, a, b, CASE WHEN b > 0 THEN a / b END AS x FROM scored"
    )


OUTLIER_RISK_SQL = _outlier_sql()
