"""How the scores of a day change while its late readings and corrections still arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.plans.common import incoming, learned_ranges
from tablequality.plans.duplicates import arrival_order
from tablequality.plans.ranges import INSIDE
from tablequality.sources.tables import MEASURED

WAIT_DAYS = (0, 1, 3, 7, 14, 30)


def score_settling_by_day(spark: SparkSession, data_dir: str, waits: Sequence[int] = WAIT_DAYS) -> DataFrame:
    """Range scores of each measurement day as they stood so many days after its end.

    A score counts the readings received by then, each in the version that was the latest. Readings without an arrival
    time are never known. Every day has a row for each wait, also while nothing is known of it.

    Each reading is shuffled once, with its latest version of those that each wait is the first to know.
    """
    waits = sorted(waits)
    every = F.array(*[F.lit(w) for w in waits])
    rows = incoming(spark, data_dir).withColumn("day", F.to_date("ts")).where("day is not null")
    known_after = lambda wait: F.col("received_at") < F.date_add("day", wait + 1).cast("timestamp_ntz")
    first = F.get(F.filter(every, known_after), F.lit(0))
    new = [F.max(F.when(F.col("wait") == w, arrival_order(MEASURED))).alias(f"new{w}") for w in waits]
    versions = rows.withColumn("wait", first).where("wait is not null").groupBy("day", "reading_id").agg(*new)
    # What stood after a wait is the latest of all versions known by then. The first is named twice, as one alone has no greatest.
    latest = versions.select("day", *[F.greatest(f"new{waits[0]}", *[f"new{v}" for v in waits if v <= w]).alias(f"latest{w}") for w in waits])
    cells = [F.struct(F.lit(w).alias("wait_days"), *[F.col(f"latest{w}.{c}") for c in MEASURED]) for w in waits]
    stood = latest.select("day", F.inline(F.array(*cells)))
    # A row without cells keeps the days and waits of which nothing is known.
    nothing = rows.select("day").distinct().select("day", F.explode(every).alias("wait_days"), *[F.lit(None).cast("double").alias(c) for c in MEASURED])
    scores = learned_ranges(spark, data_dir).score(stood.unionByName(nothing), by=["day", "wait_days"])
    return scores.select("day", "wait_days", "subject", "a", "b", "x")


# Reference SQL (DuckDB) for the job above, over the tables registered as views under their names.

_ORDER = "received_at DESC, batch_id DESC, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in ("device_id", "site", "ts", *MEASURED, "status", "firmware", "tags", "location")
)
_IN_SCOPE = "v IS NOT NULL AND NOT isnan(v)"
SCORE_SETTLING_BY_DAY_SQL = (
    f"WITH w AS (SELECT unnest({list(WAIT_DAYS)})::INTEGER AS wait_days), r AS (SELECT *, ts::DATE AS day FROM incoming_readings), "
    "known AS (SELECT * FROM r, w WHERE received_at < (day + wait_days + 1)::TIMESTAMP "
    f"QUALIFY row_number() OVER (PARTITION BY day, wait_days, reading_id ORDER BY {_ORDER}) = 1), "
    "grid AS (SELECT DISTINCT day, wait_days FROM r, w), "
    "cells AS (" + " UNION ALL ".join(
        f"SELECT day, wait_days, '{c}' AS subject, {c} AS v, lo, hi FROM grid LEFT JOIN known USING (day, wait_days), "
        f"(SELECT min({c}) FILTER (WHERE NOT isnan({c})) AS lo, max({c}) FILTER (WHERE NOT isnan({c})) AS hi FROM trusted_readings)"
        for c in MEASURED
    ) + f") SELECT day, wait_days, subject, CAST(count(*) FILTER (WHERE {_IN_SCOPE} AND {INSIDE}) AS DOUBLE) AS a, "
    f"CAST(count(*) FILTER (WHERE {_IN_SCOPE}) AS DOUBLE) AS b, a / nullif(b, 0) AS x FROM cells GROUP BY day, wait_days, subject"
)
