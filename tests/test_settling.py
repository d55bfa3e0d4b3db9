"""How scores of a day settle: versions that tie, single waits, and what is shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablequality.plans.settling import score_settling_by_day
from tablequality.sources.tables import table_path


def as_set(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_one_wait_scores_as_it_does_among_others(spark, odd):
    scores = score_settling_by_day(spark, odd)
    for wait in (0, 3):
        assert as_set(score_settling_by_day(spark, odd, [wait])) == as_set(scores.where(F.col("wait_days") == wait))


def test_versions_that_arrived_together_are_told_apart_by_their_values(spark, sf0001, tmp_path):
    clean = spark.read.parquet(table_path(sf0001, "trusted_readings"))
    clean.write.parquet(table_path(str(tmp_path), "trusted_readings"))
    # Made-up versions of one reading: the warmest is the latest of those that came at once, whatever its tags.
    row = spark.read.parquet(table_path(sf0001, "incoming_readings")).limit(1).withColumn("received_at", F.col("ts"))
    version = lambda temperature, tags, days: row.withColumns({
        "temperature": F.lit(temperature), "tags": F.array(F.lit(tags)), "received_at": F.date_add(F.to_date("ts"), days).cast("timestamp_ntz")
    })
    versions = [version(10.0, "z", 0), version(999.0, "a", 0), version(11.0, "b", 2), version(None, "c", 9)]
    versions[0].union(versions[1]).union(versions[2]).union(versions[3]).write.parquet(table_path(str(tmp_path), "incoming_readings"))
    found = score_settling_by_day(spark, str(tmp_path)).where("subject = 'temperature'").orderBy("wait_days").collect()
    assert [(r["wait_days"], r["a"], r["b"]) for r in found] == [(0, 0, 1), (1, 0, 1), (3, 1, 1), (7, 1, 1), (14, 0, 0), (30, 0, 0)]


def test_readings_are_shuffled_once_without_columns_that_scores_do_not_need(spark, sf0001, capsys):
    scores = score_settling_by_day(spark, sf0001)
    capsys.readouterr()
    scores.explain()
    plan = capsys.readouterr().out
    # One exchange for the versions, one for the days and one for the scores.
    assert plan.count("Exchange") == 3 and "Window" not in plan and "tags" not in plan and "location" not in plan
