"""Streams over growing folders: late files, restarts and a clock that runs ahead equal the batch answer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablequality.plans.duplicates import duplicates_by_key
from tablequality.plans.ranges import range_score
from tablequality.streaming import readings as streams


@pytest.fixture
def growing(spark, sf0001, tmp_path):
    """A data folder whose incoming readings are a folder of files, and a function that adds the rest of them."""
    spark.read.parquet(f"{sf0001}/trusted_readings.parquet").write.parquet(f"{tmp_path}/trusted_readings.parquet")
    rows = spark.read.parquet(f"{sf0001}/incoming_readings.parquet")
    ahead = F.col("ts") + F.when(F.col("reading_id") == rows.agg(F.min("reading_id")).first()[0], F.expr("interval 300 days")).otherwise(F.expr("interval 0 days"))
    rows = rows.withColumn("ts", ahead)
    place = f"{tmp_path}/incoming_readings.parquet"
    rows.where("reading_id % 3 < 2").repartition(4).write.parquet(place)
    return str(tmp_path), lambda: rows.where("reading_id % 3 = 2").repartition(2).write.mode("append").parquet(place)


def test_hourly_scores_over_two_runs_add_up_to_the_batch_score(spark, growing):
    folder, add = growing
    for _ in range(2):
        hourly = streams.stream_range_score_hourly(spark, folder)
        got = {r["subject"]: (r["a"], r["b"]) for r in hourly.groupBy("subject").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).collect()}
        assert got == {r["subject"]: (r["a"], r["b"]) for r in range_score(spark, folder).collect()}
        add()


def test_deduplicated_and_quarantined_rows_of_a_folder(spark, growing):
    folder, add = growing
    streams.stream_dedupe_readings(spark, folder)
    add()
    got = streams.stream_dedupe_readings(spark, folder)
    score = duplicates_by_key(spark, folder).first()
    assert got.count() == got.select("reading_id").distinct().count() == score["b"] - score["a"]
    assert streams.stream_out_of_range_rows(spark, folder).count() > 0


def test_the_first_arrival_is_kept_whatever_the_names_of_files(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/incoming_readings.parquet").dropDuplicates(["reading_id"]).limit(300)
    place = tmp_path / "incoming_readings.parquet"
    for number, (name, status) in enumerate([("z", "first"), ("a", "later copy"), ("m", "latest copy")]):
        rows.withColumn("status", F.lit(status)).coalesce(1).write.parquet(f"{tmp_path}/{name}")
        for file in (tmp_path / name).glob("*.parquet"):
            place.mkdir(exist_ok=True)
            file.rename(place / f"{name}.parquet")
            os.utime(place / f"{name}.parquet", (1_700_000_000 + number, 1_700_000_000 + number))
    got = streams.stream_dedupe_readings(spark, str(tmp_path))
    assert [tuple(r) for r in got.groupBy("status").count().collect()] == [("first", 300)]


def test_copies_in_later_runs_are_dropped(spark, growing):
    folder, add = growing
    first = {tuple(r) for r in streams.stream_dedupe_readings(spark, folder).select("reading_id", "batch_id", "status").collect()}
    spark.read.parquet(f"{folder}/incoming_readings.parquet").withColumn("status", F.lit("late copy")).coalesce(1).write.mode("append").parquet(
        f"{folder}/incoming_readings.parquet")
    add()
    got = streams.stream_dedupe_readings(spark, folder)
    assert first < {tuple(r) for r in got.select("reading_id", "batch_id", "status").collect()}
    assert got.where("status = 'late copy'").count() == 0
    assert got.count() == got.select("reading_id").distinct().count() == spark.read.parquet(f"{folder}/incoming_readings.parquet").select("reading_id").distinct().count()


def test_arrivals_are_dealt_out_before_they_are_sorted(spark, growing, monkeypatch, capsys):
    append = streams.RunLog.append

    def show(log, df, label=None):
        df.explain()
        return append(log, df, label)

    monkeypatch.setattr(streams.RunLog, "append", show)
    streams.stream_dedupe_readings(spark, growing[0])
    plan = capsys.readouterr().out.split("== Physical Plan ==")[1]
    assert 0 < plan.rfind("SortAggregate") < plan.find("REPARTITION_BY_COL")
