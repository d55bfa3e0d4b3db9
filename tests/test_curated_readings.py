"""The curated table takes in new files only and leaves other buckets alone."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tablequality.plans import duplicates
from tablequality.plans.duplicates import latest_per_reading, upsert_curated_readings
from tablequality.sources.store import job_folder


@pytest.fixture
def loads(spark, sf0001, tmp_path):
    """A data folder with the older half of the incoming readings, and a function that appends some of the rest."""
    rows = spark.read.parquet(f"{sf0001}/incoming_readings.parquet")
    middle = rows.agg(F.percentile_approx("reading_id", 0.5)).first()[0]
    place = f"{tmp_path}/incoming_readings.parquet"
    rows.where(F.col("reading_id") <= middle).repartition(3).write.parquet(place)
    return str(tmp_path), lambda part: part(rows, middle).coalesce(1).write.mode("append").parquet(place)


def files(spark, folder: str) -> set[str]:
    return set(glob.glob(f"{job_folder(spark, 'curated_readings', folder).removeprefix('file:')}/**/*.parquet", recursive=True))


def as_merged_at_once(spark, folder: str) -> list[str]:
    return sorted(map(str, latest_per_reading(spark.read.parquet(f"{folder}/incoming_readings.parquet")).collect()))


def test_only_touched_buckets_are_written(spark, loads):
    folder, add = loads
    upsert = lambda: upsert_curated_readings(spark, folder, ids_per_bucket=2000)
    assert sorted(map(str, upsert().collect())) == as_merged_at_once(spark, folder)
    before = files(spark, folder)
    assert sorted(map(str, upsert().collect())) == as_merged_at_once(spark, folder)
    assert files(spark, folder) == before  # nothing new, nothing written

    # The newest readings, and a correction of one old reading.
    add(lambda rows, middle: rows.where(F.col("reading_id") > middle + 5000))
    add(lambda rows, middle: rows.orderBy("reading_id").limit(1).withColumn("received_at", F.lit("2030-01-01").cast("timestamp_ntz")))
    got = upsert()
    assert sorted(map(str, got.collect())) == as_merged_at_once(spark, folder)
    written = {f.split("bucket=")[1].split("/")[0] for f in files(spark, folder) - before if "bucket=" in f}
    kept = {f.split("bucket=")[1].split("/")[0] for f in map(str, got.inputFiles()) if f.removeprefix("file://") in before}
    assert written and kept and not written & kept


def test_a_run_that_stopped_before_its_end_is_repeated(spark, loads, monkeypatch):
    from tablequality.sources.store import FileLog

    folder, add = loads
    with monkeypatch.context() as patched:
        patched.setattr(FileLog, "take_in", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            upsert_curated_readings(spark, folder)
    add(lambda rows, middle: rows.where(F.col("reading_id") > middle))
    assert sorted(map(str, upsert_curated_readings(spark, folder).collect())) == as_merged_at_once(spark, folder)


def test_latest_versions_are_shuffled_without_a_second_copy_of_their_columns(spark, sf0001, capsys):
    latest = latest_per_reading(spark.read.parquet(f"{sf0001}/incoming_readings.parquet"))
    capsys.readouterr()
    latest.explain()
    plan = capsys.readouterr().out
    assert "max(struct(" in plan and "max_by(" not in plan


def test_rows_dealt_out_by_bucket_are_merged_without_another_shuffle(spark, sf0001, capsys):
    rows = spark.read.parquet(f"{sf0001}/incoming_readings.parquet").withColumn("bucket", F.expr("reading_id div 2000"))
    latest = latest_per_reading(rows.repartition(3, "bucket"), ["bucket"])
    assert sorted(map(str, latest.drop("bucket").collect())) == sorted(map(str, latest_per_reading(rows).collect()))
    capsys.readouterr()
    latest.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("Exchange") == 1


def test_copies_of_a_reading_sent_very_often_are_merged_before_they_meet(spark, loads, monkeypatch):
    folder, add = loads
    often = lambda rows, middle: rows.orderBy("reading_id").limit(1).crossJoin(spark.range(5000).withColumnRenamed("id", "copy"))
    add(lambda rows, middle: often(rows, middle).withColumn("batch_id", F.col("batch_id") + F.col("copy")).drop("copy"))
    merges = []
    monkeypatch.setattr(duplicates, "latest_per_reading", lambda df, *within: merges.append(df.count()) or latest_per_reading(df, *within))
    assert sorted(map(str, upsert_curated_readings(spark, folder, ids_per_bucket=2000).collect())) == as_merged_at_once(spark, folder)
    crowded, placed = merges
    assert crowded > 5000 and placed < spark.read.parquet(f"{folder}/incoming_readings.parquet").count() - 4900
