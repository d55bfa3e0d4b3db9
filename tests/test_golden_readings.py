"""Repaired readings against a repair row by row."""

from __future__ import annotations

import glob
import math
import os
import re
import unicodedata
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablequality.operators import base, repair
from tablequality.plans.common import INCOMING_COLUMNS, trusted
from tablequality.plans.golden import build_golden_readings, score_stages
from tablequality.plans.reports import REPORT_COLUMNS, ReadingProfile
from tablequality.sources.store import job_folder
from tablequality.sources.tables import CATEGORICAL, MEASURED, table_path
from tests.compare import normalize


def order(value):
    """Null below every value, NaN above infinity, lists and places element by element."""
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    if isinstance(value, dict):
        value = list(value.values())
    return (1, [order(v) for v in value] if isinstance(value, list) else value)


def repaired(clean: list[dict], dirty: list[dict]) -> dict[int, dict]:
    number = lambda v: v is not None and not math.isnan(v)
    values = {c: [r[c] for r in clean if number(r[c])] for c in MEASURED}
    bounds = {c: (min(v), max(v)) for c, v in values.items()}
    usable = lambda c, v: number(v) and bounds[c][0] <= v <= bounds[c][1] if c in bounds else v is not None
    key = lambda v: unicodedata.normalize("NFKC", v).strip().lower()
    spellings = {c: sorted({r[c] for r in clean} - {None}) for c in CATEGORICAL}
    first = {c: {key(v): v for v in reversed(texts)} for c, texts in spellings.items()}

    newest_first = lambda r: (order(r["received_at"]), r["batch_id"], [order(v) for c, v in r.items() if c not in ("reading_id", "received_at", "batch_id")])
    out = {}
    for reading, group in groupby(sorted(dirty, key=lambda r: r["reading_id"]), key=lambda r: r["reading_id"]):
        versions = sorted(group, key=newest_first, reverse=True)
        row = {c: next((v[c] for v in versions if usable(c, v[c])), None) for c in versions[0]} | {"reading_id": reading}
        for c in CATEGORICAL:
            if row[c] is not None and row[c] not in spellings[c]:
                row[c] = first[c].get(key(row[c]), row[c])
        out[reading] = (versions[0], row)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_repaired_readings_their_log_and_scores(spark, data_root, tables):
    data_dir = os.path.join(data_root, tables)
    clean, dirty = (pq.read_table(table_path(data_dir, f"{t}_readings")).to_pylist() for t in ("trusted", "incoming"))
    expected = repaired(clean, dirty)
    golden = build_golden_readings(spark, data_dir)
    got = {r["reading_id"]: {c: normalize(r[c]) for c in golden.columns} for r in golden.collect()}
    assert got.keys() == expected.keys() and golden.count() == len(got)
    for reading, (_, row) in expected.items():
        assert got[reading] == {c: normalize(row[c]) for c in golden.columns}

    folder = max(glob.glob(f"{job_folder(spark, 'golden_readings', data_dir).removeprefix('file:')}/*"))
    changes = {(r["reading_id"], r["column_name"]) for r in spark.read.parquet(f"{folder}/changes").collect()}
    assert changes == {(reading, c) for reading, (old, new) in expected.items() for c in new if order(old[c]) != order(new[c])}
    x = {(r["stage"], r["subject"]): r["x"] for r in spark.read.parquet(f"{folder}/scores").collect()}
    assert all(x["after", c] == 1 > x["before", c] for c in MEASURED)


def test_repairing_again_changes_nothing(spark, sf0001, tmp_path):
    golden = build_golden_readings(spark, sf0001)
    golden.write.parquet(table_path(str(tmp_path), "incoming_readings"))
    spark.read.parquet(table_path(sf0001, "trusted_readings")).write.parquet(table_path(str(tmp_path), "trusted_readings"))
    again = build_golden_readings(spark, str(tmp_path))
    assert again.exceptAll(golden).isEmpty() and golden.exceptAll(again).isEmpty()


def test_versions_are_dealt_over_more_tasks_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(base, "ROWS_IN_TASK", 10)
    df = spark.range(200).selectExpr("id div 2 as id", "id as at", "'a' as s")
    merged = repair.merge_versions(df, "id", F.struct("at"), {"at": F.lit(True), "s": F.lit(True)})
    assert merged.count() == 100 and merged.rdd.getNumPartitions() == 20


def test_replaced_values_are_kept_beside_the_new_ones(spark):
    rows = [((1, None, [1]), (1, 2.5, [1])), ((2, float("nan"), None), (2, None, None)), ((3, 1.0, [2]), (3, 1.0, [3]))]
    versions = spark.createDataFrame(rows, "before struct<id: int, x: double, l: array<int>>, after struct<id: int, x: double, l: array<int>>")
    stored = repair.with_replaced(versions, ["id", "x", "l"])
    assert [[c is not None for c in r["replaced"]] for r in stored.collect()] == [[False, True, False], [False, True, False], [False, False, True]]
    assert str(repair.before_and_after(stored, ["id", "x", "l"]).collect()) == str(versions.collect())


def test_versions_are_shuffled_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(repair, "materialize", lambda df, *args, **options: df)
    rows = [(1, 1, 5.0, "a"), (1, 2, None, "b"), (1, 3, -1.0, None), (2, 1, None, None)]
    df = spark.createDataFrame(rows, "id long, at long, v double, s string")
    usable = {"at": F.col("at").isNotNull(), "v": F.col("v") >= 0, "s": F.col("s").isNotNull()}
    merged = repair.merge_versions(df, "id", F.struct("at"), usable)
    assert sorted(map(tuple, merged.select("after.*").collect())) == [(1, 3, 5.0, "b"), (2, 1, None, None)]
    capsys.readouterr()
    merged.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_versions_are_put_in_order_once(spark, capsys):
    df = spark.range(9).selectExpr("id div 3 as id", "id as at", "if(id % 2 = 0, 'a', null) as s")
    merged = repair.merge_versions(df, "id", F.struct("at", "s"), {"at": F.lit(True), "s": F.col("s").isNotNull()})
    assert sorted(tuple(r["after"]) for r in merged.collect()) == [(0, 2, "a"), (1, 5, "a"), (2, 8, "a")]
    capsys.readouterr()
    merged.explain()
    plan = capsys.readouterr().out
    assert "struct(at" in plan.split("Sort [")[1] and not any("struct(at" in line for line in plan.splitlines() if "max_by" in line)


def test_each_text_is_normalised_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(repair, "materialize", lambda df, *args, **options: df)
    df = spark.createDataFrame([("Mill ",), ("mill",), (None,), ("other",)], "site string").repartition(2)
    known = spark.createDataFrame([("site", "mill"), ("site", "MILL"), ("site", "depot")], "subject string, value string")
    spellings = repair.known_spellings(df, known, ["site"])
    assert [tuple(r) for r in spellings.collect()] == [("site", "Mill ", "MILL")]
    capsys.readouterr()
    spellings.explain()
    # Once for the known texts and once for the others, after copies of a text are gone.
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("ArrowEvalPython") == 2


def test_both_stages_are_scored_from_the_same_scans(spark, sf0001, capsys):
    build_golden_readings(spark, sf0001)
    folder = max(glob.glob(f"{job_folder(spark, 'golden_readings', sf0001).removeprefix('file:')}/*"))
    golden, profile = spark.read.parquet(f"{folder}/readings"), ReadingProfile.learn(trusted(spark, sf0001))
    scores = score_stages(profile, golden, 2)
    values = lambda df: sorted((r["measure"], r["subject"], r["a"], pytest.approx(r["b"]), pytest.approx(r["x"])) for r in df.collect())
    for stage in ("before", "after"):
        alone = profile.score(repair.before_and_after(golden, INCOMING_COLUMNS).select(f"{stage}.*"))
        assert values(scores.where(F.col("stage") == stage)) == values(alone)
    capsys.readouterr()
    scores.explain()
    scans = re.findall(r"FileScan parquet \[(.*replaced)#", re.sub(r"(\w)#\d+L?,", r"\1,", capsys.readouterr().out))
    assert set(scans) == {",".join([*columns, "replaced"]) for columns in (MEASURED, CATEGORICAL, INCOMING_COLUMNS)}


def test_a_table_without_readings_has_scores(spark, sf0001, tmp_path):
    for table, rows in (("trusted_readings", None), ("incoming_readings", 0)):
        df = spark.read.parquet(table_path(sf0001, table))
        (df if rows is None else df.limit(rows)).write.parquet(table_path(str(tmp_path), table))
    assert build_golden_readings(spark, str(tmp_path)).isEmpty()
    folder = max(glob.glob(f"{job_folder(spark, 'golden_readings', str(tmp_path)).removeprefix('file:')}/*"))
    scores = spark.read.parquet(f"{folder}/scores")
    assert scores.columns == [*REPORT_COLUMNS, "stage"]
    assert [r["count"] for r in scores.where("b = 0 and x is null").groupBy("stage").count().collect()] == [7, 7]
