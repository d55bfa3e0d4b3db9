"""Physical plans of the core jobs: pruned scans, no window for copies, no Python.

The plans are read from ``explain`` after the job has run, so they show what
adaptive execution finally chose.
"""

from __future__ import annotations

import re

import pytest

from tablequality.plans import duplicates, evaluation, occurrences, ranges
from tablequality.sources.tables import MEASURED

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

CORE_JOBS = {
    "range_fit": ranges.range_fit,
    "range_predict": ranges.range_predict,
    "range_score": ranges.range_score,
    "range_exclusive": ranges.range_exclusive,
    "range_scalar_bounds": ranges.range_scalar_bounds,
    "range_column_bounds": ranges.range_column_bounds,
    "range_partial_bounds": ranges.range_partial_bounds,
    "occurrence_fit": occurrences.occurrence_fit,
    "occurrence_score": occurrences.occurrence_score,
    "occurrence_specified": occurrences.occurrence_specified,
    "occurrence_partial": occurrences.occurrence_partial,
    "duplicates_predict": duplicates.duplicates_predict,
    "duplicates_score": duplicates.duplicates_score,
    "duplicates_by_key": duplicates.duplicates_by_key,
    "detection_eval": evaluation.detection_eval,
}


def plan_of(df, capsys) -> str:
    """The final physical plan of ``df`` after running it (the initial plan is left out)."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def scans_of(plan: str, table: str) -> list[str]:
    """The ReadSchema of every scan of ``table`` in the plan."""
    return [m.group(1) for line in plan.splitlines() if f"/{table}.parquet" in line
            for m in [re.search(r"ReadSchema: (struct<[^>]*>)", line)] if m]


@pytest.mark.parametrize("name", sorted(CORE_JOBS))
def test_core_jobs_run_no_python(spark, sf001, capsys, name):
    plan = plan_of(CORE_JOBS[name](spark, sf001), capsys)
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} runs Python: {node}"


def test_range_score_scans_incoming_once_reading_only_measured_columns(spark, sf001, capsys):
    plan = plan_of(ranges.range_score(spark, sf001), capsys)
    scans = scans_of(plan, "incoming_readings")
    assert len(scans) == 1
    read = set(re.findall(r"(\w+):", scans[0]))
    assert read == set(MEASURED)


@pytest.mark.parametrize("job", [duplicates.duplicates_score, duplicates.duplicates_by_key,
                                 duplicates.duplicates_predict])
def test_copy_jobs_use_no_window(spark, sf001, capsys, job):
    plan = plan_of(job(spark, sf001), capsys)
    assert "Window" not in plan
    assert "Aggregate" in plan


def test_duplicates_by_key_reads_only_the_key(spark, sf001, capsys):
    plan = plan_of(duplicates.duplicates_by_key(spark, sf001), capsys)
    assert scans_of(plan, "incoming_readings") == ["struct<reading_id:bigint>"]


def test_spec_set_filter_reaches_the_scan(spark, sf001, capsys):
    plan = plan_of(occurrences.occurrence_specified(spark, sf001), capsys)
    spec_lines = [line for line in plan.splitlines() if "/occurrence_specs.parquet" in line]
    assert spec_lines and all("EqualTo(spec_set,status_expected)" in line for line in spec_lines)
