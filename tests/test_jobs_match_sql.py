"""Every job with a fully determined result equals its reference SQL run by DuckDB.

Run on the regular tables and on the odd copy, whose nulls, NaN, repeated
rows and repeated keys exercise the edge cases.
"""

from __future__ import annotations

import pytest

from tablequality.plans import completeness, duplicates, evaluation, gaps, occurrences, ranges, reports, settling, statistics, user_defined
from tablequality.streaming import readings as streams
from tests.compare import assert_same_rows

CASES = {
    "learn_reading_profile": (reports.learn_reading_profile, reports.LEARN_READING_PROFILE_SQL),
    "score_incoming_readings": (reports.score_incoming_readings, reports.SCORE_INCOMING_READINGS_SQL),
    "flag_incoming_readings": (reports.flag_incoming_readings, reports.FLAG_INCOMING_READINGS_SQL),
    "quarantine_incoming_readings": (
        reports.quarantine_incoming_readings, reports.QUARANTINE_INCOMING_READINGS_SQL),
    "score_new_batches": (reports.score_new_batches, reports.SCORE_NEW_BATCHES_SQL),
    "upsert_curated_readings": (duplicates.upsert_curated_readings, duplicates.UPSERT_CURATED_READINGS_SQL),
    "evaluate_range_detection": (evaluation.evaluate_range_detection, evaluation.EVALUATE_RANGE_DETECTION_SQL),
    "reconcile_batch_counts": (reports.reconcile_batch_counts, reports.RECONCILE_BATCH_COUNTS_SQL),
    "resolve_expert_ranges": (ranges.resolve_expert_ranges, ranges.RESOLVE_EXPERT_RANGES_SQL),
    "quality_report": (reports.quality_report, reports.QUALITY_REPORT_SQL),
    "range_fit": (ranges.range_fit, ranges.RANGE_FIT_SQL),
    "range_predict": (ranges.range_predict, ranges.RANGE_PREDICT_SQL),
    "range_score": (ranges.range_score, ranges.RANGE_SCORE_SQL),
    "range_exclusive": (ranges.range_exclusive, ranges.RANGE_EXCLUSIVE_SQL),
    "range_scalar_bounds": (ranges.range_scalar_bounds, ranges.RANGE_SCALAR_BOUNDS_SQL),
    "range_column_bounds": (ranges.range_column_bounds, ranges.RANGE_COLUMN_BOUNDS_SQL),
    "range_partial_bounds": (ranges.range_partial_bounds, ranges.RANGE_PARTIAL_BOUNDS_SQL),
    "occurrence_fit": (occurrences.occurrence_fit, occurrences.OCCURRENCE_FIT_SQL),
    "occurrence_score": (occurrences.occurrence_score, occurrences.OCCURRENCE_SCORE_SQL),
    "occurrence_specified": (occurrences.occurrence_specified, occurrences.OCCURRENCE_SPECIFIED_SQL),
    "occurrence_partial": (occurrences.occurrence_partial, occurrences.OCCURRENCE_PARTIAL_SQL),
    "duplicates_predict": (duplicates.duplicates_predict, duplicates.DUPLICATES_PREDICT_SQL),
    "duplicates_score": (duplicates.duplicates_score, duplicates.DUPLICATES_SCORE_SQL),
    "duplicates_by_key": (duplicates.duplicates_by_key, duplicates.DUPLICATES_BY_KEY_SQL),
    "auto_columns": (reports.auto_columns, reports.AUTO_COLUMNS_SQL),
    "custom_condition": (completeness.custom_condition, completeness.CUSTOM_CONDITION_SQL),
    "custom_statistic": (statistics.custom_statistic, statistics.CUSTOM_STATISTIC_SQL),
    "backtest_trusted_profile": (evaluation.backtest_trusted_profile, evaluation.BACKTEST_TRUSTED_PROFILE_SQL),
    "detection_eval": (evaluation.detection_eval, evaluation.DETECTION_EVAL_SQL),
    "record_completeness": (completeness.record_completeness, completeness.RECORD_COMPLETENESS_SQL),
    "complete_records": (completeness.complete_records, completeness.COMPLETE_RECORDS_SQL),
    "label_completeness": (completeness.label_completeness, completeness.LABEL_COMPLETENESS_SQL),
    "outlier_risk": (ranges.outlier_risk, ranges.OUTLIER_RISK_SQL),
    "rule_conformance": (completeness.rule_conformance, completeness.RULE_CONFORMANCE_SQL),
    "distribution_distance": (statistics.distribution_distance, statistics.DISTRIBUTION_DISTANCE_SQL),
    "range_score_by_device": (ranges.range_score_by_device, ranges.RANGE_SCORE_BY_DEVICE_SQL),
    "range_score_daily": (ranges.range_score_daily, ranges.RANGE_SCORE_DAILY_SQL),
    "occurrence_score_daily": (occurrences.occurrence_score_daily, occurrences.OCCURRENCE_SCORE_DAILY_SQL),
    "duplicate_share_by_batch": (duplicates.duplicate_share_by_batch, duplicates.DUPLICATE_SHARE_BY_BATCH_SQL),
    "duplicate_share_by_device": (duplicates.duplicate_share_by_device, duplicates.DUPLICATE_SHARE_BY_DEVICE_SQL),
    "conflicting_copies": (duplicates.conflicting_copies, duplicates.CONFLICTING_COPIES_SQL),
    "worst_devices_top10": (ranges.worst_devices_top10, ranges.WORST_DEVICES_TOP10_SQL),
    "drift_by_week": (statistics.drift_by_week, statistics.DRIFT_BY_WEEK_SQL),
    "late_arrival_share": (completeness.late_arrival_share, completeness.LATE_ARRIVAL_SHARE_SQL),
    "cell_completeness_by_column": (
        completeness.cell_completeness_by_column, completeness.CELL_COMPLETENESS_BY_COLUMN_SQL),
    "device_registry_duplicates": (
        duplicates.device_registry_duplicates, duplicates.DEVICE_REGISTRY_DUPLICATES_SQL),
    "registered_device_share": (completeness.registered_device_share, completeness.REGISTERED_DEVICE_SHARE_SQL),
    "label_occurrence_score": (occurrences.label_occurrence_score, occurrences.LABEL_OCCURRENCE_SCORE_SQL),
    "tag_occurrence_score": (occurrences.tag_occurrence_score, occurrences.TAG_OCCURRENCE_SCORE_SQL),
    "location_range_score": (ranges.location_range_score, ranges.LOCATION_RANGE_SCORE_SQL),
    "range_score_per_spec_set": (ranges.range_score_per_spec_set, ranges.RANGE_SCORE_PER_SPEC_SET_SQL),
    "occurrence_score_per_spec_set": (
        occurrences.occurrence_score_per_spec_set, occurrences.OCCURRENCE_SCORE_PER_SPEC_SET_SQL),
    "gate_batches": (reports.gate_batches, reports.GATE_BATCHES_SQL),
    "detection_recall_by_kind": (evaluation.detection_recall_by_kind, evaluation.DETECTION_RECALL_BY_KIND_SQL),
    "trusted_self_check": (reports.trusted_self_check, reports.TRUSTED_SELF_CHECK_SQL),
    "stream_range_score_hourly": (streams.stream_range_score_hourly, streams.STREAM_RANGE_SCORE_HOURLY_SQL),
    "stream_dedupe_readings": (streams.stream_dedupe_readings, streams.STREAM_DEDUPE_READINGS_SQL),
    "stream_status_occurrence_daily": (
        streams.stream_status_occurrence_daily, streams.STREAM_STATUS_OCCURRENCE_DAILY_SQL),
    "stream_out_of_range_rows": (streams.stream_out_of_range_rows, streams.STREAM_OUT_OF_RANGE_ROWS_SQL),
    "device_profile_range_score": (ranges.device_profile_range_score, ranges.DEVICE_PROFILE_RANGE_SCORE_SQL),
    "firmware_occurrence_rollout": (
        occurrences.firmware_occurrence_rollout, occurrences.FIRMWARE_OCCURRENCE_ROLLOUT_SQL),
    "gram_matrix_by_site": (statistics.gram_matrix_by_site, statistics.GRAM_MATRIX_BY_SITE_SQL),
    "annotator_label_completeness": (
        completeness.annotator_label_completeness, completeness.ANNOTATOR_LABEL_COMPLETENESS_SQL),
    "range_score_by_batch": (ranges.range_score_by_batch, ranges.RANGE_SCORE_BY_BATCH_SQL),
    "out_of_range_cells": (ranges.out_of_range_cells, ranges.OUT_OF_RANGE_CELLS_SQL),
    "copy_groups": (duplicates.copy_groups, duplicates.COPY_GROUPS_SQL),
    "find_reporting_gaps": (gaps.find_reporting_gaps, gaps.FIND_REPORTING_GAPS_SQL),
    "score_settling_by_day": (settling.score_settling_by_day, settling.SCORE_SETTLING_BY_DAY_SQL),
    "custom_learned_condition": (user_defined.custom_learned_condition, user_defined.CUSTOM_LEARNED_CONDITION_SQL),
    "stuck_sensor_spread": (user_defined.stuck_sensor_spread, user_defined.STUCK_SENSOR_SPREAD_SQL),
    "occurrence_shortfall": (occurrences.occurrence_shortfall, occurrences.OCCURRENCE_SHORTFALL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-9, abs_tol=1e-6)
