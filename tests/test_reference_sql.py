"""Every job with an exact answer equals its reference SQL, run in DuckDB.

Each case runs on the regular sf0.01 tables and on the small odd tables,
which hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duckdb_rows, tables_dir
from patchframe.plans import evaluation, exports, ingest, profiling, review, streams, tuning

CASES = {
    "ingest_labels": (ingest.ingest_labels, ingest.INGEST_LABELS_SQL),
    "ingest_trial_records": (ingest.ingest_trial_records, ingest.INGEST_TRIAL_RECORDS_SQL),
    "upsert_labels_stream": (streams.upsert_labels_stream, streams.UPSERT_LABELS_STREAM_SQL),
    "live_evaluation": (streams.live_evaluation, streams.LIVE_EVALUATION_STREAM_SQL),
    "run_progress": (streams.run_progress, streams.RUN_PROGRESS_STREAM_SQL),
    "table_profile": (profiling.table_profile, profiling.TABLE_PROFILE_SQL),
    "label_pair_count": (profiling.label_pair_count, profiling.LABEL_PAIR_COUNT_SQL),
    "codes_per_name": (profiling.codes_per_name, profiling.CODES_PER_NAME_SQL),
    "label_correlation": (profiling.label_correlation, profiling.LABEL_CORRELATION_SQL),
    "labels_by_class": (profiling.labels_by_class, profiling.LABELS_BY_CLASS_SQL),
    "distinct_counts": (profiling.distinct_counts, profiling.DISTINCT_COUNTS_SQL),
    "class_distribution": (profiling.class_distribution, profiling.CLASS_DISTRIBUTION_SQL),
    "class_crosstab": (profiling.class_crosstab, profiling.CLASS_CROSSTAB_SQL),
    "labels_per_patient": (profiling.labels_per_patient, profiling.LABELS_PER_PATIENT_SQL),
    "mixed_label_patients": (profiling.mixed_label_patients, profiling.MIXED_LABEL_PATIENTS_SQL),
    "duplicate_count": (profiling.duplicate_count, profiling.DUPLICATE_COUNT_SQL),
    "map_label_names": (profiling.map_label_names, profiling.MAP_LABEL_NAMES_SQL),
    "preview": (profiling.preview, profiling.PREVIEW_SQL),
    "with_image_path": (profiling.with_image_path, profiling.WITH_IMAGE_PATH_SQL),
    "image_basename": (profiling.image_basename, profiling.IMAGE_BASENAME_SQL),
    "unmatched_files": (profiling.unmatched_files, profiling.UNMATCHED_FILES_SQL),
    "binary_target": (profiling.binary_target, profiling.BINARY_TARGET_SQL),
    "binarize_labels": (profiling.binarize_labels, profiling.BINARIZE_LABELS_SQL),
    "current_scores": (evaluation.current_scores, evaluation.CURRENT_SCORES_REFERENCE_SQL),
    "threshold_predictions": (evaluation.threshold_predictions, evaluation.THRESHOLD_PREDICTIONS_SQL),
    "argmax_predictions": (evaluation.argmax_predictions, evaluation.ARGMAX_PREDICTIONS_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "binary_prf": (evaluation.binary_prf, evaluation.BINARY_PRF_SQL),
    "macro_prf": (evaluation.macro_prf, evaluation.MACRO_PRF_SQL),
    "binary_auc": (evaluation.binary_auc, evaluation.BINARY_AUC_SQL),
    "macro_auc": (evaluation.macro_auc, evaluation.MACRO_AUC_SQL),
    "ranking_auc": (evaluation.ranking_auc, evaluation.RANKING_AUC_SQL),
    "classification_report": (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    "evaluate_loss_accuracy": (evaluation.evaluate_loss_accuracy, evaluation.EVALUATE_LOSS_ACCURACY_SQL),
    "evaluation_report": (evaluation.evaluation_report, evaluation.EVALUATION_REPORT_SQL),
    "report_csv_roundtrip": (evaluation.report_csv_roundtrip, evaluation.EVALUATION_REPORT_SQL),
    "format_percent": (evaluation.format_percent, evaluation.FORMAT_PERCENT_SQL),
    "model_metrics": (evaluation.model_metrics, evaluation.MODEL_METRICS_SQL),
    "best_model_per_metric": (evaluation.best_model_per_metric, evaluation.BEST_MODEL_PER_METRIC_SQL),
    "published_results": (evaluation.published_results, evaluation.PUBLISHED_RESULTS_SQL),
    "compare_with_published": (evaluation.compare_with_published, evaluation.COMPARE_WITH_PUBLISHED_SQL),
    "pseudo_label": (evaluation.pseudo_label, evaluation.PSEUDO_LABEL_SQL),
    "combine_datasets": (evaluation.combine_datasets, evaluation.COMBINE_DATASETS_SQL),
    "per_patient_accuracy": (evaluation.per_patient_accuracy, evaluation.PER_PATIENT_ACCURACY_SQL),
    "calibration_bins": (evaluation.calibration_bins, evaluation.CALIBRATION_BINS_SQL),
    "run_comparison": (review.run_comparison, review.RUN_COMPARISON_SQL),
    "recall_thresholds": (review.recall_thresholds, review.RECALL_THRESHOLDS_SQL),
    "suspect_labels": (review.suspect_labels, review.SUSPECT_LABELS_SQL),
    "export_training_tables": (exports.export_training_tables, exports.EXPORT_TRAINING_TABLES_SQL),
    "trial_scores": (tuning.trial_scores, tuning.TRIAL_SCORES_SQL),
    "best_trials": (tuning.best_trials, tuning.BEST_TRIALS_SQL),
    "resume_search": (tuning.resume_search, tuning.RESUME_SEARCH_SQL),
    "learning_curve": (tuning.learning_curve, tuning.LEARNING_CURVE_SQL),
    "stalled_runs": (tuning.stalled_runs, tuning.STALLED_RUNS_SQL),
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    where = tables_dir(folder)
    assert_same_rows(job(spark, where).collect(), duckdb_rows(where, sql))
