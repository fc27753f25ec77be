"""Physical plans: Python runs only Arrow-batched, and filters and pruning reach the scans."""

from __future__ import annotations

import re

import pytest

from conftest import tables_dir
from patchframe.plans import evaluation, images, ingest, profiling, splits, tuning

JOBS = [ingest.ingest_labels, images.attach_images, images.image_features, images.channel_histogram,
        images.class_channel_histogram, images.duplicate_images, images.random_flip,
        profiling.duplicate_count, profiling.labels_per_patient, splits.patient_split,
        evaluation.current_scores, evaluation.ranking_auc, evaluation.classification_report,
        evaluation.per_patient_accuracy, tuning.trial_scores, tuning.normalize_model_params,
        tuning.learning_curve]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_row_at_a_time_python(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert "BatchEvalPython" not in plan


def test_score_scan_reads_only_needed_columns_with_pushed_filters(spark):
    plan = evaluation.threshold_predictions(spark, tables_dir("sf0.001"))._jdf.queryExecution() \
        .explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    blocks = re.findall(r"\(\d+\) Scan parquet[^\n]*\n(?:[^\n]+\n)+", plan)
    scan = next(b for b in blocks if "score_log" in b)
    assert "PushedFilters: [IsNotNull(probabilities)" in scan
    assert "ReadSchema: struct<score_id:bigint,run_id:string,image_name:string,task:string," in scan
