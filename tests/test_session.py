"""Session helpers and parameterised report jobs."""

from __future__ import annotations

from conftest import tables_dir
from patchframe import session
from patchframe.plans import evaluation


def test_output_folders_are_fresh_and_under_the_shared_folder(spark):
    a = session.new_output_dir(spark, "x")
    b = session.new_output_dir(spark, "x")
    assert a != b and a.startswith(session.shared_dir(spark))


def test_package_is_shipped_once_per_application(spark):
    session.ship_package(spark)
    before = len(spark.sparkContext._python_includes)
    session.ship_package(spark)
    assert len(spark.sparkContext._python_includes) == before
    assert spark.sparkContext.applicationId in session._SHIPPED


def test_model_metrics_of_a_named_and_an_unknown_run(spark):
    folder = tables_dir("sf0.01")
    report = {r.run_id: r for r in evaluation.evaluation_report(spark, folder).collect()}
    run_id = sorted(report)[-1]
    rows = {r.metric: r.value for r in evaluation.model_metrics(spark, folder, run_id).collect()}
    want = report[run_id]
    assert rows == {"precision": want.precision, "recall": want.recall, "f1": want.f1, "auc": want.auc}
    assert evaluation.model_metrics(spark, folder, "no-such-run").count() == 0
