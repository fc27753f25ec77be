"""CSV report export and re-import keep text, nulls and doubles exactly."""

from __future__ import annotations

import math

from conftest import assert_same_rows, tables_dir

from patchframe.plans import evaluation
from patchframe.sources import reports, tables


def test_csv_round_trip_keeps_awkward_text_nulls_and_doubles(spark, tmp_path):
    # The rows below are made up for the test: config text with commas,
    # quotes and line breaks, an empty string beside a NULL, and doubles
    # that only survive an exact round trip.
    rows = [
        ("r1", "CNN, tuned", "cell_type", 0.1 + 0.2, 1 / 3, 2.0 ** -40, None,
         "{'layers': [{'units': 64}], 'name': \"x,y\"}"),
        ("r2", "", "is_cancerous", None, 0.0, 1e300, 0.5, "line one\nline \"two\", three"),
        ("r4", " CNN ", "cell_type", 0.5, 0.5, 0.5, 0.5, "\n {'a': 1}\t"),
        ("r3", None, "is_cancerous", math.pi, -0.0, 5e-324, 1.0, ""),
    ]
    df = spark.createDataFrame(rows, reports.REPORT)
    path = str(tmp_path / "report")
    reports.write_csv(df, path)
    back = sorted(reports.read_csv(spark, path).collect(), key=lambda r: r.run_id)
    assert [tuple(r) for r in back] == [tuple(r) for r in sorted(df.collect(), key=lambda r: r.run_id)]
    assert back[1].model_name == "" and back[2].model_name is None
    assert back[2].model_params == ""


def test_label_csv_files_hold_what_the_label_table_holds(spark, tmp_path):
    labels = tables.read_table(spark, tables_dir("odd"), "cell_labels")
    path = str(tmp_path / "labels")
    reports.write_csv(labels, path)
    assert_same_rows(tables.read_label_csv(spark, path).collect(), labels.collect())


def test_pseudo_labels_export_as_csv_and_read_one_run_of_the_score_log(spark, tmp_path):
    pseudo = evaluation.pseudo_label(spark, tables_dir("sf0.01"))
    path = str(tmp_path / "pseudo")
    reports.write_csv(pseudo, path)
    back = reports.read_csv(spark, path, pseudo.schema).collect()
    assert back
    assert_same_rows(back, pseudo.collect())
    plan = evaluation.pseudo_labels(spark, tables_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(run_id," in plan


def test_label_csv_columns_are_found_by_name(spark, tmp_path):
    # Made-up rows: text that a careless reader would trim, split or take for NULL.
    names = [" a\\b,\"c\".png ", "", "line\r\nbreak\rü.png", None]
    labels = spark.createDataFrame([(n, i, 1) for i, n in enumerate(names)],
                                   "image_name string, patient_id long, is_cancerous int")
    paths = {"main": str(tmp_path / "main"), "extra": str(tmp_path / "extra")}
    reports.write_csv(labels, paths["main"])
    reports.write_csv(labels.select("is_cancerous", "patient_id", "image_name"), paths["extra"])
    found = tables.read_label_csvs(spark, paths)
    assert found.columns == tables.CELL_LABELS.fieldNames()
    for dataset in paths:
        rows = found.where(found.dataset == dataset).orderBy("patient_id").collect()
        assert [r.image_name for r in rows] == names
        assert all(r.is_cancerous == 1 and r.cell_type is None and r.received_at is None for r in rows)
