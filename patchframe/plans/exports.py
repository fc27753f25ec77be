"""Exchange of labels as CSV files with tools outside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.plans.evaluation import COMBINE_DATASETS_SQL, PSEUDO_LABEL_SQL, combine_datasets, pseudo_label
from patchframe.session import new_output_dir
from patchframe.sources.reports import read_csv, write_csv

EXPORT_COLUMNS = ["export", "image_name", "patient_id", "dataset", "is_cancerous", "cell_type", "cell_type_name",
                  "confidence", "label_source"]


def export_training_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pseudo-labels and the combined labels as CSV; return both as read back.

    Columns that an export lacks are NULL.
    """
    exports = []
    for name, frame in (("extra_data", pseudo_label(spark, tables_dir)),
                        ("combined_data", combine_datasets(spark, tables_dir))):
        path = new_output_dir(spark, name)
        write_csv(frame, path)
        exports.append(read_csv(spark, path, frame.schema).withColumn("export", F.lit(name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), exports).select(*EXPORT_COLUMNS)


#: The exported rows, taken from the tables they were exported from.
EXPORT_TRAINING_TABLES_SQL = f"""
SELECT 'extra_data' AS export, image_name, patient_id, NULL AS dataset, is_cancerous, cell_type, cell_type_name,
       confidence, NULL AS label_source
FROM ({PSEUDO_LABEL_SQL})
UNION ALL
SELECT 'combined_data', image_name, patient_id, dataset, is_cancerous, cell_type, cell_type_name, NULL, label_source
FROM ({COMBINE_DATASETS_SQL})
"""
