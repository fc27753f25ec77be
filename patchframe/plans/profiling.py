"""Profiling jobs over the raw and the cleaned label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.functions.keys import basename, join_path
from patchframe.operators import labels as L
from patchframe.operators import profile as P
from patchframe.plans.common import CURRENT_LABELS_SQL, labels, table


def _raw(spark, tables_dir):
    return table(spark, tables_dir, "cell_labels")


def _main(spark, tables_dir):
    return L.main_labels(labels(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and column names of the label table as delivered (its own schema)."""
    from patchframe.sources.tables import table_path
    return P.table_profile(spark.read.parquet(table_path(tables_dir, "cell_labels")))


def label_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes, names and (code, name) pairs of the raw labels; one-to-one or not."""
    return P.label_pair_count(_raw(spark, tables_dir))


def codes_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cell type codes seen under each cleaned cell type name."""
    return P.codes_per_name(_raw(spark, tables_dir))


def label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation matrix of the numeric label columns of the main labels."""
    return P.label_correlation(_main(spark, tables_dir))


def labels_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell types that occur within each cancer class of the main labels."""
    return P.labels_by_class(_main(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images, classes, cell types, cancerous cell types and patients per dataset."""
    return P.distinct_counts(labels(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images per value of each label column of the main labels."""
    return P.class_distribution(_main(spark, tables_dir))


def class_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images per observed (cell type, cancer flag) pair of the main labels."""
    return P.class_crosstab(_main(spark, tables_dir))


def labels_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, images, distinct cell types and cancerous images in the main labels."""
    return P.labels_per_patient(_main(spark, tables_dir))


def mixed_label_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many and which patients have images of more than one cell type."""
    return P.mixed_label_patients(_main(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw label rows that repeat an image key, and how many are exact copies."""
    return P.duplicate_count(_raw(spark, tables_dir))


def map_label_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical name and raw row count of each cell type code seen."""
    return P.map_label_names(_raw(spark, tables_dir))


def approx_distinct_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct image keys per dataset."""
    return P.approx_distinct_images(_raw(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` current labels by image name (a distributed top-n)."""
    cols = ["image_name", "patient_id", "cell_type", "cell_type_name", "is_cancerous", "dataset"]
    return labels(spark, tables_dir).select(*cols).orderBy("image_name").limit(n)


def with_image_path(spark: SparkSession, tables_dir: str,
                    folder: str = "/data/patch_images") -> DataFrame:
    """Each label's image file path, folder plus file name."""
    return labels(spark, tables_dir).select(
        "image_name", join_path(folder, "image_name").alias("image_path"))


def image_basename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name of each image file path."""
    return table(spark, tables_dir, "patch_files").select("path", basename("path").alias("image_name"))


def unmatched_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image files whose name is the key of no label row."""
    return L.unmatched_files(table(spark, tables_dir, "patch_files"), _raw(spark, tables_dir))


def binary_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-element cancer target for every labelled image."""
    return labels(spark, tables_dir).select(
        "image_name", F.array(F.col("is_cancerous").cast("double")).alias("target"))


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-versus-rest indicators of the four cell types per main image."""
    from patchframe.operators.metrics import binarize
    return _main(spark, tables_dir).select("image_name", binarize("cell_type", 4).alias("indicators"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above with an exact answer.

_LABELS = f"({CURRENT_LABELS_SQL})"
_MAIN = f"(SELECT * FROM ({CURRENT_LABELS_SQL}) WHERE dataset = 'main')"
_RAW_KEY = (r"regexp_replace(regexp_replace(image_name, '^\s+|\s+$', '', 'g'), '\.[^./]*$', '')"
            r" || lower(regexp_extract(regexp_replace(image_name, '^\s+|\s+$', '', 'g'), '\.[^./]*$'))")

TABLE_PROFILE_SQL = """
SELECT (SELECT count(*) FROM cell_labels) AS rows,
       CAST(count(*) AS INTEGER) AS columns,
       list(column_name ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name = 'cell_labels'
"""

LABEL_PAIR_COUNT_SQL = r"""
WITH rows AS (
  SELECT cell_type AS c, lower(regexp_replace(cell_type_name, '^\s+|\s+$', '', 'g')) AS n
  FROM cell_labels WHERE cell_type IS NOT NULL AND cell_type_name IS NOT NULL
), counts AS (
  SELECT count(DISTINCT c) AS codes, count(DISTINCT n) AS names,
         (SELECT count(*) FROM (SELECT DISTINCT c, n FROM rows)) AS pairs
  FROM rows
)
SELECT codes, names, pairs, codes = pairs AND names = pairs AS one_to_one FROM counts
"""

CODES_PER_NAME_SQL = r"""
SELECT lower(regexp_replace(cell_type_name, '^\s+|\s+$', '', 'g')) AS cell_type_name,
       coalesce(list_sort(list(DISTINCT cell_type) FILTER (WHERE cell_type IS NOT NULL)),
                CAST([] AS INTEGER[])) AS codes
FROM cell_labels WHERE cell_type_name IS NOT NULL GROUP BY 1
"""

LABEL_CORRELATION_SQL = f"""
WITH stats AS (
  SELECT count(*) AS n, var_samp(CAST(cell_type AS DOUBLE)) AS v_c,
         var_samp(CAST(is_cancerous AS DOUBLE)) AS v_k,
         corr(cell_type, cell_type) AS r_cc, corr(cell_type, is_cancerous) AS r_ck,
         corr(is_cancerous, cell_type) AS r_kc, corr(is_cancerous, is_cancerous) AS r_kk
  FROM {_MAIN}
)
SELECT 'cell_type' AS column_a, 'cell_type' AS column_b,
       CASE WHEN n >= 2 AND v_c > 0 THEN r_cc END AS correlation FROM stats
UNION ALL SELECT 'cell_type', 'is_cancerous', CASE WHEN n >= 2 AND v_c > 0 AND v_k > 0 THEN r_ck END FROM stats
UNION ALL SELECT 'is_cancerous', 'cell_type', CASE WHEN n >= 2 AND v_c > 0 AND v_k > 0 THEN r_kc END FROM stats
UNION ALL SELECT 'is_cancerous', 'is_cancerous', CASE WHEN n >= 2 AND v_k > 0 THEN r_kk END FROM stats
"""

LABELS_BY_CLASS_SQL = f"""
SELECT is_cancerous, list_sort(list(DISTINCT cell_type) FILTER (WHERE cell_type IS NOT NULL)) AS cell_types
FROM {_MAIN} GROUP BY is_cancerous
"""

DISTINCT_COUNTS_SQL = f"""
SELECT dataset, count(*) AS images, count(DISTINCT is_cancerous) AS classes,
       count(DISTINCT cell_type) AS cell_types,
       count(DISTINCT CASE WHEN is_cancerous = 1 THEN cell_type END) AS cancerous_cell_types,
       count(DISTINCT patient_id) AS patients
FROM {_LABELS} GROUP BY dataset
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT 'cell_type' AS label, cell_type AS value, count(*) AS images
FROM {_MAIN} WHERE cell_type IS NOT NULL GROUP BY cell_type
UNION ALL
SELECT 'is_cancerous', is_cancerous, count(*) FROM {_MAIN} WHERE is_cancerous IS NOT NULL GROUP BY is_cancerous
"""

CLASS_CROSSTAB_SQL = f"""
SELECT cell_type, is_cancerous, count(*) AS images FROM {_MAIN} GROUP BY cell_type, is_cancerous
"""

LABELS_PER_PATIENT_SQL = f"""
SELECT patient_id, count(*) AS images, count(DISTINCT cell_type) AS cell_types,
       count(*) FILTER (WHERE is_cancerous = 1) AS cancerous
FROM {_MAIN} GROUP BY patient_id
"""

MIXED_LABEL_PATIENTS_SQL = f"""
WITH mixed AS (
  SELECT patient_id FROM {_MAIN} WHERE patient_id IS NOT NULL
  GROUP BY patient_id HAVING count(DISTINCT cell_type) >= 2
)
SELECT count(*) AS patients, coalesce(list_sort(list(patient_id)), CAST([] AS BIGINT[])) AS patient_ids
FROM mixed
"""

DUPLICATE_COUNT_SQL = f"""
WITH keyed AS (SELECT *, {_RAW_KEY} AS image_key FROM cell_labels),
per_key AS (
  SELECT image_key,
         count(DISTINCT struct_pack(c := cell_type, k := is_cancerous, p := patient_id)) AS variants
  FROM keyed GROUP BY image_key
)
SELECT (SELECT count(*) FROM cell_labels) AS rows,
       (SELECT count(*) FROM per_key) AS images,
       (SELECT count(*) FROM cell_labels) - (SELECT count(*) FROM per_key) AS repeated_rows,
       (SELECT count(*) FROM cell_labels)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM cell_labels)) AS exact_repeats,
       (SELECT count(*) FROM per_key WHERE variants > 1) AS conflicting_images
"""

MAP_LABEL_NAMES_SQL = """
SELECT cell_type,
       CASE cell_type WHEN 0 THEN 'fibroblast' WHEN 1 THEN 'inflammatory'
                      WHEN 2 THEN 'epithelial' WHEN 3 THEN 'others' END AS cell_type_name,
       count(*) AS rows
FROM cell_labels WHERE cell_type IS NOT NULL GROUP BY cell_type
"""

PREVIEW_SQL = f"""
SELECT image_name, patient_id, cell_type, cell_type_name, is_cancerous, dataset
FROM {_LABELS} ORDER BY image_name LIMIT 3
"""

WITH_IMAGE_PATH_SQL = f"""
SELECT image_name, '/data/patch_images/' || image_name AS image_path FROM {_LABELS}
"""

IMAGE_BASENAME_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS image_name FROM patch_files
"""

UNMATCHED_FILES_SQL = f"""
SELECT path, regexp_extract(path, '[^/]*$') AS image_name, length FROM patch_files
WHERE regexp_extract(path, '[^/]*$') NOT IN (SELECT {_RAW_KEY} FROM cell_labels)
"""

BINARY_TARGET_SQL = f"""
SELECT image_name, [CAST(is_cancerous AS DOUBLE)] AS target FROM {_LABELS}
"""

BINARIZE_LABELS_SQL = f"""
SELECT image_name, [CAST(cell_type = 0 AS INTEGER), CAST(cell_type = 1 AS INTEGER),
                    CAST(cell_type = 2 AS INTEGER), CAST(cell_type = 3 AS INTEGER)] AS indicators
FROM {_MAIN}
"""

#: Exact distinct image keys per dataset: the value the HyperLogLog estimate approximates.
IMAGE_KEYS_PER_DATASET_SQL = f"""
SELECT dataset, count(DISTINCT {_RAW_KEY}) AS images FROM cell_labels
WHERE dataset IS NOT NULL GROUP BY dataset
"""
