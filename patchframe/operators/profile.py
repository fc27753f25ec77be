"""Profiling aggregates over label tables.

All are hash aggregates that Spark splits into a map-side partial and a
final step, so a patient or class holding most rows is merged from small
partial results and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchframe.functions.keys import cell_type_name, clean_name, image_key



def table_profile(df: DataFrame) -> DataFrame:
    """Row count, column count and column names (in table order) of a table."""
    names = df.columns
    return df.agg(F.count("*").alias("rows")).select(
        "rows",
        F.lit(len(names)).cast("int").alias("columns"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
    )


def label_pair_count(raw: DataFrame, code: str = "cell_type", name: str = "cell_type_name") -> DataFrame:
    """Distinct codes, names and (code, name) pairs; one-to-one when all three agree."""
    rows = raw.where(F.col(code).isNotNull() & F.col(name).isNotNull()).select(
        F.col(code).alias("c"), clean_name(name).alias("n"))
    out = rows.agg(
        F.count_distinct("c").alias("codes"),
        F.count_distinct("n").alias("names"),
        F.count_distinct("c", "n").alias("pairs"),
    )
    return out.select("codes", "names", "pairs",
                      ((F.col("codes") == F.col("pairs")) & (F.col("names") == F.col("pairs")))
                      .alias("one_to_one"))


def codes_per_name(raw: DataFrame, code: str = "cell_type", name: str = "cell_type_name") -> DataFrame:
    """Distinct non-null codes under each cleaned name, ascending; empty when none."""
    return raw.where(F.col(name).isNotNull()).groupBy(clean_name(name).alias("cell_type_name")).agg(
        F.sort_array(F.collect_set(code)).alias("codes"))


def label_correlation(labels: DataFrame, columns=("cell_type", "is_cancerous")) -> DataFrame:
    """Pearson matrix of numeric label columns, one row per ordered pair.

    NULL when either column has zero variance or fewer than two rows exist;
    all pairs come from a single aggregate.
    """
    aggs = [F.count("*").alias("_n")]
    for c in columns:
        aggs.append(F.var_samp(F.col(c).cast("double")).alias(f"_v_{c}"))
    for a in columns:
        for b in columns:
            aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_r_{a}_{b}"))
    stats = labels.agg(*aggs)
    rows = []
    for a in columns:
        for b in columns:
            defined = ((F.col("_n") >= 2) & (F.col(f"_v_{a}") > 0) & (F.col(f"_v_{b}") > 0))
            rows.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                 F.when(defined, F.col(f"_r_{a}_{b}")).alias("correlation")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def labels_by_class(labels: DataFrame, cls: str = "is_cancerous", label: str = "cell_type") -> DataFrame:
    """Distinct label values within each class, ascending."""
    return labels.groupBy(cls).agg(F.sort_array(F.collect_set(label)).alias("cell_types"))


def distinct_counts(labels: DataFrame) -> DataFrame:
    """Images, classes, cell types, cancerous cell types and patients per dataset."""
    return labels.groupBy("dataset").agg(
        F.count("*").alias("images"),
        F.count_distinct("is_cancerous").alias("classes"),
        F.count_distinct("cell_type").alias("cell_types"),
        F.count_distinct(F.when(F.col("is_cancerous") == 1, F.col("cell_type"))).alias(
            "cancerous_cell_types"),
        F.count_distinct("patient_id").alias("patients"),
    )


def class_distribution(labels: DataFrame, columns=("cell_type", "is_cancerous")) -> DataFrame:
    """Images per (label column, value) observed; one pass with grouping sets."""
    stacked = labels.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(c).cast("int").alias("value")) for c in columns
    ])).alias("r")).select("r.*")
    return stacked.where(F.col("value").isNotNull()).groupBy("label", "value").agg(
        F.count("*").alias("images"))


def class_crosstab(labels: DataFrame, a: str = "cell_type", b: str = "is_cancerous") -> DataFrame:
    """Images per observed (a, b) pair."""
    return labels.groupBy(a, b).agg(F.count("*").alias("images"))


def labels_per_patient(labels: DataFrame) -> DataFrame:
    """Per patient: images, distinct cell types and cancerous images."""
    return labels.groupBy("patient_id").agg(
        F.count("*").alias("images"),
        F.count_distinct("cell_type").alias("cell_types"),
        F.count(F.when(F.col("is_cancerous") == 1, F.lit(1))).alias("cancerous"),
    )


def mixed_label_patients(labels: DataFrame) -> DataFrame:
    """How many and which patients have images of two or more cell types."""
    per = labels.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count_distinct("cell_type").alias("n"))
    mixed = per.where("n >= 2")
    return mixed.agg(
        F.count("*").alias("patients"),
        F.coalesce(F.sort_array(F.collect_list("patient_id")),
                   F.array().cast("array<bigint>")).alias("patient_ids"))


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Rows, distinct image keys, repeats, exact copies and conflicting keys.

    A key conflicts when its rows disagree in cell_type, is_cancerous or
    patient_id, NULL counting as a value.
    """
    # Distinct whole rows nest inside image keys (the key is a function of the
    # name), so one chain of aggregates gives every count without a join.
    whole = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    per_key = whole.withColumn("image_key", image_key("image_name")).groupBy("image_key").agg(
        F.sum("copies").alias("n"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(F.struct("cell_type", "is_cancerous", "patient_id")).alias("variants"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count("*").alias("images"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.when(F.col("variants") > 1, F.lit(1))).alias("conflicting_images"),
    )
    return totals.select(
        "rows", "images",
        (F.col("rows") - F.col("images")).alias("repeated_rows"),
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "conflicting_images",
    )


def map_label_names(raw: DataFrame, code: str = "cell_type") -> DataFrame:
    """Canonical name of each distinct non-null code, NULL for unknown codes, with raw row counts."""
    return raw.where(F.col(code).isNotNull()).groupBy(code).agg(F.count("*").alias("rows")).select(
        F.col(code).alias("cell_type"), cell_type_name(code).alias("cell_type_name"), "rows")


def approx_distinct_images(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct image keys per dataset (relative error ~rsd)."""
    return raw.where(F.col("dataset").isNotNull()).groupBy("dataset").agg(
        F.approx_count_distinct(image_key("image_name"), rsd).alias("images"))
