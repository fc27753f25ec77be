"""How far scores can be trusted: calibrated probabilities, intervals over patients, ensembles."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchframe.operators import metrics as M
from patchframe.session import ship_package

CLASSES = max(M.TASK_CLASSES.values())

STEPS = "run_id string, bucket int, p_low double, p_high double, images long, cancerous long"


def _pool(steps: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring steps until the share of cancerous images rises from each to the next."""
    steps = steps.sort_values("p_low")
    pooled: list[list] = []
    for low, high, images, cancerous in zip(*(steps[c].tolist() for c in ("p_low", "p_high", "images", "cancerous"))):
        while pooled and pooled[-1][3] * images >= cancerous * pooled[-1][2]:
            low, _, more, hits = pooled.pop()
            images, cancerous = images + more, cancerous + hits
        pooled.append([low, high, images, cancerous])
    found = pd.DataFrame(pooled, columns=["p_low", "p_high", "images", "cancerous"])
    return found.assign(run_id=steps["run_id"].iloc[0], bucket=steps["bucket"].iloc[0])[
        ["run_id", "bucket", "p_low", "p_high", "images", "cancerous"]]


def calibrate_scores(pairs: DataFrame) -> DataFrame:
    """Isotonic regression of truth on probability, one row per run and step.

    Neighbours that violate the order may be merged in any sequence, so ranges of
    probabilities are pooled first, each in a task of its own, and a run's last task only
    sees the steps that are left.  Missing and NaN probabilities are ignored.
    """
    ship_package(pairs.sparkSession)
    p = F.col("probabilities")[0]
    values = (pairs.where(F.col("task") == "is_cancerous").select("run_id", p.alias("p"), "truth")
              .where(F.col("p").isNotNull() & ~F.isnan("p")).groupBy("run_id", "p")
              .agg(F.count(F.lit(1)).alias("images"), F.sum((F.col("truth") == 1).cast("long")).alias("cancerous")))
    steps = values.select("run_id", M.score_bucket("p").alias("bucket"), F.col("p").alias("p_low"),
                          F.col("p").alias("p_high"), "images", "cancerous")
    ranges = steps.groupBy("run_id", "bucket").applyInPandas(_pool, STEPS)
    return ranges.groupBy("run_id").applyInPandas(_pool, STEPS).select(
        "run_id", "p_low", "p_high", "images", "cancerous", (F.col("cancerous") / F.col("images")).alias("calibrated"))


def ensemble_scores(pairs: DataFrame) -> DataFrame:
    """Per task and image, the mean probabilities over all runs that scored it, and the prediction."""
    means = pairs.groupBy("task", "image_name").agg(
        *[F.round(F.avg(F.get("probabilities", F.lit(k))), 9).alias(f"p{k}") for k in range(CLASSES)])
    return means.select("task", "image_name", F.array_compact(F.array(*[f"p{k}" for k in range(CLASSES)]))
                        .alias("probabilities")).withColumn("prediction", M.predict("probabilities"))


def _accuracy_f1(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 per run: of class 1 for cancer, macro means for cell types."""
    right = F.when(F.col("actual") == F.col("predicted"), F.col("images")).otherwise(0)
    total = counts.groupBy("run_id").agg(F.sum("images").alias("images"), (F.sum(right) / F.sum("images")).alias("accuracy"))
    ratios = M.binary_prf(counts).select("run_id", "precision", "recall", "f1").unionByName(
        M.macro_prf(counts).select("run_id", "precision", "recall", "f1"))
    return total.join(ratios, "run_id")


def ensemble_gain(cells: DataFrame) -> DataFrame:
    """Per run, its own measures and the ensemble's on the same images.

    ``cells`` counts ``images`` per run, task, ``truth``, ``prediction`` and ``ensemble`` prediction.
    """
    def measured(prediction: str) -> DataFrame:
        return _accuracy_f1(cells.groupBy("run_id", "task", F.col("truth").alias("actual"), F.col(prediction).alias("predicted"))
                            .agg(F.sum("images").alias("images")))

    together = measured("ensemble").select("run_id", F.col("accuracy").alias("ensemble_accuracy"), F.col("f1").alias("ensemble_f1"))
    return cells.select("run_id", "task").distinct().join(measured("prediction"), "run_id").join(together, "run_id").select(
        "run_id", "task", "images", "accuracy", "ensemble_accuracy", "f1", "ensemble_f1")


def _resample(resamples: int, seed: int):
    """Draws patients of one group of a run with replacement; adds up their confusion cells per resample.

    How many draws of a resample fall into each of the run's groups is drawn with a seed that the
    groups share, so that all of them together make as many draws as the run has patients.
    Resample 0 takes every patient once.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("patient_id")
        name, number, sizes = group["run_id"].iloc[0], group["bucket"].iloc[0], np.array(group["sizes"].iloc[0], np.int64)
        cells = np.stack(group["cells"].to_numpy()).astype(np.int64)
        own = zlib.crc32(name.encode())
        shared = np.random.default_rng([seed, own])
        draws = shared.multinomial(sizes.sum(), sizes / sizes.sum(), resamples)[:, number]
        random = np.random.default_rng([seed, own, 1 + int(number)])
        sums = [cells.sum(axis=0)]
        sums += [np.bincount(random.integers(len(cells), size=n), minlength=len(cells)) @ cells for n in draws]
        return pd.DataFrame({"run_id": name, "task": group["task"].iloc[0], "resample": np.arange(resamples + 1), "cells": sums})
    return run


def metric_intervals(pairs: DataFrame, resamples: int = 1000, seed: int = 7) -> DataFrame:
    """95% intervals of each run's metrics when its patients are drawn anew with replacement.

    ``pairs`` carries ``patient_id``.  A patient is reduced to its confusion cells.  A run's
    patients are dealt into groups whose number grows with the square root of theirs, so
    neither a group nor the list of group sizes outgrows a task.
    """
    ship_package(pairs.sparkSession)
    cell = F.col("truth") * CLASSES + F.col("prediction")
    patients = pairs.groupBy("run_id", "task", "patient_id").agg(
        F.array(*[F.count(F.when(cell == k, 1)) for k in range(CLASSES * CLASSES)]).alias("cells"))
    totals = patients.groupBy("run_id").agg(F.count(F.lit(1)).alias("patients"))
    dealt = patients.join(totals, "run_id").withColumn(
        "bucket", F.pmod(F.xxhash64("patient_id"), F.ceil(F.sqrt("patients") / 32)).cast("int"))
    sizes = dealt.groupBy("run_id", "bucket").agg(F.count(F.lit(1)).alias("n"), F.max("patients").alias("patients"))
    sizes = sizes.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("n"),
                                        F.max("bucket").alias("last"))
    sizes = sizes.select("run_id", F.transform(F.sequence(F.lit(0), "last"), lambda b: F.coalesce(
        F.try_element_at("n", b), F.lit(0))).alias("sizes"))
    drawn = dealt.join(sizes, "run_id").groupBy("run_id", "bucket").applyInPandas(
        _resample(resamples, seed), "run_id string, task string, resample int, cells array<long>")
    counts = drawn.select(F.struct("run_id", "resample").alias("run_id"), "task", F.posexplode("cells").alias("cell", "images"))
    counts = counts.where("images > 0").groupBy("run_id", "task", "cell").agg(F.sum("images").alias("images")).select(
        "run_id", "task", F.expr(f"CAST(cell DIV {CLASSES} AS INT)").alias("actual"),
        (F.col("cell") % CLASSES).alias("predicted"), "images")
    names = ["accuracy", "precision", "recall", "f1"]
    values = _accuracy_f1(counts).select("run_id.*", F.explode(F.create_map(
        *[c for n in names for c in (F.lit(n), F.col(n))])).alias("metric", "value"))
    sampled = F.when(F.col("resample") > 0, F.col("value"))
    return values.groupBy("run_id", "metric").agg(
        F.max(F.when(F.col("resample") == 0, F.col("value"))).alias("value"),
        F.percentile(sampled, F.lit(0.025)).alias("low"), F.percentile(sampled, F.lit(0.975)).alias("high")).join(
            totals, "run_id").select("run_id", "metric", "patients", "value", "low", "high")
