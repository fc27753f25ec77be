"""Evening out staining: the same mean and spread per colour channel for every patient."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchframe.functions import pixels as px
from patchframe.session import ship_package

_SUMS = [f"{kind}{c}" for kind in ("total", "square") for c in range(px.CHANNELS)]


def _sum_batches(batches):
    """Sums and sums of squares per channel, added up per patient within each batch."""
    for batch in batches:
        patients, group = np.unique(batch.column("patient_id").to_numpy(), return_inverse=True)
        sums, at = np.zeros((len(patients), 2 * px.CHANNELS), np.int64), 0
        for piece in px.pieces([batch]):
            images = px.batch_pixels(piece.column("pixels")).reshape(piece.num_rows, -1, px.CHANNELS).astype(np.int64)
            np.add.at(sums, group[at:at + len(images)], np.hstack([images.sum(axis=1), (images ** 2).sum(axis=1)]))
            at += len(images)
        count = np.bincount(group, minlength=len(patients)) * (px.PIXELS // px.CHANNELS)
        yield pa.RecordBatch.from_arrays([pa.array(patients), pa.array(count), *map(pa.array, sums.T)],
                                         names=["patient_id", "n", *_SUMS])


def _moments(prefix: str) -> list[Column]:
    """Mean and standard deviation per channel from the sums, the variance without rounding."""
    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    means = [F.col(f"total{c}") / F.col("n") for c in range(px.CHANNELS)]
    spreads = [F.sqrt((exact("n") * exact(f"square{c}") - exact(f"total{c}") * exact(f"total{c}")).cast("double")) / F.col("n")
               for c in range(px.CHANNELS)]
    return [F.array(*means).alias(f"{prefix}mean"), F.array(*spreads).alias(f"{prefix}spread")]


def _restain_batches(batches):
    for batch in px.pieces(batches):
        mean, spread, all_mean, all_spread = (
            batch.column(k).flatten().to_numpy().reshape(-1, 1, 1, px.CHANNELS) for k in ("mean", "spread", "all_mean", "all_spread"))
        images = px.batch_pixels(batch.column("pixels"))
        moved = (images - mean) * all_spread / np.where(spread == 0, 1, spread)
        new = np.floor(all_mean + np.where(spread == 0, 0, moved) + 0.5)
        yield pa.RecordBatch.from_arrays([batch.column("image_name"), batch.column("patient_id"),
                                          px.binary_column(np.clip(new, 0, 255))], names=["image_name", "patient_id", "pixels"])


def normalize_stains(images: DataFrame) -> DataFrame:
    """Shift and scale each patient's bytes, channel by channel, to the mean and spread of all images.

    ``images`` has ``image_name``, ``patient_id`` and ``pixels`` and is read twice.  A patient is one
    row of sums, so adaptive execution can split the images of one that has very many.
    """
    ship_package(images.sparkSession)
    images = images.select("image_name", "patient_id", "pixels")
    sums = images.mapInArrow(_sum_batches, ", ".join(f"{c} long" for c in ["patient_id", "n", *_SUMS]))
    sums = sums.groupBy("patient_id").agg(*[F.sum(c).alias(c) for c in ["n", *_SUMS]])
    overall = sums.agg(*[F.sum(c).alias(c) for c in ["n", *_SUMS]]).select(*_moments("all_"))
    whole = overall.first()
    stains = sums.select("patient_id", *_moments(""))
    joined = images.join(stains, "patient_id").select(
        "image_name", "patient_id", "pixels", "mean", "spread",
        *[F.lit(whole[k]).cast("array<double>").alias(k) for k in ("all_mean", "all_spread")])
    return joined.mapInArrow(_restain_batches, "image_name string, patient_id long, pixels binary")
