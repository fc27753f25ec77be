"""Image jobs: dimensions, features, histograms, duplicates, augmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchframe.functions.draws import DEFAULT_SEED
from patchframe.operators import augment as A
from patchframe.operators import images as I
from patchframe.operators import labels as L
from patchframe.operators import stains as S
from patchframe.plans.common import labelled_images, labels, pixels, write_parquet
from patchframe.plans.splits import training_images


def attach_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current label with its image; labels without one are flagged, not dropped."""
    return L.attach_images(labels(spark, tables_dir), pixels(spark, tables_dir))


def image_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable files per source width, height and channel count."""
    return I.image_dimensions(pixels(spark, tables_dir))


def image_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2,187 features per image, each pixel byte divided by 255."""
    return I.image_features(pixels(spark, tables_dir))


def channel_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image and channel, a 256-bin histogram over the channel's own range."""
    return I.channel_histogram(pixels(spark, tables_dir))


def class_channel_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled pixel counts per cell type, channel and byte value."""
    return I.class_channel_histogram(labelled_images(spark, tables_dir))


def approx_intensity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of pixel values per cell type and channel."""
    return I.intensity_quartiles(labelled_images(spark, tables_dir))


def duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of files with identical decoded pixels, and whether their labels disagree.

    The decoded images are written first, since the search reads them twice.
    """
    decoded = write_parquet(spark, pixels(spark, tables_dir).select("image_name", "pixels"), "decoded_images")
    return I.duplicate_images(decoded, labels(spark, tables_dir))


def normalize_stains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All labelled images with the same mean and spread per colour channel for every patient."""
    attached = attach_images(spark, tables_dir).where("has_image").select("image_name", "patient_id", "pixels")
    return S.normalize_stains(write_parquet(spark, attached, "attached-images"))


def random_flip(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each image flipped horizontally and vertically, each by a seeded fair coin."""
    return A.random_flip(pixels(spark, tables_dir), seed)


def random_affine(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Affine variants of the training images of the standard split."""
    return A.random_affine(training_images(spark, tables_dir), seed)


def augment_epochs(spark: SparkSession, tables_dir: str, epochs: int = 10,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """A fresh augmented variant of every training image for every epoch, label kept."""
    return A.augment_epochs(training_images(spark, tables_dir), epochs, seed)
