"""NumPy pixel kernels applied to Arrow batches inside Spark tasks.

Pixels are stored row-major RGB: element ``(y * width + x) * 3 + c``.
Every kernel works on a whole batch at once, ``(n, 27, 27, 3)``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SIDE = 27
CHANNELS = 3
PIXELS = SIDE * SIDE * CHANNELS

#: Most images that a kernel works on at once.  As floats, and with what is computed from them, they take
#: many times the room of their bytes, and Python workers do not spill.
IMAGES_AT_ONCE = 256


def pieces(batches, most: int = IMAGES_AT_ONCE):
    """Cut Arrow batches into pieces of at most ``most`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            yield batch.slice(at, most)


def to_rgb(image: np.ndarray, side: int = SIDE) -> np.ndarray:
    """Three-channel ``side x side`` copy of a decoded picture.

    Grey is repeated into three channels and alpha dropped.  Other sizes are
    resized by nearest neighbour: output row ``y`` takes source row
    ``floor((y + 0.5) * H / side)``, computed exactly in integers.
    """
    height, width, channels = image.shape
    if channels == 1:
        image = np.repeat(image, 3, axis=2)
    elif channels == 4:
        image = image[:, :, :3]
    if (height, width) != (side, side):
        steps = 2 * np.arange(side) + 1
        rows = (steps * height) // (2 * side)
        cols = (steps * width) // (2 * side)
        image = image[rows][:, cols]
    return np.ascontiguousarray(image, dtype=np.uint8)


def batch_pixels(column: pa.Array) -> np.ndarray:
    """A binary column of 2,187-byte pixel rows as an ``(n, 27, 27, 3)`` array."""
    values = column.to_pylist()
    if not values:
        return np.zeros((0, SIDE, SIDE, CHANNELS), dtype=np.uint8)
    flat = np.frombuffer(b"".join(values), dtype=np.uint8)
    return flat.reshape(len(values), SIDE, SIDE, CHANNELS)


def binary_column(images: np.ndarray) -> pa.Array:
    """``(n, ...)`` uint8 images back to a binary column of row-major bytes."""
    flat = np.ascontiguousarray(images, dtype=np.uint8).reshape(images.shape[0], -1)
    return pa.array([row.tobytes() for row in flat], type=pa.binary())


def float_list_column(values: np.ndarray) -> pa.Array:
    """``(n, k)`` floats as an Arrow list<float> column."""
    values = np.ascontiguousarray(values, dtype=np.float32)
    n, k = values.shape
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32) if n else [0],
                       type=pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1), type=pa.float32()))


def own_range_histogram(images: np.ndarray, bins: int = 256):
    """Per image and channel, a histogram spanning that channel's own min to max.

    Returns ``(image_index, channel, bin, bin_low, count)`` arrays for every
    non-empty bin.  A constant channel spans ``lo - 0.5`` to ``lo + 0.5``; the
    maximum falls in the last bin.
    """
    n = images.shape[0]
    vals = images.reshape(n, -1, CHANNELS).astype(np.float64)
    lo = vals.min(axis=1)
    hi = vals.max(axis=1)
    flat = lo == hi
    lo = np.where(flat, lo - 0.5, lo)
    hi = np.where(flat, hi + 0.5, hi)
    width = (hi - lo) / bins
    idx = np.floor((vals - lo[:, None, :]) / width[:, None, :])
    idx = np.clip(idx, 0, bins - 1).astype(np.int64)
    # One flat bincount over (image, channel, bin) cells.
    cell = (np.arange(n)[:, None, None] * CHANNELS + np.arange(CHANNELS)[None, None, :]) * bins + idx
    counts = np.bincount(cell.reshape(-1), minlength=n * CHANNELS * bins)
    nz = np.nonzero(counts)[0]
    image_idx = nz // (CHANNELS * bins)
    channel = (nz // bins) % CHANNELS
    bin_no = nz % bins
    bin_low = lo[image_idx, channel] + bin_no * width[image_idx, channel]
    return image_idx, channel, bin_no, bin_low, counts[nz]


def value_counts(images: np.ndarray, groups: np.ndarray, n_groups: int):
    """Pixel counts per (group, channel, value 0-255) over a batch."""
    n = images.shape[0]
    vals = images.reshape(n, -1, CHANNELS).astype(np.int64)
    cell = (groups[:, None, None] * CHANNELS + np.arange(CHANNELS)[None, None, :]) * 256 + vals
    return np.bincount(cell.reshape(-1), minlength=n_groups * CHANNELS * 256).reshape(
        n_groups, CHANNELS, 256)


def flip(images: np.ndarray, horizontal: np.ndarray, vertical: np.ndarray) -> np.ndarray:
    """Flip each image left-right and/or top-bottom as its flags say."""
    out = images.copy()
    if horizontal.any():
        out[horizontal] = out[horizontal][:, :, ::-1, :]
    if vertical.any():
        out[vertical] = out[vertical][:, ::-1, :, :]
    return out


def affine_matrices(rotation_deg, shift_rows, shift_cols, shear_deg, zoom_rows, zoom_cols,
                    side: int = SIDE) -> np.ndarray:
    """Output-to-input 3x3 matrices: rotation . shift . shear . zoom about the centre.

    Shifts are in pixels along rows and columns; the shear angle is in degrees.
    """
    theta = np.deg2rad(rotation_deg)
    shear = np.deg2rad(shear_deg)
    n = theta.shape[0]
    eye = np.broadcast_to(np.eye(3), (n, 3, 3))
    rot = eye.copy()
    rot[:, 0, 0] = np.cos(theta)
    rot[:, 0, 1] = -np.sin(theta)
    rot[:, 1, 0] = np.sin(theta)
    rot[:, 1, 1] = np.cos(theta)
    shift = eye.copy()
    shift[:, 0, 2] = shift_rows
    shift[:, 1, 2] = shift_cols
    shr = eye.copy()
    shr[:, 0, 1] = -np.sin(shear)
    shr[:, 1, 1] = np.cos(shear)
    zoom = eye.copy()
    zoom[:, 0, 0] = zoom_rows
    zoom[:, 1, 1] = zoom_cols
    mat = rot @ shift @ shr @ zoom
    centre = side / 2 - 0.5
    to_centre = np.eye(3)
    to_centre[0, 2] = to_centre[1, 2] = centre
    back = np.eye(3)
    back[0, 2] = back[1, 2] = -centre
    return to_centre @ mat @ back


def affine(images: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Resample each image through its matrix, bilinear, edges extended (float output)."""
    n, height, width, channels = images.shape
    rr, cc = np.meshgrid(np.arange(height), np.arange(width), indexing="ij")
    grid = np.stack([rr.ravel(), cc.ravel(), np.ones(height * width)], axis=0)
    src = matrices @ grid  # (n, 3, hw)
    r = np.clip(src[:, 0, :], 0, height - 1)
    c = np.clip(src[:, 1, :], 0, width - 1)
    r0 = np.floor(r).astype(np.int64)
    c0 = np.floor(c).astype(np.int64)
    r1 = np.minimum(r0 + 1, height - 1)
    c1 = np.minimum(c0 + 1, width - 1)
    fr = (r - r0)[..., None]
    fc = (c - c0)[..., None]
    base = np.arange(n)[:, None]
    img = images.astype(np.float32)
    top = img[base, r0, c0] * (1 - fc) + img[base, r0, c1] * fc
    bottom = img[base, r1, c0] * (1 - fc) + img[base, r1, c1] * fc
    out = top * (1 - fr) + bottom * fr
    return out.reshape(n, height, width, channels)
