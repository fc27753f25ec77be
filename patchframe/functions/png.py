"""Decoding of 8-bit PNG files into pixel arrays, for use inside Spark tasks.

Only the standard library (``zlib``, ``struct``) and NumPy are used, so the
decoder runs on any executor.  It accepts complete 8-bit grey, RGB and RGBA
files and gives a :class:`PngError` with a short reason for anything else,
which the ingest job records in its quarantine.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

#: PNG colour type -> channels for the supported 8-bit layouts.
COLOUR_CHANNELS = {0: 1, 2: 3, 6: 4}


class PngError(ValueError):
    """A file that is not a complete, supported PNG."""


def read_header(data: bytes) -> tuple[int, int, int, int, int]:
    """(width, height, bit depth, colour type, interlace) from the IHDR chunk."""
    if len(data) < 33 or data[:8] != SIGNATURE or data[12:16] != b"IHDR":
        raise PngError("not a PNG file")
    width, height, depth, colour, _, _, interlace = struct.unpack(">IIBBBBB", data[16:29])
    return width, height, depth, colour, interlace


def _chunks(data: bytes):
    pos = 8
    size = len(data)
    while pos < size:
        if pos + 8 > size:
            raise PngError("truncated chunk header")
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        end = pos + 12 + length
        if end > size:
            raise PngError("truncated chunk")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[end - 4:end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise PngError("chunk checksum mismatch")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end
    raise PngError("truncated file: no IEND chunk")


def _paeth(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    p = a + b - c
    pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
    return np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Undo the scanline filters (None, Sub, Up, Average, Paeth) of equally sized pictures together.

    ``rows`` is ``(pictures, height, 1 + width * bpp)``, each line led by its filter type.
    """
    n, height, stride = rows.shape
    kinds, lines = rows[:, :, 0], rows[:, :, 1:].reshape(n, height, (stride - 1) // bpp, bpp)
    if not kinds.any():
        return lines
    width = lines.shape[2]
    # A border of zeros stands above the first line and left of the first pixel.
    out = np.zeros((n, height + 1, width + 1, bpp), dtype=np.int16)
    for y in range(height):
        for kind in np.unique(kinds[:, y]):
            which = np.flatnonzero(kinds[:, y] == kind)
            line, up = lines[which, y].astype(np.int16), out[which, y]
            done = np.zeros_like(up)
            if kind == 0:
                done[:, 1:] = line
            elif kind == 1:
                done[:, 1:] = np.cumsum(line, axis=1, dtype=np.int64) & 255
            elif kind == 2:
                done[:, 1:] = (line + up[:, 1:]) & 255
            else:
                for x in range(width):
                    left, above = done[:, x], up[:, x + 1]
                    guess = (left + above) >> 1 if kind == 3 else _paeth(left, above, up[:, x])
                    done[:, x + 1] = (line[:, x] + guess) & 255
            out[which, y + 1] = done
    return out[:, 1:, 1:].astype(np.uint8)


#: Interlacing passes: first column and line, then the steps between columns and lines.
PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _filtered(data: bytes | None) -> tuple[tuple[int, int, int], list]:
    """((height, width, channels), [(pass, filtered lines)]) of a PNG file."""
    if not data:
        raise PngError("empty file")
    width, height, depth, colour, interlace = read_header(data)
    if depth != 8:
        raise PngError(f"unsupported bit depth {depth}")
    if colour not in COLOUR_CHANNELS:
        raise PngError(f"unsupported colour type {colour}")
    if width == 0 or height == 0:
        raise PngError("empty picture")
    bpp = COLOUR_CHANNELS[colour]
    payload = b"".join(body for kind, body in _chunks(data) if kind == b"IDAT")
    try:
        raw = np.frombuffer(zlib.decompress(payload), dtype=np.uint8)
    except zlib.error as exc:
        raise PngError("corrupt image data") from exc
    parts, at = [], 0
    for x, y, dx, dy in PASSES if interlace else [(0, 0, 1, 1)]:
        lines, columns = len(range(y, height, dy)), len(range(x, width, dx))
        if lines and columns:
            size = lines * (columns * bpp + 1)
            if at + size > raw.size:
                raise PngError("image data size mismatch")
            rows = raw[at:at + size].reshape(lines, -1)
            if rows[:, 0].max() > 4:
                raise PngError(f"unknown filter type {rows[:, 0].max()}")
            parts.append(((x, y, dx, dy), rows))
            at += size
    if at != raw.size:
        raise PngError("image data size mismatch")
    return (height, width, bpp), parts


def is_png(data: bytes | None) -> bool:
    """Whether :func:`decode_pngs` gives a picture for this file."""
    try:
        _filtered(data)
    except PngError:
        return False
    return True


def decode_pngs(files: list) -> list:
    """Each file as a ``(height, width, channels)`` uint8 array, or as the :class:`PngError` it raised."""
    pictures: list = []
    groups: dict = {}
    for i, data in enumerate(files):
        try:
            shape, parts = _filtered(data)
        except PngError as exc:
            pictures.append(exc)
            continue
        pictures.append(np.empty(shape, dtype=np.uint8))
        for place, rows in parts:
            groups.setdefault((rows.shape, shape[2]), []).append((i, place, rows))
    for (_, bpp), members in groups.items():
        done = _unfilter(np.stack([rows for _, _, rows in members]), bpp)
        for (i, (x, y, dx, dy), _), pixels in zip(members, done):
            pictures[i][y::dy, x::dx] = pixels
    return pictures
