"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., "Super-Scalar RAM-CPU Cache Compression", 2006).

A block holds 256 unsigned 32-bit values in the following little-endian layout:

    minimum (4 bytes) | width | number of exceptions | bytes per exception
    the low ``width`` bits of each value minus the minimum, as consecutive 32-byte bit planes
    the positions of the exceptions (values that need more than ``width`` bits)
    the high bits of the exceptions, as consecutive byte planes

Encoding is vectorized: each block is a row of a matrix, with every section padded to its maximum length. A mask of
the used bytes converts between that matrix and the serialized form.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_VALUES = 256
DEFAULT_PERCENTILE = 90
_PLANE_BYTES = BLOCK_VALUES // 8
_HEADER = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)


def _section_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return used-byte masks for the header, bit planes, exception positions and each exception byte plane."""
    plane_bytes = headers["width"].astype(int) * _PLANE_BYTES
    lengths = (
        np.full(len(headers), _HEADER.itemsize),
        plane_bytes,
        headers["n_exceptions"],
    )
    masks = [
        np.arange(length.max(), dtype=np.int16) < length.astype(np.int16)[:, None]
        for length in lengths
    ]
    n_bytes = headers["exception_bytes"][:, None]
    return [*masks, *(masks[-1] & (n_bytes > plane) for plane in range(n_bytes.max()))]


def pack(
    values: np.ndarray, percentile: float = DEFAULT_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as PFOR blocks and return the encoded bytes and each block's length in bytes.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. The last block is padded
    with the last value.
    """
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    percentile_index = math.ceil(BLOCK_VALUES * percentile / 100) - 1
    headers["width"] = widths = _bit_length(
        np.partition(blocks, percentile_index, axis=1)[:, percentile_index]
    )
    high_bits = blocks >> widths[:, None]
    exception_indices = np.flatnonzero(high_bits > 0)
    headers["n_exceptions"] = np.bincount(
        exception_indices // BLOCK_VALUES, minlength=len(blocks)
    )
    headers["exception_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    masks = _section_masks(headers)
    header, planes, positions, *high_bytes = sections = [
        np.zeros(mask.shape, np.uint8) for mask in masks
    ]
    header[:] = headers.view(np.uint8).reshape(header.shape)
    byte_planes = [
        (blocks >> shift).astype(np.uint8) for shift in range(0, widths.max(), 8)
    ]
    for bit in range(widths.max()):
        plane = np.packbits(byte_planes[bit // 8] & (1 << bit % 8), bitorder="little")
        planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES] = plane.reshape(
            -1, _PLANE_BYTES
        )
    positions[masks[2]] = exception_indices % BLOCK_VALUES
    for plane, section in enumerate(high_bytes):
        section[masks[2]] = (high_bits.ravel()[exception_indices] >> 8 * plane).astype(
            np.uint8
        )
    mask = np.hstack(masks)
    return np.hstack(sections)[mask], np.count_nonzero(mask, axis=1)


def unpack(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive PFOR blocks that make up ``data`` and start at ``block_offsets``."""
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER).ravel()
    )
    masks = _section_masks(headers)
    mask = np.hstack(masks)
    matrix = np.zeros(mask.shape, np.uint8)
    matrix[mask] = data
    _, planes, positions, *high_bytes = np.split(
        matrix, np.cumsum([m.shape[1] for m in masks[:-1]]), axis=1
    )

    values = np.repeat(headers["minimum"], BLOCK_VALUES)
    max_width = int(headers["width"].max())
    for shift in range(0, max_width, 8):
        byte_plane = np.zeros(len(values), np.uint8)
        for bit in reversed(range(shift, min(shift + 8, max_width))):
            byte_plane += byte_plane
            byte_plane |= np.unpackbits(
                planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES],
                bitorder="little",
            )
        values += byte_plane.astype(np.uint32) << shift
    block_indices = np.repeat(np.arange(len(headers)), headers["n_exceptions"])
    exception_indices = block_indices * BLOCK_VALUES + positions[masks[2]]
    for plane, section in enumerate(high_bytes):
        values[exception_indices] += (
            section[masks[2]].astype(np.uint32)
            << 8 * plane + headers["width"][block_indices]
        )
    return values
