"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values as differences from the block minimum:

======================  =========================================================================
header, 7 bytes         minimum, bit width, exception count and bytes per exception
32 bytes per bit        low bits of all differences, as consecutive bit planes
1 byte per exception    positions of the differences that exceed the bit width
remaining bytes         high bits of the exceptions, little-endian
======================  =========================================================================
"""

import math

import numpy as np

from geoloom.llm.arrays import sizes_to_offsets, ranges

BLOCK_SIZE = 256
_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("patches", "u1"), ("patch_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size. The last block is padded with its last value.

    Each block uses the smallest bit width that fits ``percentile`` percent of its differences.
    """
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    differences = blocks - headers["base"][:, None]
    rank = math.ceil(percentile / 100 * BLOCK_SIZE) - 1
    headers["width"] = _bit_length(np.partition(differences, rank, axis=1)[:, rank])
    high_bits = differences >> headers["width"][:, None]
    block_indices, positions = np.nonzero(high_bits)
    headers["patches"] = np.bincount(block_indices, minlength=len(blocks))
    headers["patch_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    widths, patch_counts, patch_bytes = _unpack_header_fields(headers)
    sizes = (
        _HEADER_DTYPE.itemsize
        + widths * _PLANE_BYTES
        + patch_counts * (1 + patch_bytes)
    )
    starts = sizes_to_offsets(sizes)[:-1]
    encoded = np.zeros(sizes.sum(), np.uint8)
    encoded[_byte_indices(starts, _HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            byte = (differences >> bit).astype(np.uint8)
        has_plane = widths > bit
        encoded[_bit_plane_indices(starts[has_plane], bit)] = np.packbits(
            byte[has_plane] & (1 << bit % 8), axis=1
        )

    position_offsets, high_bits_offsets = _patch_addresses(starts, headers)
    encoded[position_offsets] = positions
    patch_values = high_bits[block_indices, positions]
    for byte_index in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes[block_indices] > byte_index
        encoded[high_bits_offsets[has_byte] + byte_index] = (
            patch_values[has_byte] >> 8 * byte_index
        ).astype(np.uint8)
    return encoded, sizes


def decode_blocks(encoded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets in ``encoded``."""
    headers = (
        encoded[_byte_indices(starts, _HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    widths, patch_counts, patch_bytes = _unpack_header_fields(headers)
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for first_bit in range(0, widths.max(initial=0), 8):
        byte = np.zeros(blocks.shape, np.uint8)
        for bit in range(first_bit, first_bit + 8):
            has_plane = widths > bit
            byte[has_plane] |= np.unpackbits(
                encoded[_bit_plane_indices(starts[has_plane], bit)], axis=1
            ) * (1 << bit % 8)
        blocks |= byte.astype(np.uint32) << first_bit

    position_offsets, high_bits_offsets = _patch_addresses(starts, headers)
    block_indices = np.repeat(np.arange(len(starts)), patch_counts)
    high_bits = np.zeros(len(block_indices), np.uint32)
    for byte_index in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes[block_indices] > byte_index
        high_bits[has_byte] |= (
            encoded[high_bits_offsets[has_byte] + byte_index].astype(np.uint32)
            << 8 * byte_index
        )
    blocks[block_indices, encoded[position_offsets]] |= (
        high_bits << headers["width"][block_indices]
    )
    return (blocks + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _unpack_header_fields(headers: np.ndarray) -> list[np.ndarray]:
    return [
        headers[name].astype(np.int64) for name in ("width", "patches", "patch_bytes")
    ]


def _byte_indices(starts: np.ndarray, size: int) -> np.ndarray:
    return starts[:, None] + np.arange(size)


def _bit_plane_indices(starts: np.ndarray, bit: int) -> np.ndarray:
    return _byte_indices(
        starts + _HEADER_DTYPE.itemsize + bit * _PLANE_BYTES, _PLANE_BYTES
    )


def _patch_addresses(
    starts: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of each exception's position and high bits."""
    widths, patch_counts, patch_bytes = _unpack_header_fields(headers)
    section_starts = np.repeat(
        starts + _HEADER_DTYPE.itemsize + widths * _PLANE_BYTES, patch_counts
    )
    patch_indices = ranges(np.zeros_like(patch_counts), patch_counts)
    high_bits_offsets = (
        section_starts
        + np.repeat(patch_counts, patch_counts)
        + patch_indices * np.repeat(patch_bytes, patch_counts)
    )
    return section_starts + patch_indices, high_bits_offsets
