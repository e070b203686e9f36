"""Patched frame-of-reference (PFOR) encoding for blocks of 128 unsigned 32-bit integers.

Each block stores its values as deltas from its minimum, bit-packed at the width needed by a given
percentile. Deltas that exceed that width store their high bits in an exception list. All numbers
are little-endian::

    minimum u32 | width u8 | exceptions u8 | high_bytes u8
    128 values of ``width`` bits
    per exception: position u8 | the bits above ``width``, in ``high_bytes`` bytes
"""

from math import ceil

import numpy as np

from tillmark.llm.buffers import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_LANE_SIZE = 32


def encode_blocks(
    values: np.ndarray, percentile: float = 0.95
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the concatenated block bytes and each block's start offset.

    The last block is padded with its last value.
    """
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    minimum = blocks.min(axis=1)
    deltas = blocks - minimum[:, None]
    rank = max(ceil(percentile * BLOCK_SIZE) - 1, 0)
    width = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])
    low_mask = ((1 << width) - 1).astype("<u4")[:, None]
    block_idx, position = np.divmod(np.flatnonzero(deltas > low_mask), BLOCK_SIZE)
    high_bits = deltas[block_idx, position] >> width[block_idx]
    exceptions = np.bincount(block_idx, minlength=len(blocks))
    high_bytes = (_bit_length(deltas.max(axis=1)) - width + 7) // 8

    headers = np.rec.fromarrays([minimum, width, exceptions, high_bytes], _HEADER_DTYPE)
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * width + exceptions * (1 + high_bytes)
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    deltas &= low_mask
    for bits in np.unique(width[width > 0]).tolist():
        has_width = width == bits
        packed = _pack(deltas[has_width], bits)
        _sliding_windows(data, BLOCK_SIZE // 8 * bits)[
            starts[has_width] + _HEADER_DTYPE.itemsize
        ] = packed
    exc_starts = _exception_starts(starts, width, exceptions, high_bytes)
    data[exc_starts] = position
    for byte in range(4):
        has_byte = high_bytes[block_idx] > byte
        data[exc_starts[has_byte] + 1 + byte] = (high_bits[has_byte] >> 8 * byte) & 0xFF
    return data, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data``."""
    headers = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    width, exceptions, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    values = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for bits in np.unique(width[width > 0]).tolist():
        has_width = width == bits
        packed = _sliding_windows(data, BLOCK_SIZE // 8 * bits)[
            starts[has_width] + _HEADER_DTYPE.itemsize
        ]
        values[has_width] = _unpack(packed, bits)
    block_idx = np.repeat(np.arange(len(starts)), exceptions)
    exc_starts = _exception_starts(starts, width, exceptions, high_bytes)
    high_bits = np.zeros(len(block_idx), np.int64)
    for byte in range(4):
        has_byte = high_bytes[block_idx] > byte
        high_bits[has_byte] |= (
            data[exc_starts[has_byte] + 1 + byte].astype(np.int64) << 8 * byte
        )
    values[block_idx, data[exc_starts]] |= (high_bits << width[block_idx]).astype("<u4")
    values += headers["minimum"][:, None]
    return values.ravel()


def _exception_starts(
    starts: np.ndarray,
    width: np.ndarray,
    exceptions: np.ndarray,
    high_bytes: np.ndarray,
) -> np.ndarray:
    list_starts = np.repeat(
        starts + _HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * width, exceptions
    )
    return list_starts + concat_ranges(np.zeros_like(starts), exceptions) * np.repeat(
        1 + high_bytes, exceptions
    )


def _pack(blocks: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``bits`` 32-bit words, vectorized across groups."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, _LANE_SIZE).T)
    words = np.zeros((bits, lanes.shape[1]), "<u4")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bits, 32)
        words[word_idx] |= lane << shift
        if shift + bits > 32:
            words[word_idx + 1] |= lane >> 32 - shift
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, bits: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, bits).T)
    lanes = np.empty((_LANE_SIZE, words.shape[1]), "<u4")
    for lane_idx in range(_LANE_SIZE):
        word_idx, shift = divmod(lane_idx * bits, 32)
        lanes[lane_idx] = words[word_idx] >> shift
        if shift + bits > 32:
            lanes[lane_idx] |= words[word_idx + 1] << 32 - shift
    lanes &= (1 << bits) - 1
    return lanes.T.reshape(-1, BLOCK_SIZE)


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row ``i`` is ``data[i : i + length]``."""
    return np.lib.stride_tricks.sliding_window_view(
        data, length, writeable=data.flags.writeable
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
