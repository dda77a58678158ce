"""Byte-aligned variable-length encoding of 32-bit integers, as in Stream VByte (Lemire et al., 2018).

Each value takes one to four little-endian data bytes. Lengths are stored separately as two-bit codes,
four per control byte, least significant bits first. The decoder gets all lengths from a table lookup
on the control bytes, so it never has to branch on individual data bytes.
"""

import numpy as np

from wardlight.functions.arrow import register_modules_by_value

register_modules_by_value(__name__)

GROUP = 4
# Lookup tables indexed by control byte: each value's byte length, its bit mask, and which of the 16 bytes are used.
LENGTHS = ((np.arange(256)[:, None] >> (2 * np.arange(GROUP))) & 3).astype(np.uint8) + 1
_MASKS = ((1 << (8 * LENGTHS.astype(np.int64))) - 1).astype(np.uint32)
_IS_USED = (np.arange(4) < LENGTHS[:, :, None]).reshape(256, 4 * GROUP)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes. The number of values must be a multiple of four."""
    values = values.astype("<u4")
    codes = (
        (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    ).reshape(-1, GROUP)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, np.compress(
        _IS_USED.take(control, axis=0).ravel(), values.view(np.uint8)
    )


def data_lengths(control: np.ndarray) -> np.ndarray:
    """Return the number of data bytes described by each control byte."""
    return LENGTHS.sum(axis=1, dtype=np.uint8).take(control)


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode values by reading four bytes at each start offset and masking off the excess bytes."""
    lengths = LENGTHS.take(control, axis=0).ravel()
    if lengths.sum() != len(data):
        raise ValueError("the control bytes don't match the length of the data")
    sliding_view = np.ndarray(
        len(data), "<u4", np.concatenate([data, np.zeros(4, np.uint8)]), strides=1
    )
    starts = np.cumsum(lengths, dtype=np.intp) - lengths
    return sliding_view.take(starts) & _MASKS.take(control, axis=0).ravel()
