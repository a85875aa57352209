"""Byte-aligned variable-length coding of 32-bit integers, with the control bytes kept apart from the data.

See Lemire, Kurz and Rupp, "Stream VByte: Faster Byte-Oriented Integer Compression" (2018). Values go in groups of
four. A group has one control byte, in which two bits per value, lowest first, give its length minus one. The data
holds each value's one to four significant bytes, little-endian. A row's last group is filled up with zeros.
"""

import numpy as np
import pyarrow as pa

from playlake.llm.arrays import lengths_to_offsets, pack_bytes, ranges, unpack_bytes

# Lookup tables indexed by control byte: the four byte lengths, and which of the group's 16 bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The control bytes and the data bytes of each row."""
    padding = -np.diff(offsets) % 4
    groups = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], padding), 0
    ).reshape(-1, 4)
    codes = (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = np.compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel(), groups.view(np.uint8)
    )

    group_offsets = lengths_to_offsets((np.diff(offsets) + padding) // 4)
    data_offsets = lengths_to_offsets(_LENGTHS.sum(axis=1)[control])[group_offsets]
    return pack_bytes(control, group_offsets), pack_bytes(data, data_offsets)


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode all rows into a flat array. `counts` gives the number of values in each row."""
    (control, group_offsets), (data, data_offsets) = unpack_bytes(
        control
    ), unpack_bytes(data)
    padding = -counts % 4
    if not np.array_equal(4 * np.diff(group_offsets), counts + padding):
        raise ValueError("The control bytes of a row do not match its number of values")
    if not np.array_equal(
        lengths_to_offsets(_LENGTHS.sum(axis=1)[control])[group_offsets], data_offsets
    ):
        raise ValueError("The data bytes of a row do not match its control bytes")

    decoded_bytes = np.zeros(16 * len(control), np.uint8)
    decoded_bytes[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return np.delete(
        decoded_bytes.view("<u4"), ranges(4 * group_offsets[:-1] + counts, padding)
    )
