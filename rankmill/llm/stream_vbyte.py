"""Stream VByte (Lemire, Kurz and Rupp, 2018): 32-bit values in one to four bytes, with lengths stored separately.

Each control byte stores ``length - 1`` for four values, two bits each, starting from the least significant bits. The
data bytes are the values' significant bytes in little-endian order. The last group is zero-padded.
"""

import numpy as np

# Lookup table from control byte to a mask of the stored bytes among its four values' 16 bytes.
_DATA_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> 2 * np.arange(4) & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode the values and return the control bytes and data bytes."""
    groups = np.pad(values.astype("<u4"), (0, -len(values) % 4)).reshape(-1, 4)
    length_codes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return (
        control.tobytes(),
        groups.view(np.uint8).take(_data_byte_indices(control)).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the control and data bytes and return the first ``count`` values."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[_data_byte_indices(np.frombuffer(control, np.uint8))] = np.frombuffer(
        data, np.uint8
    )
    return padded.view("<u4")[:count]


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4


def _data_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))
