"""Byte-aligned variable-length integer encoding with separate control bytes (Stream VByte).

Each integer uses one to four little-endian data bytes. A control byte stores `length - 1` for
four integers, two bits each, starting at the least significant bits. Storing lengths separately
makes decoding branchless: lookup tables indexed by control byte give all four offsets and masks.
"""

import numpy as np

GROUP = 4
_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP) & 3) + 1
_OFFSETS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_USED_BYTES = _MASKS.view(np.uint8).astype(bool)
GROUP_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control and data bytes. The count must be a multiple of `GROUP`."""
    values = values.astype("<u4", copy=False)
    codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)).reshape(
        -1, GROUP
    )
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, values.view(np.uint8).compress(
        _USED_BYTES.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: bytes) -> np.ndarray:
    """Decode control and data bytes into uint32 values."""
    sizes = GROUP_BYTES.take(control)
    positions = _OFFSETS.take(control, axis=0).ravel() + np.repeat(
        np.cumsum(sizes) - sizes, GROUP
    )
    uint32_view = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=(1,))
    return uint32_view.take(positions) & _MASKS.take(control, axis=0).ravel()
