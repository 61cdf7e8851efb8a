"""Integer compression for shuffles. Bytes are grouped by significance, so high-order planes compress very well."""

import numpy as np
import pyarrow as pa
import zstandard


def squeezed(numbers: np.ndarray) -> bytes:
    """Compress a non-empty 1-D or 2-D array of non-negative integers as Zstandard-encoded byte planes."""
    downcast = np.ascontiguousarray(
        numbers, np.min_scalar_type(int(numbers.max())).newbyteorder("<")
    )
    planes = downcast.view(np.uint8).reshape(len(numbers), -1).T
    return bytes([downcast.itemsize]) + zstandard.compress(planes.tobytes(), level=1)


def decompress_byte_planes(compressed: pa.Scalar, width: int) -> np.ndarray:
    """Decompress the output of ``squeezed`` into rows of ``width`` integers, in the smallest unsigned dtype."""
    data = compressed.as_buffer()
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        width * data[0], -1
    )
    rows = (
        np.column_stack(list(planes)) if width == 1 else np.ascontiguousarray(planes.T)
    )
    return rows.view(f"<u{data[0]}")
