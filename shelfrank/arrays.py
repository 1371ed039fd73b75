"""Conversion and serialization helpers for Arrow and NumPy arrays in executor-side code."""

import math
import mmap
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ALIGNMENT = 8
_MIN_MAPPED_BYTES = 2**16


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list column to a float64 matrix with one row per list."""
    if len(vectors) == 0:
        return np.empty((0, 0))
    lengths = pc.list_value_length(vectors).unique().to_pylist()
    if len(lengths) > 1 or None in lengths:
        raise ValueError(
            f"vectors must be present and of one length, but lengths are {lengths}"
        )
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), lengths[0])


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def mmap_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zero-filled array, backed by an anonymous memory map unless it is small.

    Mapped memory is returned to the OS when the array is freed, whereas an idle worker would retain heap memory.
    """
    num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    if num_bytes < _MIN_MAPPED_BYTES:
        return np.zeros(shape, dtype)
    return np.frombuffer(
        mmap.mmap(-1, num_bytes, access=mmap.ACCESS_COPY), dtype
    ).reshape(shape)


def mmap_vstack(matrices: list[np.ndarray]) -> np.ndarray:
    """Stack matrices vertically in mapped memory. Empties ``matrices`` while copying to limit peak memory use."""
    end = sum(map(len, matrices))
    stacked = mmap_zeros((end, matrices[0].shape[1]), matrices[0].dtype)
    while matrices:
        matrix = matrices.pop()
        stacked[end - len(matrix) : end] = matrix
        end -= len(matrix)
    return stacked


def compress_matrix(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Losslessly compress a float matrix.

    Returns an empty template array that records the dtype and shape, and the compressed bytes. Bytes are first
    grouped by position within each float (byte shuffle), because only the sign and exponent bytes compress well.
    """
    byte_planes = np.ascontiguousarray(
        matrix.ravel().view(np.uint8).reshape(-1, matrix.itemsize).T
    )
    return np.empty((0, *matrix.shape), matrix.dtype), np.frombuffer(
        pa.compress(byte_planes, "zstd"), np.uint8
    )


def decompress_matrix(template: np.ndarray, compressed: np.ndarray) -> np.ndarray:
    """Restore a matrix from the output of :func:`compress_matrix`."""
    matrix = np.empty(template.shape[1:], template.dtype)
    byte_planes = np.frombuffer(
        pa.decompress(compressed, matrix.nbytes, "zstd"), np.uint8
    ).reshape(matrix.itemsize, -1)
    for byte_offset, plane in enumerate(byte_planes):
        matrix.ravel().view(np.uint8)[byte_offset :: matrix.itemsize] = plane
    return matrix


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize numeric arrays of any shape into one binary value that Spark can transfer without decoding."""
    sink = pa.BufferOutputStream()
    for array in arrays:
        pa.ipc.write_tensor(pa.Tensor.from_numpy(np.ascontiguousarray(array)), sink)
        sink.write(bytes(-sink.tell() % _ALIGNMENT))
    return sink.getvalue().to_pybytes()


def deserialize_arrays(serialized: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the output of :func:`serialize_arrays` into read-only array views."""
    reader = pa.BufferReader(serialized.as_buffer())
    arrays = []
    while reader.tell() < reader.size():
        arrays.append(pa.ipc.read_tensor(reader).to_numpy())
        reader.read(-reader.tell() % _ALIGNMENT)
    return arrays
