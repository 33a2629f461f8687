"""Helpers for slicing Arrow batches to keep per-task memory usage low and predictable."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

TARGET_SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 1024


def slice_bounds(
    texts: pa.Array, limit: int = TARGET_SLICE_BYTES
) -> list[tuple[int, int]]:
    """Return row ranges of about ``limit`` bytes, including row overhead. Rows are never split."""
    row_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(row_bytes) // limit)) + 1
    return list(pairwise([0, *split_points.tolist(), len(texts)]))


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch, sized by the byte length of ``column``."""
    for batch in batches:
        for start, end in slice_bounds(batch[column]):
            yield batch[start:end]


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices sized by its first input column."""

    def apply(*columns: pa.Array) -> pa.Array:
        bounds = slice_bounds(columns[0])
        results = [
            func(*(column[start:end] for column in columns)) for start, end in bounds
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` contains ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python strings or bytes; much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)
