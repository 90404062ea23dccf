"""The recursive band-pass filter, the one step that needs Python on executors.

A recurrence over time cannot be written with Spark's window or array
functions without copying the array at every step, so it runs as an Arrow
UDF: Spark hands over a batch of frames, which is filtered and returned slice by
slice, with the loop over time vectorised across all frames of equal length in a
slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from ..config import FILTER_A1, FILTER_A2, FILTER_A3, FILTER_A4

# Samples that are filtered together: about 200 frames of 5 seconds.
SLICE_SAMPLES = 1 << 19


def bandpass_matrix(x: np.ndarray) -> np.ndarray:
    """Filter each row of ``x`` (frames x samples), restarting in every row.

    For ``i >= 4``, evaluated left to right in double precision:
    ``y[i] = x[i] - 2*x[i-2] + x[i-4] + A1*y[i-1] - A2*y[i-2] + A3*y[i-3] - A4*y[i-4]``
    with ``y[0..3]`` taken as 0 during the recursion; the output keeps
    ``x[0..3]`` in its first four places.
    """
    xt = np.ascontiguousarray(x.T, dtype=np.float64)
    n = xt.shape[0]
    yt = np.zeros_like(xt)
    for i in range(4, n):
        yt[i] = (
            xt[i]
            - 2 * xt[i - 2]
            + xt[i - 4]
            + FILTER_A1 * yt[i - 1]
            - FILTER_A2 * yt[i - 2]
            + FILTER_A3 * yt[i - 3]
            - FILTER_A4 * yt[i - 4]
        )
    yt[: min(4, n)] = xt[: min(4, n)]
    return yt.T


def normalize_matrix(x: np.ndarray) -> np.ndarray:
    """Scale each row to [0, 1] by its own minimum and maximum; a flat row gives zeros."""
    lo = x.min(axis=1, keepdims=True)
    hi = x.max(axis=1, keepdims=True)
    span = hi - lo
    flat = span == 0
    out = (x - lo) / np.where(flat, 1.0, span)
    return np.where(flat, 0.0, out)


def condition_matrix(x: np.ndarray) -> np.ndarray:
    """Normalise, filter and normalise again: the signal all detectors read."""
    return normalize_matrix(bandpass_matrix(normalize_matrix(x)))


def _filtered(frames: pa.ListArray, fn: Callable[[np.ndarray], np.ndarray]) -> pa.ListArray:
    """Run ``fn`` on groups of equal-length, fully finite frames.

    Null frames, empty frames and frames with a null or non-finite element
    give null.
    """
    at = frames.offsets.to_numpy()
    values = frames.values.slice(at[0], at[-1] - at[0]).to_numpy(zero_copy_only=False)
    starts, lengths = at[:-1] - at[0], np.diff(at)
    usable = frames.is_valid().to_numpy(zero_copy_only=False) & (lengths > 0)
    for i in np.flatnonzero(usable):
        usable[i] = np.isfinite(values[starts[i]:starts[i] + lengths[i]]).all()
    ends = np.cumsum(np.where(usable, lengths, 0))
    out = np.empty(ends[-1])
    for n in np.unique(lengths[usable]):
        members = np.flatnonzero(usable & (lengths == n))
        result = fn(np.stack([values[starts[i]:starts[i] + n] for i in members]))
        for i, row in zip(members, result):
            out[ends[i] - n:ends[i]] = row
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, ends), pa.int32()), pa.array(out), mask=pa.array(~usable))


def _in_slices(columns: Iterator[pa.Array], fn: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.Array]:
    """Filter ``SLICE_SAMPLES`` at a time: memory does not grow with Spark's batches."""
    for frames in columns:
        at, row = frames.offsets.to_numpy(), 0
        while row < len(frames):
            end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_SAMPLES, side="right")) - 1)
            yield _filtered(frames.slice(row, end - row), fn)
            row = end


@arrow_udf(ArrayType(DoubleType()))
def bandpass_udf(frames: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _in_slices(frames, bandpass_matrix)


@arrow_udf(ArrayType(DoubleType()))
def condition_udf(frames: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _in_slices(frames, condition_matrix)


# A predicate on a UDF result would otherwise make the optimizer evaluate the
# UDF a second time; marking it nondeterministic keeps it to one evaluation.
bandpass = bandpass_udf.asNondeterministic()
condition = condition_udf.asNondeterministic()
