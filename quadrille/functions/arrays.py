"""Running NumPy on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, explode


def apply_arrow_udf(
    function: Callable[[pa.Array], pa.Array], column: str | Column, result_type: str
) -> Column:
    """A new column computed from Arrow batches of ``column``, exactly once per row."""

    def apply(values: pa.Array) -> pa.Array:
        return function(values)

    # Behind a generator, the call is not copied into filters on its result.
    return explode(array(arrow_udf(apply, result_type)(column)))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists of ``width`` numbers as a double-precision matrix, one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def solve_definite(systems: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solve many small symmetric systems side by side, by Cholesky's method.

    Each has its right side as a last row, and its penalty is added to its diagonal. Only lower
    triangles are read. At these sizes one LAPACK call per system would take several times as long.
    """
    width = systems.shape[2]
    lower = np.empty((width + 1, width, len(systems)))
    for i in range(width + 1):
        lower[i, : i + 1] = systems[:, i, : i + 1].T
    for j in range(width):
        column = lower[j:, j]
        column[0] += penalties
        column -= np.einsum("ikn,kn->in", lower[j:, :j], lower[j, :j])
        if not (column[0] > 0).all():
            raise np.linalg.LinAlgError(
                "a system is not positive definite; raise the regularisation"
            )
        column *= 1 / np.sqrt(column[0])
    solutions = lower[width]
    for j in reversed(range(width)):
        solutions[j] /= lower[j, j]
        solutions[:j] -= lower[j, :j] * solutions[j]
    return solutions.T


def find_matching_indices(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs ``(w, s)`` with ``wanted[w] == sorted_keys[s]``, as two arrays."""
    starts = np.searchsorted(sorted_keys, wanted, side="left")
    counts = np.searchsorted(sorted_keys, wanted, side="right") - starts
    skipped = starts - (np.cumsum(counts) - counts)
    owners = np.repeat(np.arange(len(wanted)), counts)
    return owners, np.arange(len(owners)) + skipped[owners]
