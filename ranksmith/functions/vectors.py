"""Convert array columns to MLlib vectors and, on executors, to and from NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def indicator_vector(num_features: int, active_indices: Column) -> Column:
    """Build a sparse MLlib vector with ones at ``active_indices``, which must be in ascending order.

    No built-in function constructs a vector, and MLlib's encoder stores every category in the
    column metadata, which grows with the data.
    """

    def to_vector_struct(indices: pa.Array) -> pa.Array:
        is_dense = pa.repeat(pa.scalar(0, pa.int8()), len(indices))
        size = pa.repeat(pa.scalar(num_features, pa.int32()), len(indices))
        ones = pa.ListArray.from_arrays(indices.offsets, np.ones(len(indices.values)))
        return pa.StructArray.from_arrays(
            [is_dense, size, indices, ones], VectorUDT.sqlType().names
        )

    return arrow_udf(to_vector_struct, VectorUDT())(active_indices)


def to_matrix(list_array: pa.ListArray, num_cols: int) -> np.ndarray:
    """Reshape the values of an Arrow list array into a NumPy matrix with ``num_cols`` columns."""
    return list_array.flatten().to_numpy().reshape(-1, num_cols)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
