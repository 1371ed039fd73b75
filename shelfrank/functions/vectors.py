"""Vector operations on array columns, computed in double precision."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    get,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from shelfrank.arrays import to_matrix

# Unrolling more terms generates methods that are too large for the JVM to optimise.
_MAX_UNROLLED = 20


def dot(left: str, right: str, dim: int) -> Column:
    """Return the dot product of two arrays of length ``dim``, or null if either is null.

    For short vectors, the sum is unrolled and stays in whole-stage codegen. Long vectors use an Arrow UDF,
    which takes less than half the time of Spark's interpreted array functions.
    """
    if dim > _MAX_UNROLLED:
        return arrow_udf(_batch_dot, "double")(left, right)
    terms = (get(left, i).cast("double") * get(right, i) for i in range(dim))
    return sum(terms, lit(0.0))


def is_nonzero_vector(vector_col: str) -> Column:
    """Check that a vector has a nonzero element. Cosine similarity is undefined for zero vectors."""
    return (array_max(vector_col) > 0) | (array_min(vector_col) < 0)


def direction(vector_col: str) -> Column:
    """L2-normalize a vector, casting to single precision so that its positive multiples give the same result."""
    squared_norm = aggregate(
        vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    norms = array_repeat(sqrt(squared_norm), size(vector_col))
    return zip_with(
        vector_col, norms, lambda x, norm: try_divide(x, norm).cast("float")
    )


def _batch_dot(left: pa.Array, right: pa.Array) -> pa.Array:
    both_valid = pc.and_(left.is_valid(), right.is_valid())
    dot_products = np.vecdot(
        to_matrix(left.filter(both_valid)), to_matrix(right.filter(both_valid))
    )
    return pc.replace_with_mask(
        pa.nulls(len(left), pa.float64()), both_valid, pa.array(dot_products)
    )
