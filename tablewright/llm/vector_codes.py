"""Int8 scalar quantization for pipeline steps that replicate vectors.

A quantized vector is a quarter of the size of a float32 vector, and its angular error has a known bound.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tablewright.llm.tasks import from_list_array, prepare_tasks, to_list_array

_MAX_QUANTIZED_VALUE = 127


def quantize_int8(vector: Column) -> Column:
    """Quantize a column of finite, non-zero vectors to int8."""
    prepare_tasks(SparkSession.active())
    return arrow_udf(encode, "array<tinyint>")(vector)


def encode(vectors: pa.Array) -> pa.Array:
    """Scale each vector to a maximum absolute value of 127 and round to int8. Dimensions may vary by vector."""
    values, offsets = from_list_array(vectors)
    max_abs = np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), np.diff(offsets)
    )
    return to_list_array(
        np.rint(values / max_abs * _MAX_QUANTIZED_VALUE).astype(np.int8), offsets
    )


def cosine_uncertainty_bounds(
    quantized: pa.Array | pa.ChunkedArray, min_cosine: float
) -> tuple[float, float]:
    """Return the range of quantized cosine similarities for which the threshold check is inconclusive.

    Below the lower bound, the original vectors are guaranteed to fall short of ``min_cosine``. At or
    above the upper bound, they are guaranteed to meet it. All vectors must have the same dimension.
    """
    matrix = from_list_array(quantized)[0].reshape(len(quantized), -1)
    max_rounding_error = math.sqrt(matrix.shape[1]) / 2
    error = 2 * math.asin(
        min(1.0, max_rounding_error / np.linalg.norm(matrix, axis=1).min())
    )
    angle = math.acos(min_cosine)
    return math.cos(min(math.pi, angle + error)), (
        math.cos(angle - error) if error < angle else math.inf
    )
