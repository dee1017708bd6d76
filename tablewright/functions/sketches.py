"""Fixed-size, mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^15 registers give a standard error of 0.6%.
_LOG_REGISTERS = 15


def hll_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing first so empty strings are not skipped."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG_REGISTERS)
