"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column

from tablewright.functions.names import column


def all_not_null(*column_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down into Parquet scans."""
    return reduce(operator.and_, (column(name).isNotNull() for name in column_names))
