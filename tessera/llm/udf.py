"""Arrow functions over batches of a column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def batch_udf(function: Callable, returns: DataType) -> Callable:
    """A column function from one that maps an iterator of Arrow arrays, so
    that it can prepare its tables once per task."""
    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, returns)
