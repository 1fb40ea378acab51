"""Helpers for running NumPy kernels over a text column in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tickerlex.llm.spans import flatten

SLICE_BYTES = 2**19


def sanitize_text(column: str) -> Column:
    """Coerce the column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`. A larger value gets its own slice."""
    _, offsets = flatten(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def sliced_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `kernel` to slices of a non-null string or binary column.

    Each result is yielded immediately, so memory use in both Python and the JVM scales with
    `max_bytes` or the largest value rather than with Spark's batch size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, max_bytes):
                yield kernel(batch[row_slice])
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)
