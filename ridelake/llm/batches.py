"""Column functions that work on Arrow batches of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Kernel = Callable[[pa.Array], "pa.Array | list"]

# Bytes of text per kernel call. Intermediate arrays are a few dozen times larger and still fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 64

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for kernels by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each totalling less than ``limit`` when its last element is excluded."""
    group_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1)).tolist()
    return (slice(start, end) for start, end in pairwise(boundaries))


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES, chunk_bytes
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the batch size if unset: Spark sends 10,000 rows by default, and a task holds several copies off-heap."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 7 * CHUNK_BYTES)


def apply_text_kernel(
    kernel_factory: Callable[[], Kernel], return_type: str, text: Column | str = "text"
) -> Column:
    """Compute one ``return_type`` value per text. Each task creates its own kernel, so kernels may keep a cache."""
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused, and Arrow's allocator would otherwise retain memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        kernel = kernel_factory()
        for texts in batches:
            for chunk in chunk_texts(texts):
                values = kernel(texts[chunk])
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it into every filter on its result.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(
        sanitize_text(text)
    )


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` lists. ``parent_indices`` gives each value's list and must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
