"""Apply vectorized kernels to a DataFrame column in slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartferry.llm.columns import flatten_struct, unused_column_name

# Approximate bytes or list elements per kernel call. Bounds the kernel's arrays regardless of Spark's batch size.
SLICE_SIZE = 1 << 20

# Computes the named result columns for a slice of one input column.
Kernel = Callable[[pa.Array], Mapping[str, Any]]


def with_kernel_columns(
    df: DataFrame, input_column: Column, kernel: Kernel, schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to a non-null string or array column.

    Only the input column is sent to Python, and there is no shuffle. The kernel is broadcast, so the caller must
    bound its size. Each Python worker loads it once and reuses it, including any internal cache, across tasks.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))
    broadcast_kernel = df.sparkSession.sparkContext.broadcast(_PickleByValue(kernel))

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                result = broadcast_kernel.value(batch_slice)
                columns = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic, or the optimizer inlines and re-evaluates it in every filter on its result.
    temp_column = unused_column_name(df)
    return flatten_struct(
        df.withColumn(temp_column, apply_kernel.asNondeterministic()(input_column)),
        temp_column,
    )


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_SIZE`` bytes or list elements. Oversized values are not split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // SLICE_SIZE
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


class _PickleByValue:
    """Wrapper that uses cloudpickle and unpickles as its value. A plain broadcast pickles classes only by reference."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
