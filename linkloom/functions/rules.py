"""Apply user-defined Python rules to each row using Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_rule(
    rule: Callable[..., Any], result_type: DataType | str, *arguments: Column
) -> Column:
    """Call ``rule`` on each row's ``arguments``. Rows are transferred to Python in Arrow batches.

    The rule receives native Python values: structs as dicts, arrays as lists and nulls as ``None``. It returns native
    values matching ``result_type``, and can hold configuration in a closure or a callable object.
    """
    if isinstance(result_type, str):
        result_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(result_type)

    def apply_to_batch(*columns):
        rows = zip(*map(_to_python_values, columns))
        return pa.array([rule(*row) for row in rows], type=arrow_type)

    return F.arrow_udf(apply_to_batch, result_type)(*arguments)


def _to_python_values(array: pa.Array) -> list:
    """Convert like ``array.to_pylist()``, but column by column, which is several times faster for nested values."""
    if pa.types.is_list(array.type):
        elements = iter(_to_python_values(array.flatten()))
        values = [
            list(islice(elements, length))
            for length in array.value_lengths().fill_null(0).to_numpy().tolist()
        ]
    elif pa.types.is_struct(array.type) and array.type.num_fields:
        names = [field.name for field in array.type]
        values = [
            dict(zip(names, row))
            for row in zip(*map(_to_python_values, array.flatten()))
        ]
    elif pa.types.is_integer(array.type):
        values = array.fill_null(0).to_numpy().tolist()
    elif pa.types.is_string(array.type):
        return array.to_numpy(zero_copy_only=False).tolist()
    else:
        return array.to_pylist()
    for null_index in array.is_null().to_numpy(zero_copy_only=False).nonzero()[0]:
        values[null_index] = None
    return values
