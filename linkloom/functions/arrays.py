"""Expressions over nested arrays. Null arrays are treated as empty, and out-of-bounds indices return null."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkloom.functions.binding import let


def get_nested_field(value: Column, path: str) -> Column:
    """Return the struct field or map value at the dotted ``path``."""
    return reduce(lambda parent, name: parent[name], path.split("."), value)


def coalesce_to_empty(items: Column) -> Column:
    """Return ``items``, or an empty array if it is null."""
    return F.coalesce(items, F.array())


def array_length(items: Column) -> Column:
    """Count the elements, including nulls."""
    return F.coalesce(F.array_size(items), F.lit(0))


def nested_length(arrays: Column) -> Column:
    """Count the elements across all inner arrays."""
    return F.aggregate(
        coalesce_to_empty(arrays),
        F.lit(0),
        lambda total, inner: total + array_length(inner),
    )


def pluck_or_empty(items: Column, path: str) -> Column:
    """Extract the value at ``path`` from each element, preserving order and nulls."""
    return coalesce_to_empty(
        F.transform(items, lambda item: get_nested_field(item, path))
    )


def flatten_pluck(arrays: Column, path: str) -> Column:
    """Flatten ``arrays`` and extract the value at ``path`` from each element, preserving order and nulls."""
    return pluck_or_empty(F.flatten(F.array_compact(arrays)), path)


def count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``."""
    return array_length(F.filter(items, predicate))


def nested_filter_flatten(
    items: Column,
    array_path: str,
    predicate: Callable[[Column], Column],
    value_path: str,
) -> Column:
    """Repeat each item's ``value_path`` value once per element at ``array_path`` that satisfies ``predicate``."""

    def repeat_per_match(item: Column) -> Column:
        return F.array_repeat(
            get_nested_field(item, value_path),
            count_matching(get_nested_field(item, array_path), predicate),
        )

    return coalesce_to_empty(F.flatten(F.transform(items, repeat_per_match)))


def array_to_columns(items: Column, names: Sequence[str]) -> list[Column]:
    """Return the leading elements as columns aliased to ``names``."""
    return [F.get(items, index).alias(name) for index, name in enumerate(names)]


def join_non_null(strings: Column, separator: str) -> Column:
    """Concatenate the non-null strings in order, returning an empty string if there are none."""
    return F.concat_ws(separator, strings)


def to_sorted_set(items: Column) -> Column:
    """Return the distinct non-null elements in ascending order, so that equal sets compare equal as arrays."""
    return F.sort_array(F.array_distinct(F.array_compact(coalesce_to_empty(items))))


def flag_first_occurrences(items: Column) -> Column:
    """Return the non-null elements as ``(value, is_first)``, with ``is_first`` true once per distinct value.

    Sorting keeps this fast for large arrays of structs, which ``array_distinct`` compares pairwise.
    """

    def add_flags(sorted_items: Column) -> Column:
        return F.transform(
            sorted_items,
            lambda value, index: F.struct(
                value.alias("value"),
                (~value.eqNullSafe(F.get(sorted_items, index - 1))).alias("is_first"),
            ),
        )

    return let(F.sort_array(F.array_compact(items)), add_flags)
