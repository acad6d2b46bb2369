"""Row-level expressions that never raise, regardless of whether ANSI mode is enabled."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Accepted string representations of booleans, in lowercase.
_TRUE_WORDS = ("true", "t", "yes", "y", "1")
_FALSE_WORDS = ("false", "f", "no", "n", "0")


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(_ASCII_WHITE_SPACE))


def parse_boolean(text: Column) -> Column:
    """Parse ``text`` as a boolean, ignoring case and surrounding whitespace; return null if unrecognized."""
    normalized = F.lower(_strip(text))
    return F.when(normalized.isin(*_TRUE_WORDS), True).when(
        normalized.isin(*_FALSE_WORDS), False
    )


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer with an optional sign and ASCII digits; return null if invalid."""
    trimmed = _strip(text)
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def row_total(values: Iterable[Column]) -> Column:
    """Return the 64-bit sum of ``values``, or null if any value is null."""
    return reduce(operator.add, (value.cast("bigint") for value in values))


def row_argmax_label(columns: Sequence[str]) -> Column:
    """Return the name of the first column holding the row's maximum, or null if all values are null."""
    values = F.array(*columns)
    return F.get(
        F.lit(list(columns)),
        F.array_position(values, F.array_max(values)).cast("int") - 1,
    )


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
