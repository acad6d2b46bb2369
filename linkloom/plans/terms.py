"""Catalog domain constants and column expressions, shared by stored entities and decoded entity documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkloom.functions.arrays import (
    array_to_columns,
    to_sorted_set,
    nested_filter_flatten,
)
from linkloom.functions.scalars import row_total
from linkloom.operators.trees import TreeLayout

# An entity's first six stats are identified by array position, regardless of the names in their links.
STAT_NAMES = ("hp", "attack", "defense", "special_attack", "special_defense", "speed")

# The learn method that the move queries filter on.
LEVEL_UP = "level-up"

# Default row limit for top-k queries.
DEFAULT_TOP_K = 7

# Document kinds that have a listing. Categories are discovered through entity links.
LISTED_KINDS = ("entity", "chain")

EVOLUTION = TreeLayout(children="evolves_to", label="species.name")

# Field paths of the species names on the first three levels of a chain.
CHAIN_NAMES = (
    "chain.species.name",
    "chain.evolves_to.species.name",
    "chain.evolves_to.evolves_to.species.name",
)

# Field paths read by the expressions below.
BASE_STATS = "stats.base_stat"
CATEGORY_NAMES = "types.type.name"
CATEGORY_URLS = "types.type.url"
MOVE_NAMES = "moves.move.name"
MOVE_METHODS = "moves.version_group_details.move_learn_method.name"


def six_stats() -> list[Column]:
    """Return the six stats as named columns."""
    return array_to_columns(F.col(BASE_STATS), STAT_NAMES)


def stat(name: str) -> Column:
    """Return the base stat with the given ``name``."""
    return F.get(BASE_STATS, STAT_NAMES.index(name))


def stat_vector() -> Column:
    """Return the stats as an array of exactly six elements."""
    return F.array(*map(stat, STAT_NAMES))


def stat_total() -> Column:
    """Return the sum of the six stats, or null if any is missing."""
    return row_total(map(stat, STAT_NAMES))


def first_category() -> Column:
    """Return the category name in the first slot. The slots are the first two elements of ``types``."""
    return F.get(CATEGORY_NAMES, 0)


def slot_names() -> list[Column]:
    """Return the category names in the two slots as ``type_1`` and ``type_2``."""
    return array_to_columns(F.col(CATEGORY_NAMES), ["type_1", "type_2"])


def slot_urls() -> list[Column]:
    """Return the category URLs in the two slots as ``url_type_1`` and ``url_type_2``."""
    return array_to_columns(F.col(CATEGORY_URLS), ["url_type_1", "url_type_2"])


def slot_set(field: str = CATEGORY_NAMES) -> Column:
    """Return the distinct category names or URLs in the two slots as a sorted array."""
    return to_sorted_set(F.slice(field, 1, 2))


def is_level_up(detail: Column) -> Column:
    """Return whether a move's version group ``detail`` has the level-up learn method."""
    return detail["move_learn_method"]["name"] == LEVEL_UP


def level_up_names() -> Column:
    """Return an array with each move's name once per version in which it is learned by levelling up."""
    return nested_filter_flatten(
        F.col("moves"), "version_group_details", is_level_up, "move.name"
    )
