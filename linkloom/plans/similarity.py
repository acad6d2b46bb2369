"""Entity similarity search by moveset or by stats."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.arrays import to_sorted_set
from linkloom.operators.neighbours import nearest_neighbours
from linkloom.operators.set_similarity import find_similar_sets
from linkloom.plans import terms
from linkloom.sources.tables import read_default_forms, read_table


def similar_movesets(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return entity pairs whose movesets have a Jaccard similarity of at least ``threshold``."""
    entities = read_table(spark, data_dir, "entities", "id", terms.MOVE_NAMES)
    movesets = entities.select(
        "id", to_sorted_set(F.col(terms.MOVE_NAMES)).alias("items")
    )
    return find_similar_sets(movesets, Fraction(threshold).limit_denominator(1000))


def nearest_by_stats(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours by stat vector for each default form with all six stats."""
    forms = read_default_forms(spark, data_dir, "id", terms.BASE_STATS).filter(
        terms.stat_total().isNotNull()
    )
    return nearest_neighbours(
        forms.select("id", terms.stat_vector().alias("vector")), k
    )
