"""The seven core queries, each computed from the raw pages and responses of a single crawl.

Each job reads listing records, follows their links and decodes only the fields it needs. Listing records are not
deduplicated. Unreadable pages and links are skipped and reported. ``options`` are passed through to ``Crawl``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.concurrency import run_concurrently
from linkloom.functions.arrays import count_matching, flatten_pluck, join_non_null
from linkloom.operators.frequency import most_frequent
from linkloom.operators.ranking import rows_at_maximum, top_k
from linkloom.plans import advantage, terms
from linkloom.plans.crawl import Crawl, DocumentView
from linkloom.plans.stat_gains import top_level_gains
from linkloom.sources.links import distinct_urls

DEFAULT_CATEGORY = "https://catalog.example/v2/category/15/"


def tallest_entities(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the tallest listed entities, including ties and non-default forms."""
    return find_tallest(Crawl(spark, data_dir, **options))


def find_tallest(crawl: Crawl) -> DataFrame:
    """Return the listing ``name`` and the ``height`` of the tallest entities."""
    return rows_at_maximum(
        crawl.listed(DocumentView("entity", ["height"])), "height"
    ).select("name", "height")


def branching_chain_count(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the listed chains that branch at the root or at the root's first child."""
    return count_branching(Crawl(spark, data_dir, **options))


def count_branching(crawl: Crawl) -> DataFrame:
    """Return one row with the branching chain count ``n``. For any depth, see ``lineages.branching_nodes``."""
    root_fanout, first_child_fanout = terms.EVOLUTION.fanout(F.col("chain"))
    is_branching = ((root_fanout > 1) | (first_child_fanout > 1)).alias("branches")
    return crawl.listed(DocumentView("chain", terms.CHAIN_NAMES, [is_branching])).agg(
        F.count_if("branches").alias("n")
    )


def category_max_experience(
    spark: SparkSession, data_dir: str, category_url: str = DEFAULT_CATEGORY, **options
) -> DataFrame:
    """Return the default forms with the highest base experience among a category's listed members."""
    return find_most_experienced(Crawl(spark, data_dir, **options), category_url)


def find_most_experienced(
    crawl: Crawl, category_url: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return the top default forms' document ``name`` and ``base_experience``. Only category members are fetched."""
    view = DocumentView("entity", ["name", "is_default", "base_experience"])
    members = crawl.listed_members(category_url, view)
    return rows_at_maximum(members.filter("is_default"), "base_experience").select(
        "name", "base_experience"
    )


def level_up_moves(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each listed default form with its attack stat, all its moves and its level-up moves."""
    return list_level_up_moves(Crawl(spark, data_dir, **options))


def list_level_up_moves(crawl: Crawl) -> DataFrame:
    """Return comma-separated moves per default form. Level-up moves repeat for each version with that learn method."""
    columns = [
        "is_default",
        terms.stat("attack").alias("stat_attack"),
        join_non_null(F.col(terms.MOVE_NAMES), ",").alias("moves"),
        join_non_null(terms.level_up_names(), ",").alias("lvl_method_moves"),
    ]
    view = DocumentView(
        "entity", [terms.BASE_STATS, terms.MOVE_NAMES, terms.MOVE_METHODS], columns
    )
    return crawl.default_forms(view).drop("ordinal", "url")


def most_learned_move(
    spark: SparkSession, data_dir: str, per_entity: bool = False, **options
) -> DataFrame:
    """Return the most frequent level-up move among listed default forms.

    A move counts once per version in which it is learned by levelling up, or once per entity with ``per_entity``.
    """
    return find_most_learned(Crawl(spark, data_dir, **options), per_entity)


def find_most_learned(crawl: Crawl, per_entity: bool = False) -> DataFrame:
    """Return the most frequent level-up ``move`` and its count ``n``. Ties go to the first one in listing order."""

    def to_move_count(entry: Column) -> Column:
        n_versions = count_matching(entry["version_group_details"], terms.is_level_up)
        return F.struct(
            F.when(n_versions > 0, entry["move"]["name"]).alias("move"),
            n_versions.alias("copies"),
        )

    columns = [F.transform("moves", to_move_count).alias("entries")]
    forms = crawl.default_forms(
        DocumentView("entity", [terms.MOVE_NAMES, terms.MOVE_METHODS], columns)
    )
    entries = forms.select("*", F.posexplode("entries").alias("position", "entry"))
    is_first_entry = (
        F.array_position("entries.move", F.col("entry.move")) == F.col("position") + 1
    )
    weight = is_first_entry.cast("int") if per_entity else F.col("entry.copies")
    weighted_moves = entries.select(
        "ordinal", "position", "entry.move", weight.alias("copies")
    )
    return most_frequent(weighted_moves, "move", "copies", ["ordinal", "position"])


def largest_stat_gains(
    spark: SparkSession, data_dir: str, k: int = terms.DEFAULT_TOP_K, **options
) -> DataFrame:
    """Return the top ``k`` single-stat gains between default forms on consecutive levels of a listed chain."""
    return find_largest_gains(Crawl(spark, data_dir, **options), k)


def find_largest_gains(crawl: Crawl, k: int = terms.DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` gains as ``pre_evo``, ``evolve``, ``stats`` (the stat name) and ``value`` (the gain).

    Forms are paired by level across three levels, so a child is also paired with its siblings' children. Chains whose
    root matches no entity are excluded. For parent-child edges at any depth, see ``lineages.largest_stat_gains_exact``.
    """
    stats = DocumentView(
        "entity",
        ["is_default", terms.BASE_STATS],
        ["is_default", terms.stat_vector().alias("vector")],
    )
    children = F.col("chain.evolves_to")
    grandchildren = flatten_pluck(children["evolves_to"], "species.name")
    level_names = [
        F.array("chain.species.name"),
        children["species"]["name"],
        grandchildren,
    ]
    trees = DocumentView(
        "chain", terms.CHAIN_NAMES, [F.array(*level_names).alias("levels")]
    )
    key_cols = ["page_url", "ordinal"]
    entities, chains = run_concurrently(
        crawl.spark, lambda: crawl.listed(stats), lambda: crawl.listed(trees, key_cols)
    )
    return top_level_gains(
        chains.select(F.struct(*key_cols).alias("chain"), "levels"),
        len(level_names),
        entities,
        k,
    )


def category_advantage_ranking(
    spark: SparkSession, data_dir: str, k: int = terms.DEFAULT_TOP_K, **options
) -> DataFrame:
    """Return the listed default forms whose categories are strong against the largest share of the population."""
    return rank_by_advantage(Crawl(spark, data_dir, **options), k)


def rank_by_advantage(crawl: Crawl, k: int = terms.DEFAULT_TOP_K) -> DataFrame:
    """Return the listing ``name`` and advantage score ``value`` of the top ``k``. See ``advantage.relation_score``."""
    columns = [*terms.slot_names(), *terms.slot_urls()]
    forms = crawl.default_forms(
        DocumentView("entity", [terms.CATEGORY_NAMES, terms.CATEGORY_URLS], columns)
    )
    links = distinct_urls(forms, advantage.SLOT_URLS)
    categories = crawl.follow(
        links,
        DocumentView("category", [advantage.TARGET_NAMES]),
        "category_links",
        most_per_url=1,
    )
    scored = advantage.with_scores(forms, advantage.category_scores(categories, forms))
    return top_k(scored.select("name", "value"), "value", k, ["name"])
