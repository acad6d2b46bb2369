"""Data quality checks for a crawl: document validation, referential integrity and membership reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.functions.scalars import labels_where
from linkloom.plans import terms
from linkloom.plans.crawl import listing_records, member_records
from linkloom.sources.documents import read_documents, with_documents
from linkloom.sources.tables import read_table
from linkloom.storage.workspace import materialize


def _all_present(array_col: str) -> Column:
    return F.forall(array_col, lambda value: value.isNotNull())


def _fails(expectation: Column) -> Column:
    return ~F.coalesce(expectation, F.lit(False))


def document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate entity responses against the rules the core queries assume, returning one row per violation."""
    fields = (
        "name",
        "is_default",
        "height",
        terms.BASE_STATS,
        "stats.stat.name",
        "types",
        terms.MOVE_NAMES,
    )
    schema = schemas.prune_schema(
        schemas.ENTITY, *fields, "moves.version_group_details.level_learned_at"
    )
    slots = F.col("types.slot")
    expectations = {
        "flag": F.col("is_default").isNotNull(),
        "height": F.col("height").isNotNull(),
        "stats": (F.col("stats.stat.name") == F.lit(list(terms.STAT_NAMES)))
        & _all_present(terms.BASE_STATS),
        "types": slots.isin(F.lit([1]), F.lit([1, 2]))
        & _all_present(terms.CATEGORY_NAMES)
        & _all_present(terms.CATEGORY_URLS),
        "moves": _all_present(terms.MOVE_NAMES)
        & _all_present("moves.version_group_details"),
    }
    responses = with_documents(read_table(spark, data_dir, "entity_docs"), schema)
    violations = labels_where(
        {rule: _fails(condition) for rule, condition in expectations.items()}
    )
    checked = responses.select("url", "problem", "document.*").select(
        "url", "problem", "name", violations.alias("broken")
    )

    pages = read_table(spark, data_dir, "index_pages").filter(F.col("kind") == "entity")
    names_match = (F.count("name") == F.count("*")) & (F.min("name") == F.max("name"))
    listings = listing_records(pages).select("record.*").groupBy("url")
    listings = listings.agg(
        F.when(names_match, F.min("name")).alias("listed_name"),
        F.lit(True).alias("is_listed"),
    )

    is_name_valid = F.col("name").isNotNull() & (
        F.col("is_listed").isNull() | (F.col("name") == F.col("listed_name"))
    )
    failed_rules = F.concat("broken", labels_where({"name": _fails(is_name_valid)}))
    failed_rules = F.when(F.col("problem").isNull(), failed_rules).otherwise(
        F.lit(["unreadable"])
    )
    return checked.join(listings, "url", "left").select(
        "url", F.explode(failed_rules).alias("rule")
    )


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linked URLs that have no readable document, with the reason and the link count per source."""

    def read_responses(kind: str, *fields: str) -> DataFrame:
        schema = schemas.prune_schema(schemas.DOCUMENTS[kind], *fields)
        decoded = with_documents(read_table(spark, data_dir, f"{kind}_docs"), schema)
        return decoded.select(F.lit(kind).alias("kind"), "url", "problem", "document.*")

    entities = materialize(read_responses("entity", terms.CATEGORY_URLS))
    pages = read_table(spark, data_dir, "index_pages").filter(
        F.col("kind").isin(*terms.LISTED_KINDS)
    )
    members = member_records(read_table(spark, data_dir, "member_pages"))
    links = [
        listing_records(pages).select(
            F.concat("kind", F.lit("_index")).alias("source"), "kind", "record.url"
        ),
        members.select(F.lit("member"), F.lit("entity"), "record.entity.url"),
        entities.select(
            F.lit("entity_type"), F.lit("category"), F.explode(terms.CATEGORY_URLS)
        ),
    ]
    counts = (
        reduce(DataFrame.union, links)
        .dropna()
        .groupBy("source", "kind", "url")
        .agg(F.count("*").alias("n_links"))
    )

    targets = (
        entities.drop("types")
        .union(read_responses("chain"))
        .union(read_responses("category"))
        .fillna({"problem": "none"})
    )
    joined = counts.join(targets, ["kind", "url"], "left").fillna({"problem": "absent"})
    dangling = joined.filter(F.col("problem") != "none")
    return dangling.select("source", "url", F.col("problem").alias("reason"), "n_links")


def membership_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between category member lists and the types declared in readable entity documents."""
    documents = materialize(
        read_documents(spark, data_dir, "entity", "types.slot", terms.CATEGORY_URLS)
    )
    list_memberships = member_records(
        read_table(spark, data_dir, "member_pages")
    ).select(
        "category_url",
        F.col("record.entity.url").alias("entity_url"),
        "record.slot",
        F.lit(True).alias("in_list"),
    )
    document_memberships = documents.select("url", F.inline("types")).select(
        "type.url", "url", "slot", F.lit(False)
    )

    in_list = F.col("in_list")
    memberships = list_memberships.union(document_memberships).dropna(
        subset=["category_url", "entity_url"]
    )
    pairs = memberships.groupBy("category_url", "entity_url").agg(
        F.bool_and(in_list).alias("only_in_list"),
        F.bool_and(~in_list).alias("only_in_document"),
        F.min(F.when(in_list, F.col("slot"))).alias("list_slot"),
        F.min(F.when(~in_list, F.col("slot"))).alias("document_slot"),
    )
    problem = (
        F.when(F.col("only_in_list"), "only_in_list")
        .when(F.col("only_in_document"), "only_in_document")
        .when(~F.col("list_slot").eqNullSafe(F.col("document_slot")), "slot_differs")
    )
    mismatches = pairs.withColumn("problem", problem).filter(
        F.col("problem").isNotNull()
    )
    readable_mismatches = mismatches.join(
        documents.select(F.col("url").alias("entity_url")), "entity_url"
    )
    return readable_mismatches.select(
        "category_url", "entity_url", "problem", "list_slot", "document_slot"
    )
