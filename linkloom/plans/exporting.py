"""Export the nested entity documents as flat relational tables that any SQL engine can join."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.concurrency import run_concurrently
from linkloom.sources.documents import with_documents
from linkloom.sources.problems import quarantine_problem_rows
from linkloom.sources.tables import read_table
from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import output_folder

# Maps each link kind to the flat table that contains its ``<kind>_url`` and ``<kind>_name`` columns.
LINK_TABLES = {
    "species": "entities",
    "stat": "stats",
    "category": "types",
    "move": "move_entries",
    "method": "details",
    "version": "details",
}


def catalog_relational_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the entity documents as flat tables, plus one lookup table per link kind that exposes name conflicts.

    Entities, stats, types, move entries and details are written to ``tables`` in ``output_dir``, keyed by
    ``entity_url`` and array positions. The tables in ``lookups`` have one row per link ``url``, with its most frequent
    ``name``, distinct name count ``n_names``, ``n_links`` and ``n_entities``; these rows are returned with their
    ``kind``. Unreadable responses are reported under ``skipped``. A rerun replaces every table.
    """
    output_dir = output_folder(spark, output_dir, "relational-export")

    def publish_all(subdir: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        targets = (
            VersionedTable(spark, f"{output_dir}/{subdir}/{name}") for name in tables
        )
        writes = (
            partial(target.publish, df) for target, df in zip(targets, tables.values())
        )
        return dict(zip(tables, run_concurrently(spark, *writes)))

    decoded = with_documents(read_table(spark, data_dir, "entity_docs"), schemas.ENTITY)
    documents = decoded.select(
        F.col("url").alias("entity_url"), "problem", "document.*"
    )
    valid_documents = quarantine_problem_rows(
        documents, "entity_url", "entity_docs", f"{output_dir}/skipped"
    )
    flat_tables = publish_all("tables", _build_flat_tables(valid_documents))
    lookups = publish_all(
        "lookups",
        {
            kind: _build_lookup_table(flat_tables[table], kind)
            for kind, table in LINK_TABLES.items()
        },
    )
    return reduce(
        DataFrame.union,
        (df.select(F.lit(kind).alias("kind"), "*") for kind, df in lookups.items()),
    )


def _build_flat_tables(entities: DataFrame) -> dict[str, DataFrame]:
    def flatten_link(path: str, kind: str) -> list[Column]:
        return [
            F.col(f"{path}.{field}").alias(f"{kind}_{field}")
            for field in ("url", "name")
        ]

    def explode_array(array_col: str, position_col: str = "position") -> DataFrame:
        return entities.select(
            "entity_url", F.posexplode(array_col).alias(position_col, "item")
        )

    scalar_cols = [
        "id",
        "name",
        "is_default",
        "height",
        "weight",
        F.col("order").alias("sort_order"),
        "base_experience",
    ]
    key_cols = ["entity_url", "position"]
    move_key_cols = ["entity_url", "move_position"]
    moves = explode_array("moves", "move_position")
    details = moves.select(
        *move_key_cols,
        F.posexplode("item.version_group_details").alias("detail_position", "item"),
    )
    detail_links = [
        *flatten_link("item.move_learn_method", "method"),
        *flatten_link("item.version_group", "version"),
    ]
    return {
        "entities": entities.select(
            "entity_url", *scalar_cols, *flatten_link("species", "species")
        ),
        "stats": explode_array("stats").select(
            *key_cols,
            "item.base_stat",
            "item.effort",
            *flatten_link("item.stat", "stat"),
        ),
        "types": explode_array("types").select(
            *key_cols, "item.slot", *flatten_link("item.type", "category")
        ),
        "move_entries": moves.select(
            *move_key_cols, *flatten_link("item.move", "move")
        ),
        "details": details.select(
            *move_key_cols, "detail_position", "item.level_learned_at", *detail_links
        ),
    }


def _build_lookup_table(flat_table: DataFrame, kind: str) -> DataFrame:
    """Build a link lookup, pre-aggregating by name and by entity so one task never gets all rows of a skewed URL."""
    links = flat_table.select("entity_url", f"{kind}_url", f"{kind}_name").toDF(
        "entity_url", "url", "name"
    )
    links = links.filter("url IS NOT NULL")
    name_sort_key = F.when(F.col("name").isNotNull(), F.struct(-F.col("count"), "name"))
    names_by_url = links.groupBy("url", "name").count().groupBy("url")
    name_stats = names_by_url.agg(
        F.min(name_sort_key)["name"].alias("name"), F.count("name").alias("n_names")
    )
    entities_by_url = links.groupBy("url", "entity_url").count().groupBy("url")
    return name_stats.join(
        entities_by_url.agg(
            F.sum("count").alias("n_links"), F.count("*").alias("n_entities")
        ),
        "url",
    )
