"""Load typed catalog snapshots and track changes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.functions.arrays import array_length, nested_length, coalesce_to_empty
from linkloom.functions.scalars import labels_where
from linkloom.operators.ordering import assign_range_slices, with_lag_and_lead
from linkloom.plans import terms
from linkloom.sources.documents import LoadResult, store_documents, with_documents
from linkloom.sources.fetch_log import EVENT_ORDER, entity_versions
from linkloom.sources.tables import read_table
from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import materialize, output_folder

_MEASURES = ("is_default", "height", "weight", "base_experience")
_SEQUENCES = {
    "stats": terms.BASE_STATS,
    "types": terms.CATEGORY_NAMES,
    "moves": terms.MOVE_NAMES,
}


def entity_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load entity documents into a typed nested table, quarantine unreadable responses and return a summary of both.

    With ``strict``, any unreadable response fails the load instead.
    """
    decoded = with_documents(read_table(spark, data_dir, "entity_docs"), schemas.ENTITY)
    result = store_documents(
        decoded,
        VersionedTable(spark, output_folder(spark, output_dir, "entity-snapshot")),
        strict,
    )
    return _describe(
        result,
        *map(F.col, ("id", "name", *_MEASURES)),
        F.col("species.name").alias("species"),
        *(array_length(F.col(name)).alias(f"n_{name}") for name in _SEQUENCES),
        nested_length(F.col("moves.version_group_details")).alias("n_details"),
    )


def chain_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    levels: int = 3,
    strict: bool = False,
) -> DataFrame:
    """Load chain documents into a typed table, keeping ``levels`` node levels and flagging truncated trees."""
    decoded = with_documents(
        read_table(spark, data_dir, "chain_docs"), schemas.chain_document(levels + 1)
    )
    root = F.col("document.chain")
    truncated = terms.EVOLUTION.count_nodes(
        root, levels + 1
    ) > terms.EVOLUTION.count_nodes(root, levels)
    document = (
        F.col("document")
        .withField("chain", terms.EVOLUTION.cut(root, levels))
        .withField("truncated", truncated)
    )
    target = VersionedTable(spark, output_folder(spark, output_dir, "chain-snapshot"))
    return _describe(
        store_documents(decoded.withColumn("document", document), target, strict),
        F.col("id"),
        F.col("chain.species.name").alias("root"),
        terms.EVOLUTION.count_nodes(F.col("chain"), levels).alias("n_nodes"),
        F.col("truncated"),
    )


def _describe(result: LoadResult, *detail_cols: Column) -> DataFrame:
    """Return one row per stored URL with its ``outcome``. ``detail_cols`` are null for quarantined rows."""
    loaded = result.documents.select(
        "url", F.lit("loaded").alias("outcome"), *detail_cols
    )
    outcome = F.when(F.col("reason") == "malformed", "malformed").otherwise("failed")
    return loaded.unionByName(
        result.quarantine.select("url", outcome.alias("outcome")),
        allowMissingColumns=True,
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the crawl against the snapshot, returning entities whose status is added, removed, changed or unknown."""
    scalars = ("name", *_MEASURES)
    state = F.struct(
        *scalars,
        *(
            coalesce_to_empty(F.col(path)).alias(name)
            for name, path in _SEQUENCES.items()
        ),
    )
    fields = (*scalars, *_SEQUENCES.values())
    old = read_table(spark, data_dir, "entities", "url", *fields).select(
        "url", state.alias("old")
    )
    responses = with_documents(
        read_table(spark, data_dir, "entity_docs"),
        schemas.prune_schema(schemas.ENTITY, *fields),
    )
    new = responses.select("url", "problem", "document.*").select(
        "url", "problem", F.when(F.col("problem").isNull(), state).alias("new")
    )

    in_snapshot = F.col("old").isNotNull()
    is_readable_now = F.col("new").isNotNull()
    change_flags = {
        name: ~F.col("old")[name].eqNullSafe(F.col("new")[name])
        for name in (*scalars, *_SEQUENCES)
    }
    changed_fields = F.when(
        in_snapshot & is_readable_now, F.array_join(labels_where(change_flags), ",")
    )
    change = (
        F.when(~in_snapshot, F.when(is_readable_now, "added"))
        .when(F.col("problem") == "deleted", "removed")
        .when(~is_readable_now, "unknown")
        .when(F.col("old") != F.col("new"), "changed")
    )
    diff = old.join(new, "url", "full").select(
        "url", change.alias("change"), changed_fields.alias("changed_fields")
    )
    return diff.filter(F.col("change").isNotNull())


def evolution_step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evolution steps between named species that were added to or removed from each chain since the snapshot.

    Only the snapshot's three levels are compared. Chains that the crawl failed to read are excluded.
    """
    steps = terms.EVOLUTION.edges(F.col("chain"), depth=2)
    old = read_table(spark, data_dir, "chains", "url", *terms.CHAIN_NAMES).select(
        "url", steps.alias("old")
    )
    schema = schemas.prune_schema(schemas.chain_document(), *terms.CHAIN_NAMES)
    responses = with_documents(read_table(spark, data_dir, "chain_docs"), schema)
    readable_or_deleted = responses.filter(
        "problem IS NULL OR problem = 'deleted'"
    ).select("url", "document.chain")
    joined = readable_or_deleted.select("url", steps.alias("new")).join(
        old, "url", "left"
    )

    old_steps = coalesce_to_empty(F.col("old"))
    new_steps = F.col("new")
    added = F.array_except(new_steps, old_steps)
    removed = F.array_except(old_steps, new_steps)
    diff = joined.select("url", added.alias("added"), removed.alias("removed")).unpivot(
        "url", None, "change", "steps"
    )
    return diff.select(
        "url", F.inline("steps").alias("pre_evo", "evolve"), "change"
    ).dropna()


def entity_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the SCD Type 2 history of each entity's measures, with a validity interval per version."""
    log = read_table(spark, data_dir, "fetch_log")
    state = F.struct(
        F.col("document").isNull().alias("deleted"),
        *(f"document.{name}" for name in _MEASURES),
    )
    observations = entity_versions(
        log, schemas.prune_schema(schemas.ENTITY, *_MEASURES)
    )
    observations = observations.select(
        "url", *EVENT_ORDER, state.alias("state")
    ).distinct()

    sliced = assign_range_slices(observations, ["url", *EVENT_ORDER])
    lagged = with_lag_and_lead(sliced, "url", EVENT_ORDER, "state")
    state_changes = materialize(
        lagged.filter(~F.col("state").eqNullSafe(F.col("previous"))).select(
            *sliced.columns
        )
    )
    history = with_lag_and_lead(state_changes, "url", EVENT_ORDER, "fetched_at").select(
        "url",
        F.col("number").cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.col("next").alias("valid_to"),
        "state.*",
    )
    return VersionedTable(
        spark, output_folder(spark, output_dir, "entity-history")
    ).publish(history)
