"""Streaming jobs that incrementally maintain entity aggregates and scores as documents are updated or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.functions.arrays import flag_first_occurrences
from linkloom.operators.joins import LookupTable
from linkloom.operators.ranking import latest_rows, rows_at_maximum
from linkloom.plans import advantage, terms
from linkloom.sources.documents import read_documents, readable_documents
from linkloom.sources.fetch_log import EVENT_ORDER, entity_versions
from linkloom.sources.tables import read_default_forms
from linkloom.storage.upserts import UpsertTable
from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import materialize
from linkloom.streaming.log_stream import LogJob, deduplicate_fetches

_COLUMNS = ("url", *EVENT_ORDER, "kind", "status", "body")
_LEADER_COLUMNS = ("url", "category", "name", "height")


class _IncrementalAggregateJob(LogJob):
    """Tracks each entity's latest state in ``entities`` and publishes the aggregate to ``answer`` after every batch."""

    columns = _COLUMNS

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.entities = UpsertTable(
            spark, f"{self.output_dir}/entities", ["url"], EVENT_ORDER
        )
        self.answer = VersionedTable(spark, f"{self.output_dir}/answer")

    def result(self) -> DataFrame:
        return self.answer.read()


def _extract_versions(log_df: DataFrame, *fields: str) -> DataFrame:
    """Extract ``fields`` from each entity version. All fields are null for a deletion."""
    return entity_versions(
        log_df, schemas.prune_schema(schemas.ENTITY, *fields)
    ).select("url", *EVENT_ORDER, "document.*")


def stream_tallest_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the tallest entities per first category, re-ranking when a leader is deleted or its height decreases."""
    return TallestEntities(spark, output_dir).replay(data_dir)


class TallestEntities(_IncrementalAggregateJob):
    """Ranks the previous leaders against each batch's changes, rescanning a category only if its maximum decreased."""

    def transform(self, log_df: DataFrame) -> DataFrame:
        versions_df = _extract_versions(log_df, "name", "height", terms.CATEGORY_NAMES)
        return versions_df.withColumn("category", terms.first_category()).drop("types")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.entities.upsert(batch_df, batch_id)
        candidates_df = (
            self.entities.changes(batch_id)
            .select("url", "after.*")
            .select(*_LEADER_COLUMNS)
        )
        if batch_id > 0:
            leaders_df = self.answer.read([batch_id - 1])
            combined_df = leaders_df.withColumn("is_new", F.lit(False)).union(
                candidates_df.withColumn("is_new", F.lit(True))
            )
            candidates_df = materialize(
                latest_rows(combined_df, ["url"], ["is_new"]).drop("is_new")
            )
            stale_categories = LookupTable(
                _find_categories_to_recompute(leaders_df, candidates_df), ["category"]
            )
            if not stale_categories.is_empty:
                rescanned_df = stale_categories.attach(
                    self.entities.read(batch_id), "inner"
                ).select(*_LEADER_COLUMNS)
                candidates_df = candidates_df.union(materialize(rescanned_df))
        self.answer.publish(
            rows_at_maximum(candidates_df, "height", ["category"])
            .select(*_LEADER_COLUMNS)
            .distinct(),
            batch_id,
        )


def _find_categories_to_recompute(
    leaders_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the categories in which no candidate reaches the previous maximum height."""
    heights_df = leaders_df.withColumnRenamed("height", "record").unionByName(
        candidates_df, allowMissingColumns=True
    )
    max_heights_df = heights_df.groupBy("category").agg(
        F.max("record").alias("record"), F.max("height").alias("best")
    )
    return max_heights_df.filter(
        "record IS NOT NULL AND (best IS NULL OR best < record)"
    ).select("category")


def stream_move_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain level-up move counts for default forms, retracting the counts of superseded documents."""
    return MoveFrequency(spark, output_dir).replay(data_dir)


class MoveFrequency(_IncrementalAggregateJob):
    """Applies each batch's changes to the previous counts as deltas, adding new values and retracting old ones."""

    def transform(self, log_df: DataFrame) -> DataFrame:
        versions_df = _extract_versions(
            log_df, "is_default", terms.MOVE_NAMES, terms.MOVE_METHODS
        )
        level_up_moves = F.when(F.col("is_default"), terms.level_up_names())
        return versions_df.select("url", *EVENT_ORDER, level_up_moves.alias("learned"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.entities.upsert(batch_df, batch_id)
        moves_by_sign = F.create_map(
            F.lit(1), "after.learned", F.lit(-1), "before.learned"
        )
        deltas_df = self.entities.changes(batch_id).select(
            F.explode(moves_by_sign).alias("sign", "learned")
        )
        counts_df = deltas_df.select(
            "sign", F.inline(flag_first_occurrences(F.col("learned")))
        ).select(
            F.col("value").alias("move"),
            F.col("sign").alias("n"),
            (F.col("sign") * F.col("is_first").cast("int")).alias("n_entities"),
        )
        if batch_id > 0:
            counts_df = counts_df.unionByName(self.answer.read([batch_id - 1]))
        totals_df = counts_df.groupBy("move").agg(
            F.sum("n").alias("n"), F.sum("n_entities").alias("n_entities")
        )
        self.answer.publish(totals_df.filter(F.col("n") > 0), batch_id)


def stream_advantage_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the advantage score of each incoming default form against the stored population."""
    return AdvantageScores(spark, data_dir, output_dir).replay(data_dir)


class AdvantageScores(LogJob):
    """Appends to the ``scores`` table. Category scores are computed once from the static tables in ``data_dir``."""

    columns = _COLUMNS

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.data_dir = data_dir
        self.scores = VersionedTable(spark, f"{self.output_dir}/scores")

    def transform(self, log_df: DataFrame) -> DataFrame:
        population_df = read_default_forms(
            self.spark, self.data_dir, terms.CATEGORY_NAMES
        ).select(*terms.slot_names())
        categories_df = read_documents(
            self.spark, self.data_dir, "category", advantage.TARGET_NAMES
        )

        schema = schemas.prune_schema(
            schemas.ENTITY, "name", "is_default", terms.CATEGORY_URLS
        )
        forms_df = readable_documents(
            log_df.filter(F.col("kind") == "entity"), schema
        ).filter("is_default")
        slots_df = forms_df.select("fetch_id", "url", "name", *terms.slot_urls())
        scored_df = advantage.with_scores(
            slots_df, advantage.category_scores(categories_df, population_df)
        )
        return deduplicate_fetches(scored_df.select("fetch_id", "url", "name", "value"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.publish(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.scores.read_all()
