"""Reports on the moves that entities learn, by learn method and version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.functions.arrays import to_sorted_set, coalesce_to_empty
from linkloom.operators import joins
from linkloom.operators.cooccurrence import cooccurrence
from linkloom.operators.frequency import count_elements
from linkloom.operators.ranking import top_k_per_group
from linkloom.plans import terms
from linkloom.sources.tables import read_default_forms, read_table
from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import output_folder

_MOVE_VERSIONS = "moves.version_group_details.version_group.name"

_LEARNSET_SCHEMA = schemas.record(
    id=schemas.BIGINT,
    move_position=schemas.INT,
    detail_position=schemas.INT,
    move=schemas.STRING,
    version_group=schemas.STRING,
    method=schemas.STRING,
    level=schemas.INT,
    version=schemas.STRING,
)


def _version_partition_value(name: Column) -> Column:
    """Return the version name, or its MD5 hash if it is not safe to use as a partition directory name."""
    return F.when(name.rlike(r"\A[a-z0-9-]{1,64}\z"), name).otherwise(F.md5(name))


def learnset_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row per entity, move and version detail, in a table partitioned by version."""
    fields = (
        terms.MOVE_NAMES,
        terms.MOVE_METHODS,
        _MOVE_VERSIONS,
        "moves.version_group_details.level_learned_at",
    )
    entities = read_table(spark, data_dir, "entities", "id", *fields)
    entries = entities.select(
        "id", F.posexplode("moves").alias("move_position", "entry")
    )
    details = entries.select(
        "*",
        F.posexplode("entry.version_group_details").alias("detail_position", "detail"),
    )
    facts = details.select(
        "id",
        "move_position",
        "detail_position",
        F.col("entry.move.name").alias("move"),
        F.col("detail.version_group.name").alias("version_group"),
        F.col("detail.move_learn_method.name").alias("method"),
        F.col("detail.level_learned_at").alias("level"),
    ).withColumn("version", _version_partition_value(F.col("version_group")))
    table = VersionedTable(spark, output_folder(spark, output_dir, "learnset"))
    return table.publish(facts, partition_by=["version"]).drop("version")


def read_learnset(
    spark: SparkSession, output_dir: str, version_group: str | None
) -> DataFrame:
    """Read the ``learnset_flatten`` rows for one version (null if ``None``), scanning only that partition."""
    version_name = F.lit(version_group).cast("string")
    learnset = VersionedTable(spark, output_dir, _LEARNSET_SCHEMA).read()
    partition = learnset.filter(
        F.col("version").eqNullSafe(_version_partition_value(version_name))
    )
    return partition.filter(F.col("version_group").eqNullSafe(version_name)).drop(
        "version"
    )


def element_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count version details and default forms per level-up move, with the lowest ordinal among its learners."""
    forms = read_default_forms(
        spark, data_dir, "ordinal", terms.MOVE_NAMES, terms.MOVE_METHODS
    )
    counts = count_elements(forms, terms.level_up_names(), also=[F.min("ordinal")])
    return counts.toDF("move", "n", "n_entities", "first_ordinal")


def lookup_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how common each entity's moves are by summing their level-up counts among default forms."""
    forms = read_default_forms(spark, data_dir, terms.MOVE_NAMES, terms.MOVE_METHODS)
    weights = count_elements(forms, terms.level_up_names()).select("value", "n")
    entities = read_table(spark, data_dir, "entities", "id", terms.MOVE_NAMES)
    return joins.lookup_sum(entities, "id", terms.MOVE_NAMES, weights)


def strongest_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each level-up move, return the default forms with the highest attack among those that learn it."""
    forms = read_default_forms(
        spark,
        data_dir,
        "id",
        "name",
        terms.BASE_STATS,
        terms.MOVE_NAMES,
        terms.MOVE_METHODS,
    )
    forms = forms.withColumns(
        {"stat_attack": terms.stat("attack"), "learned": terms.level_up_names()}
    )
    occurrences = forms.select(
        F.explode(F.array_compact("learned")).alias("move"), "stat_attack"
    )
    move_stats = occurrences.groupBy("move").agg(
        F.max("stat_attack").alias("stat_attack"), F.count("*").alias("n")
    )
    move_lookup = joins.LookupTable(
        move_stats, ["move", "stat_attack"], most=F.max("n")
    )
    learners = forms.select(
        F.explode(F.array_distinct("learned")).alias("move"),
        "id",
        "name",
        "stat_attack",
    )
    is_most_learned = F.col("n") == move_lookup.totals["most"]
    return move_lookup.attach(learners, "inner").select(
        *learners.columns, "n", is_most_learned.alias("most_learned")
    )


def top_moves_by_version(
    spark: SparkSession, data_dir: str, k: int = terms.DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` moves per version and learn method, by the number of default forms that learn them."""
    forms = read_default_forms(
        spark, data_dir, terms.MOVE_NAMES, terms.MOVE_METHODS, _MOVE_VERSIONS
    )

    def extract_move_details(entry: Column) -> Column:
        return F.transform(
            coalesce_to_empty(entry["version_group_details"]),
            lambda detail: F.struct(
                detail["version_group"]["name"].alias("version_group"),
                detail["move_learn_method"]["name"].alias("method"),
                entry["move"]["name"].alias("move"),
            ),
        )

    counts = count_elements(
        forms, F.flatten(F.transform("moves", extract_move_details))
    )
    valid_counts = counts.select(
        "value.*", F.col("n_rows").alias("n_entities")
    ).dropna()
    top_moves = top_k_per_group(
        valid_counts,
        ["version_group", "method"],
        [F.desc("n_entities"), F.asc("move")],
        k,
    )
    return top_moves.select("version_group", "method", "position", "move", "n_entities")


def move_cooccurrence(
    spark: SparkSession, data_dir: str, min_entities: int = 2
) -> DataFrame:
    """Return the pairs of level-up moves that co-occur in default forms, with their lift."""
    forms = read_default_forms(spark, data_dir, terms.MOVE_NAMES, terms.MOVE_METHODS)
    pairs = cooccurrence(forms, to_sorted_set(terms.level_up_names()), min_entities)
    return pairs.withColumnsRenamed({"a": "move_a", "b": "move_b"})


def approx_move_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct species count per move and learn method with HyperLogLog (1.6% standard error)."""
    entities = read_table(
        spark, data_dir, "entities", "species.url", terms.MOVE_NAMES, terms.MOVE_METHODS
    )
    entries = entities.filter(F.col("species.url").isNotNull()).select(
        F.xxhash64("species.url").alias("species"), F.inline("moves")
    )
    details = entries.select(
        "species",
        F.col("move.name").alias("move"),
        F.explode("version_group_details.move_learn_method.name").alias("method"),
    )
    return (
        details.dropna()
        .groupBy("move", "method")
        .agg(
            F.count("*").alias("n_details"),
            F.hll_sketch_estimate(F.hll_sketch_agg("species", lgConfigK=12)).alias(
                "n_species"
            ),
        )
    )
