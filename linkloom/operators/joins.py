"""Equi-joins that broadcast based on measured table size and salt hot keys to mitigate skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom import tuning
from linkloom.storage.workspace import (
    materialize_with_count,
    materialize_if_costly,
    materialize_with_metrics,
)

# Salt only the hottest keys, up to N per partition. Any other key then accounts for less than 1/N of an average
# partition's work, so it cannot cause a straggler.
_HOT_KEYS_PER_PARTITION = 16

# Salt grid cells are hash-partitioned, so an even distribution needs several cells per partition.
_CELLS_PER_PARTITION = 4

_MAX_STREAM_SALTS = 32

# Hash table overhead per row and per value, in addition to the data itself.
_BYTES_PER_VALUE = 16


class LookupTable:
    """A materialized table with unique ``keys`` and a measured size, reusable across joins with larger tables.

    Uses a broadcast join if it fits ``spark.sql.autoBroadcastJoinThreshold``, and a salted shuffle join otherwise.
    Additional named ``aggregates`` are computed in the same pass and stored in ``totals``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **aggregates: Column):
        row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_VALUE * (
            len(table.columns) + 1
        )
        total_bytes = F.coalesce(F.sum(row_bytes), F.lit(0))
        self.rows, self.totals = materialize_with_metrics(
            table, bytes=total_bytes, **aggregates
        )
        self.keys = list(keys)
        self.is_empty = self.totals["bytes"] == 0
        self.fits_broadcast = self.totals["bytes"] <= tuning.broadcast_limit(
            table.sparkSession
        )

    def attach(
        self, df: DataFrame, how: str = "left", rename: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Join the lookup table to ``df`` on its keys, after applying ``rename`` to the table's columns."""
        rename = dict(rename or {})
        table = self.rows.toDF(*(rename.get(name, name) for name in self.rows.columns))
        keys = [rename.get(key, key) for key in self.keys]
        if self.fits_broadcast:
            return df.join(F.broadcast(table), keys, how)
        if df.isStreaming:
            return _uniform_salted_join(df, table, keys, how)
        return skew_safe_join(df, table, keys, how, right_unique=True)


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with unique ``keys``, broadcasting the table if it is small enough."""
    return LookupTable(table, keys).attach(df, how)


def join_link_lookup(
    df: DataFrame, link_cols: Sequence[str], table: LookupTable
) -> DataFrame:
    """Left-join ``table`` once per link column, suffixing its non-key columns with ``_1``, ``_2`` and so on."""
    (key,) = table.keys
    for i, link_col in enumerate(link_cols, start=1):
        rename = {
            name: link_col if name == key else f"{name}_{i}"
            for name in table.rows.columns
        }
        df = table.attach(df, rename=rename)
    return df


def lookup_sum(
    df: DataFrame, id_col: str, array_col: str, weights: DataFrame
) -> DataFrame:
    """Sum the weights of each row's array elements. ``weights`` has two columns: a unique key and its weight.

    Returns ``id_col``, ``value`` and ``n_unknown``, the number of elements that are null or have no weight.
    """
    elements = df.select(
        id_col, F.posexplode_outer(array_col).alias("position", "element")
    )
    weighted = lookup(elements, weights.toDF("element", "weight"), ["element"])
    return weighted.groupBy(id_col).agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("value"),
        (F.count("position") - F.count("weight")).alias("n_unknown"),
    )


def join_endpoints(
    edges: DataFrame, nodes: DataFrame, key: str, endpoints: Mapping[str, str], how: str
) -> DataFrame:
    """Join each edge endpoint to ``nodes`` on ``key``, returning one row per combination of matches.

    ``endpoints`` maps each endpoint column to the name of the output struct for the node's non-key columns. Keys are
    counted once for all endpoints; the joins are salted and materialized individually only if a key could be hot.
    """
    edges, nodes = materialize_if_costly(edges), materialize_if_costly(nodes)
    endpoint_keys = edges.select(
        F.explode(F.array(*endpoints)).alias("key"), F.lit(True).alias("is_end")
    )
    counts = (
        endpoint_keys.union(nodes.select(key, F.lit(False)).dropna())
        .groupBy("key", "is_end")
        .count()
    )
    max_counts = dict(counts.groupBy("is_end").agg(F.max("count")).collect())
    is_balanced = max_counts.get(True, 0) * max_counts.get(False, 1) ** len(
        endpoints
    ) <= tuning.rows_per_task(edges.sparkSession)

    attributes = F.struct(*(name for name in nodes.columns if name != key))
    for endpoint, struct_name in endpoints.items():
        matches = nodes.select(
            F.col(key).alias(endpoint), attributes.alias(struct_name)
        )
        edges = (
            edges.join(matches, endpoint, how)
            if is_balanced
            else skew_safe_join(edges, matches, [endpoint], how)
        )
    return edges


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    right_unique: bool = False,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys (including null) so that none overloads a single task.

    Keys are counted first and each hot key gets a salt grid. Left rows are assigned a grid row and right rows a grid
    column, so every pair is joined in exactly one cell. Unlike Spark's adaptive skew handling, this also covers the
    right side of an outer join and keys with a small input but a huge output.

    Counting needs an extra scan, so expensive inputs are materialized first; ``right_unique`` skips both steps for the
    right side. Salts are derived from row content, so task retries are deterministic. Include a column that
    distinguishes duplicate rows, or they will all get the same salt.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    keys = list(keys)
    keys_not_null = reduce(and_, (F.col(key).isNotNull() for key in keys))
    right = right.filter(keys_not_null)
    if how == "inner":
        left = left.filter(keys_not_null)
    left = materialize_if_costly(left)
    right = right if right_unique else materialize_if_costly(right)
    grids = _compute_hot_key_grids(left, None if right_unique else right, keys)
    if grids is None:
        return left.join(right, keys, how)
    left_salted = _salt_and_replicate(
        left, grids, keys, chosen="_grid_row", copied="_grid_column"
    )
    right_salted = _salt_and_replicate(
        right, grids, keys, chosen="_grid_column", copied="_grid_row"
    )
    right_flagged = right_salted.drop("_grid_rows", "_grid_columns").withColumn(
        "_matched", F.lit(True)
    )
    joined = left_salted.join(right_flagged, [*keys, "_grid_row", "_grid_column"], how)
    # Only keys with matches get multiple grid columns, so their unmatched replicas are artifacts of salting.
    filtered = joined.filter(F.col("_matched") | (F.col("_grid_columns") == 1))
    return filtered.drop(
        "_grid_row", "_grid_rows", "_grid_column", "_grid_columns", "_matched"
    )


def _salt(columns: Sequence[str], n_salts: Column) -> Column:
    """Hash the row to a deterministic salt below ``n_salts``, casting to string because maps are not hashable."""
    row_hash = F.xxhash64(F.struct(*columns).cast("string"))
    return F.when(n_salts > 1, F.pmod(row_hash, n_salts).cast("int")).otherwise(0)


def _uniform_salted_join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with the same number of salts for every key, for streams whose keys cannot be counted in advance."""
    n_salts = min(tuning.shuffle_partitions(df.sparkSession), _MAX_STREAM_SALTS)
    salted = df.withColumn("_salt", _salt(df.columns, F.lit(n_salts)))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _compute_hot_key_grids(
    left: DataFrame, right: DataFrame | None, keys: list[str]
) -> DataFrame | None:
    """Return the salt grid dimensions of each hot key (at most a few keys per partition), or None if no key is hot."""
    spark = left.sparkSession
    max_rows = tuning.rows_per_task(spark)
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left"))
    if right is not None:
        tagged_keys = tagged_keys.unionByName(
            right.select(*keys, F.lit(False).alias("_is_left"))
        )
    counts = tagged_keys.groupBy(*keys).agg(
        F.greatest(F.count_if("_is_left"), F.lit(1)).alias("_left"),
        F.count_if(~F.col("_is_left")).alias("_right"),
    )
    costs = counts.withColumn("_work", F.expr("double(_left) * greatest(_right, 1)"))
    max_keys = _HOT_KEYS_PER_PARTITION * tuning.shuffle_partitions(spark)
    hot_keys, n_hot = materialize_with_count(
        costs.filter(f"_work > {max_rows}").orderBy(F.desc("_work")).limit(max_keys)
    )
    if n_hot == 0:
        return None

    # Match the grid's aspect ratio to the row counts of the two sides to minimize replication.
    n_cells = F.least(
        F.ceil(F.col("_work") / max_rows),
        F.lit(_CELLS_PER_PARTITION * tuning.shuffle_partitions(spark)),
    )
    n_cols = F.least(
        F.greatest(
            F.rint(F.sqrt(n_cells * F.col("_right") / F.col("_left"))), F.lit(1)
        ),
        n_cells,
    )
    return hot_keys.select(
        *keys,
        F.ceil(n_cells / n_cols).cast("int").alias("_grid_rows"),
        n_cols.cast("int").alias("_grid_columns"),
    )


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, keys: list[str], chosen: str, copied: str
) -> DataFrame:
    """Salt each row along the ``chosen`` axis of its key's grid and replicate it along the ``copied`` axis."""
    hot_keys = grids.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    with_grid = df.join(
        F.broadcast(hot_keys),
        [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys],
        "left",
    )
    with_grid = with_grid.select(*df.columns, "_grid_rows", "_grid_columns").fillna(
        1, ["_grid_rows", "_grid_columns"]
    )
    salted = with_grid.withColumn(chosen, _salt(df.columns, F.col(f"{chosen}s")))
    salted = salted.withColumn(
        copied, F.explode(F.sequence(F.lit(0), F.col(f"{copied}s") - 1))
    )
    # An explicit partition count stops AQE from coalescing partitions with small input but large join output.
    return salted.repartition(
        tuning.shuffle_partitions(df.sparkSession), *keys, "_grid_row", "_grid_column"
    )
