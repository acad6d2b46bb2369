"""Quarantine and report the pages and links that a job had to skip."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import materialize_with_metrics

logger = logging.getLogger(__name__)

PROBLEMS = ("no_url", "absent", "deleted", "failed", "malformed")


def quarantine_problem_rows(
    df: DataFrame, url_column: str, label: str, report_dir: str | None = None
) -> DataFrame:
    """Materialize ``df`` and return the rows whose ``problem`` is null.

    The other rows are counted in the same pass and logged. If ``report_dir`` is set, their counts per URL and problem
    are also published in that directory, as a table named ``label``.
    """
    return quarantine_and_count_valid(df, url_column, label, report_dir)[0]


def quarantine_and_count_valid(
    df: DataFrame, url_column: str, label: str, report_dir: str | None = None
) -> tuple[DataFrame, int]:
    """Return the same valid rows as ``quarantine_problem_rows``, along with their count."""
    problem = F.col("problem")
    materialized_df, metrics = materialize_with_metrics(
        df,
        n_kept=F.count_if(problem.isNull()),
        example=F.min(F.when(problem.isNotNull(), F.col(url_column))),
        **{name: F.count_if(problem == name) for name in PROBLEMS},
    )
    summary = ", ".join(f"{metrics[name]} {name}" for name in PROBLEMS if metrics[name])
    if summary:
        logger.warning(
            "Skipped %s: %s (for example %s)", label, summary, metrics["example"]
        )
    if report_dir:
        skipped = materialized_df.filter(problem.isNotNull()).groupBy(
            F.col(url_column).alias("url"), "problem"
        )
        VersionedTable(df.sparkSession, f"{report_dir}/{label}").publish(
            skipped.agg(F.count("*").alias("n"))
        )
    return materialized_df.filter(problem.isNull()).drop("problem"), metrics["n_kept"]
