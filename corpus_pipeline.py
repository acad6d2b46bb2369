"""Build a training mix from raw documents: quality filtering, exact and near deduplication, decontamination, mixing.

Each stage takes the previous stage's output and preserves the document columns. The last stage upsamples documents
and numbers their copies. See the operators' docstrings for how nulls and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm.corpus import read_corpus_table
from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.exact_dedup import drop_exact_duplicates
from linkloom.llm.mixing import cyclic_weights, mix_sources
from linkloom.llm.quality import fit_quality_model
from linkloom.llm.queries import training_labels
from linkloom.llm.simhash import drop_near_duplicates
from linkloom.storage.workspace import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table."""
    return fit_quality_model(docs, training_labels(spark, sf_dir)).keep(docs)


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def dedup_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match source weights that cycle through 5, 2 and 1."""
    return mix_sources(docs, cyclic_weights(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exactly),
    ("simhash_near_dedup", dedup_nearly),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
