"""From raw documents to packed training sequences.

STAGES lists (name, function) in order. Each function takes (spark, docs,
data_dir) and returns the documents it keeps, with all their columns; the last
returns each document's place in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.llm import queries
from dockpulse.llm.decontaminate import without_benchmark
from dockpulse.llm.exactdup import without_exact_duplicates
from dockpulse.llm.neardup import without_near_duplicates
from dockpulse.llm.packing import pack_documents
from dockpulse.llm.quality import fit_quality, quality_column
from dockpulse.llm.tables import stored


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = fit_quality(docs, queries.fitting_labels(spark, data_dir))
    return docs.where(quality_column(model)(docs["text"]) >= queries.GOOD_QUALITY)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, queries.read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' places in training sequences."""
    return pack_documents(queries.packable(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing each stage's result."""
    docs = queries.read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
