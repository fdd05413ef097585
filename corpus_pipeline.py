"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. Every stage except the
last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
)

from rateflow.llm.decontamination import Decontaminator
from rateflow.llm.queries import SHARD_TREE, curriculum, quality_model, read_table
from rateflow.llm.sharding import assign_shards
from rateflow.llm.simhash import drop_near_duplicates
from rateflow.sources.catalog import output_folder
from rateflow.sources.workspace import temporary_steps


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_model(spark, docs, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark text."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet each source's target, and sort them into training order."""
    return curriculum(docs).mix(docs, with_positions=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and a slot. Slots follow the input file order to preserve the curriculum."""
    file_order = [
        input_file_name(),
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    return assign_shards(docs, SHARD_TREE, order=file_order)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each writes Parquet to ``<target>/<stage>`` for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_folder(spark, target)
    for name, stage in STAGES:
        with temporary_steps(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
