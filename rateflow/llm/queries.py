"""Predefined corpus queries. Each takes a Spark session and the table directory, and processes all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from rateflow.functions.columns import or_default
from rateflow.llm.curriculum import Curriculum, assign_schedules_round_robin
from rateflow.llm.decontamination import Decontaminator
from rateflow.llm.frames import total_span_length, encode_utf8
from rateflow.llm.licences import fit_licence_model
from rateflow.llm.quality import QualityModel, fit_quality_model
from rateflow.llm.repeats import remove_repeated_passages
from rateflow.llm.sharding import ShardTree, assign_shards
from rateflow.llm.simhash import group_near_duplicates
from rateflow.llm.token_store import write_tokens
from rateflow.sources.catalog import output_folder

SHARD_TREE = ShardTree.regular(regions=2, racks_per_region=3, shards_per_rack=4)
# Source weight schedules: decaying, constant and late ramp-up, with mean weights of 5, 2 and 1.
SCHEDULES = ((6.0, 5.5, 3.0), (2.0,), (0.5, 0.5, 2.5))


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table at ``<sf_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out test split, about a third of all ids."""
    return or_default(crc32(col("doc_id").cast("string")) % 3 == 1, False)


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> QualityModel:
    """Fit a quality model on ``docs``, excluding the held-out labels."""
    return fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out())
    )


def curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum with 1.5x the corpus word count, at most two epochs and round-robin ``SCHEDULES``."""
    return Curriculum(
        assign_schedules_round_robin(docs, SCHEDULES), volume=1.5, max_epochs=2
    )


def token_shards(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the documents as token shards, read them back, and return each document's offset, length and checksum."""
    store = write_tokens(
        read_table(spark, sf_dir, "documents"), output_folder(spark, target)
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards by id, and also report their assignments after adding one shard."""
    doc_stats = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(encode_utf8()).cast("long") + 8).alias("size"),
        crc32(encode_utf8()).alias("text_crc32"),
    )
    grown_shard = (
        SHARD_TREE.grown()
        .place(col("doc_id").cast("long"))["shard"]
        .alias("grown_shard")
    )
    strategy = lit("key").alias("law")
    return assign_shards(doc_stats, SHARD_TREE).select(
        *doc_stats.columns, strategy, "shard", "slot", grown_shard, "region", "rack"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    docs = read_table(spark, sf_dir, "documents")
    score = quality_model(spark, docs, sf_dir).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 200 bytes, and summarise each document's removed and remaining text."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(encode_utf8()).cast("long").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, and at what point in training."""
    docs = read_table(spark, sf_dir, "documents")
    return curriculum(docs).plan(docs)


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences in each document and the paragraphs containing their notices."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return fit_licence_model(docs).scan(docs).drop("text")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    report = Decontaminator(read_table(spark, sf_dir, "benchmark")).report(
        read_table(spark, sf_dir, "documents")
    )
    items_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
