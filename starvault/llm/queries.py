"""Each corpus operator applied to the whole tables of a folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starvault.llm.decontamination import overlapping
from starvault.llm.frames import table
from starvault.llm.language_id import language_report
from starvault.llm.license_scan import licensed
from starvault.llm.near_duplicates import near_duplicate_groups
from starvault.llm.quality_rules import quality_report
from starvault.llm.repeated_passages import repeated_passage_report
from starvault.llm.secret_scan import secret_report
from starvault.llm.sequence_packing import packed_layout
from starvault.llm.sharding import shard_layout
from starvault.llm.toxicity import toxicity_report
from starvault.llm.whitening import whitened_embeddings


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and the place of each."""
    return secret_report(table(spark, sf_dir, "documents"))


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    return quality_report(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document repeats from earlier ones, removed."""
    return repeated_passage_report(table(spark, sf_dir, "documents"))


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal size."""
    return shard_layout(table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near-duplicates."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"))


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licensed(table(spark, sf_dir, "documents"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity_report(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packed_layout(table(spark, sf_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    return overlapping(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def whitened(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the components of greatest variance, each scaled to variance one."""
    return whitened_embeddings(table(spark, sf_dir, "embeddings"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document."""
    return language_report(table(spark, sf_dir, "documents"))
