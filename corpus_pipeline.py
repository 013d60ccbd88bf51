"""Prepares a text corpus for training: quality, duplicates, leaks, then the mix.

Each stage takes the documents that the one before kept and is written before the
next one reads it, so a lost executor costs at most one stage. Null texts go with the
first stage, since they have no words. Repeated rows stay as many as they are until
near duplicates are dropped; those that still repeat then stay or go together. Other
columns pass through all stages; only the last adds some, in place of any of the same
name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyspark.llm.adaptive_quality import quality_verdicts
from supplyspark.llm.cube_mixing import mix_sources
from supplyspark.llm.latent_decontamination import without_leaks
from supplyspark.llm.line_dedup import without_repeated_lines
from supplyspark.llm.minhash_neardup import near_duplicates
from supplyspark.llm.storage import table
from supplyspark.session import work_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    judged = quality_verdicts(docs.select("text", "lang", "source", F.struct("*").alias("row")))
    return judged.where("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; ``n_chars`` follows the text."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, table(spark, source_dir, "benchmark")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that enter the training mix, with the number of times each is used."""
    added = ["size", "copies", "taken", "target"]
    drawn = mix_sources(docs).where("copies > 0").select("doc_id", *added).dropDuplicates(["doc_id"])
    return docs.drop(*added).join(drawn, "doc_id")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``source_dir``; each is written under the work folder."""
    docs = table(spark, source_dir, "documents")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
