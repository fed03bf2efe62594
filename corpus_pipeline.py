"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm import language, mixing, packing, simhash, templates
from postmart.session import new_output_root


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach: other languages, junk, texts without letters.

    Without any labelled document there is nothing to judge by, and all stay.
    """
    model = language.learn(docs.select("text", "lang"))
    if not model.languages:
        return docs
    found = language.predicted(F.col("text"), model, spark)
    scored = docs.select(F.struct(*docs.columns).alias("doc"), "lang", found.alias("found"))
    least = {language.UNDETERMINED: float("inf"), **language.least_scores(scored)}
    needed = F.create_map(*(F.lit(x) for pair in least.items() for x in pair))[F.col("found.lang")]
    return scored.where(F.col("found.score") >= F.coalesce(needed, F.lit(0.0))).select("doc.*")


def without_template_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop template lines that recur across documents; ``n_chars`` follows the text."""
    return templates.without_templates(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def balanced_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that the sources meet their target shares."""
    return mixing.mixed(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack the documents into sequences of 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("known_language", known_language),
    ("without_template_lines", without_template_lines),
    ("without_near_copies", without_near_copies),
    ("balanced_sources", balanced_sources),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each stage's table is stored and read again."""
    root = new_output_root(spark, f"corpus-{uuid.uuid4().hex[:8]}")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
