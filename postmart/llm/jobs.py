"""The corpus operators applied to stored tables: one function of (spark, folder) per job.

Each reads ``<folder>/<table>.parquet`` in full and returns one row per document,
page, vector match or piece, with digests in place of long results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm import jaccard, language, lexical, mixing, neighbours, packing, pii, simhash, templates, topk, urls
from postmart.sources.tables import read_table

#: URL rules: host, start of the path, verdict.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict patterns' spans, and all spans."""
    found = pii.personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.judged(pages, urls.UrlRules(spark, URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 4096 tokens."""
    return packing.pack(read_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a balanced mix takes from each document."""
    return mixing.mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def _vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All vectors, and those whose id is divisible by 50 as queries."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vectors, vectors.where("vec_id % 50 = 0")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector, approximately."""
    return neighbours.nearest(*_vectors(spark, folder))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, exactly."""
    return topk.highest(*_vectors(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.predicted(F.col("text"), model, spark).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def template_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the template lines that recur across them: digest and sizes of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return templates.without_templates(docs).select("doc_id", F.length("text").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their terms."""
    return lexical.ranked(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nearly all their word triples."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"))
