"""Corpus jobs over a folder of stored tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import collocations, filter_audit, inner_products, licenses, neighbours, ngram_join, personal_data, quality, segmentation, sharding, templates, url_filter
from lendwise.sources.storage import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to: four-word shingles, 85 % similar."""
    return ngram_join.near_duplicate_groups(table(spark, folder, "documents"), size=4, percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; those of 0.3 or more are good enough to keep."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality_model(docs, table(spark, folder, "labels"))
    return quality.score_quality(docs, model).select("doc_id", quality.held_out("doc_id").alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    return templates.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict formats, and all spans."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    digest = F.sha2(personal_data.span_text("strict").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal_data.span_text("spans").alias("spans"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different random subword segmentations of every document, for training with subword regularisation."""
    return segmentation.encode_samples(table(spark, folder, "documents"), vocabulary_file())


def vocabulary_file(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_notices(table(spark, folder, "documents"), spark.createDataFrame(licenses.NOTICES, "license string, text string"))


#: Hosts and paths that the crawl may or may not use.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rule or by what its aliases are."""
    pages = table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.judge_pages(pages, rules, url_filter.page_links(pages))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as 40 shuffled shards; the place of every document in them, and its shard if there were 41."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    placed = sharding.shuffle_into_shards(table(spark, folder, "documents").withColumn("size", size), "doc_id", "size", 40).drop("size")
    path = scratch_path(spark, "shards")
    sharding.write_shards(placed, path)
    written = spark.read.schema(placed.schema).parquet(path)
    return written.select("doc_id", size.alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", sharding.shard_of("doc_id", 41).alias("grown_shard"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_filters(filter_audit.text_failures(table(spark, folder, "documents"), table(spark, folder, "labels")), "ABCDE")


def largest_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    vectors = table(spark, folder, "embeddings")
    return inner_products.largest_products(vectors, vectors.where("vec_id % 50 = 0"))
