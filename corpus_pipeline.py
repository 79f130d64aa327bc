"""From raw documents to subword ids for training.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
it as Parquet and gives what it reads back to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import jobs, ngram_join, personal_data, quality, segmentation, templates
from lendwise.sources.storage import cut_lineage


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = quality.train_quality_model(docs, jobs.table(spark, folder, "labels"))
    return quality.score_quality(docs, model, name="_quality").where("_quality >= 0.3").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    return ngram_join.keep_first_of_groups(docs, cut_lineage(ngram_join.near_duplicate_groups(docs)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item."""
    leaks = templates.find_leaks(docs, jobs.table(spark, folder, "benchmark"))
    # A stored table has a known size, so texts are not shuffled to meet a few ids.
    return docs.join(cut_lineage(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def mask_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return segmentation.encode_samples(docs, jobs.vocabulary_file())


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", mask_identifiers),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
