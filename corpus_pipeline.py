"""From raw documents to packed training sequences, in stages that are stored one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinstar.llm import jobs, near_duplicates, packing, secret_scan, text_quality, toxicity
from basinstar.sources.sinks import is_complete, new_run_folder, read_current, write_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that break the quality rules."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return text_quality.keep_good(docs, text_quality.train(docs, labels))


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.where(toxicity.toxicity(F.col("text"), toxicity.train(docs, labels)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class."""
    first = near_duplicates.duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace likely credentials; the documents stay."""
    ratios = secret_scan.train(secret_scan.labelled_strings(docs))
    return secret_scan.mask_secrets(docs, ratios).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the training sequences, piece by piece."""
    return packing.pack_documents(docs, jobs.word_tokenizer())


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``; each result but the last is stored in a shared ``folder``.

    By default the folder is a new one. Given the folder of a stopped run over the
    same documents, the stages finished there are read instead of run again.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = folder or new_run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stored = f"{folder}/{number}"
        if not is_complete(spark, stored):
            write_table(stage(spark, docs, sf_dir), stored)
        docs = read_current(spark, stored)
    return STAGES[-1][1](spark, docs, sf_dir)
