"""Jobs of ``(spark, data_folder)`` that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinstar.llm import decontamination, fill_in_middle, hard_negatives, near_duplicates, packing, piece_encoding, secret_scan, sharding, text_quality, token_counts, toxicity, vector_search

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram tokens of every document, for budgeting a training run before anything is tokenized."""
    pieces = token_counts.read_unigram_pieces(_piece_model())
    return _table(spark, folder, "documents").select("doc_id", token_counts.count_tokens(F.col("text"), pieces).alias("n_tokens"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = piece_encoding.encode_pieces(F.col("text"), _piece_model())
    return _table(spark, folder, "documents").select("doc_id", encoded.alias("encoded")).select(
        "doc_id", (F.octet_length("encoded.ids") / 4).cast("long").alias("n_tokens"), F.sha2("encoded.ids", 256).alias("ids_sha256"),
        F.sha2("encoded.decoded", 256).alias("decoded_sha256"),
    )


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of likely credentials in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["rank"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, secret_scan.KINDS[:3]), F.sha2(secret_scan.span_list(F.col("base_spans")), 256).alias("base_sha256"),
        secret_scan.span_list(F.array_sort(F.concat("base_spans", "random_spans"))).alias("spans"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in shards of near-equal size."""
    placed = sharding.balanced_shards(_table(spark, folder, "documents").select("doc_id", "text"), SHARDS)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = text_quality.judge(docs, text_quality.train(docs, _table(spark, folder, "labels")))
    return judged.select("doc_id", "quality.*", "base_failed", "kept").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def find_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors most similar to every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector_search.whole_vector(F.col("embedding"), 1024).alias("vector"))
    return vector_search.most_similar(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return near_duplicates.duplicate_classes(_table(spark, folder, "documents"))


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Every seventh gets a wrong label, as labels from the wild would have."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    vectors = _table(spark, folder, "embeddings").select("vec_id", label, vector_search.whole_vector(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests to check stored texts against."""
    arranged = fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("arranged")
    return _table(spark, folder, "documents").select("doc_id", arranged).select(
        "doc_id", *(f"arranged.{name}" for name in ("n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"))
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items these come from."""
    found = decontamination.find_passages(F.col("text"), _table(spark, folder, "benchmark"))
    n_hit = decontamination.hit_words(F.col("found"))
    return _table(spark, folder, "documents").select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
