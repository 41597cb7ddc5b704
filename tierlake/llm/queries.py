"""Ready-made jobs: each applies one operator to a whole table under ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import bpe
from tierlake.llm.language_id import LanguageModel
from tierlake.llm.license_scan import LicenseScanner
from tierlake.llm.line_dedup import drop_shared_lines
from tierlake.llm.mixing import Mix
from tierlake.llm.near_copies import near_copy_classes
from tierlake.llm.packing import pack_documents
from tierlake.llm.passage_dedup import repeated_passages
from tierlake.llm.target_sampling import rank_by_target
from tierlake.llm.top_vectors import top_inner_products
from tierlake.llm.toxicity import ToxicityModel
from tierlake.llm.vector_dedup import near_copy_vectors
from tierlake.llm.vectors import is_valid


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    codec = bpe.BytePairColumns(spark, tokenizer_file())
    return codec.round_trip(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.ids_digest("token_ids").alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def _fold(folds: int) -> Column:
    """A document's cross-validation fold, by the checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language. Fold 2 of 4 is held out from learning."""
    docs = table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), model.detect(spark, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.bits_per_byte")


def document_toxicity(spark: SparkSession, data_dir: str, labelled_documents: int = 200_000) -> DataFrame:
    """Every document's toxicity. Fold 0 of 5 is held out from learning.

    At most about ``labelled_documents`` labels are learned from (all, if there are fewer), which bounds the
    table sent to every task to find their texts.
    """
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(_fold(5) != 0).select("doc_id", "toxic").dropna().distinct()
    share = min(1.0, labelled_documents / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    model = ToxicityModel.fit(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), model.score(spark, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses to others, and a digest of what it keeps."""
    kept = drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies, named after its smallest id, and whether the document stays."""
    classes = near_copy_classes(table(spark, data_dir, "documents").select("doc_id", "text"))
    return classes.select(F.col("doc").alias("doc_id"), "class_id", (F.col("doc") == F.col("class_id")).alias("kept"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = Mix(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.report().withColumnRenamed("doc", "doc_id")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how much of its wording is there."""
    return LicenseScanner().scan(table(spark, data_dir, "documents")).withColumnRenamed("doc", "doc_id")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document shares with one of a smaller id."""
    found = repeated_passages(table(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"doc": "doc_id", "first_doc": "first_doc_id"})


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding the ten others with the highest inner product, in steps of 1/1024."""
    vectors = table(spark, data_dir, "embeddings").where(F.col("vec_id").isNotNull() & is_valid(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector"))
    found = top_inner_products(vectors, vectors.where("id % 100 = 0"))
    return found.withColumnRenamed("id", "vec_id")


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's near copies: how many it has, and the one that stays for all."""
    found = near_copy_vectors(table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among the tenth that is drawn by it."""
    return rank_by_target(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 1,024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file())
