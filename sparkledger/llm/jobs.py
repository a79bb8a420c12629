"""Jobs of ``(spark, data_folder)`` over the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm import (contamination, main_text, mixing, near_duplicates, quality, quality_rules, repeats,
                             token_files, toxicity, vector_codes, vector_links)
from sparkledger.session import materialize

END_ID = 2
GOOD_QUALITY = 0.7
TOXIC = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids; place, length and checksum of each, read back."""
    docs = _table(spark, folder, "documents")
    return token_files.document_digests(token_files.encoded_table(docs, tokenizer_file(), END_ID))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = _table(spark, folder, "documents")
    sized = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                                    mixing.mixing_key(F.col("doc_id"), F.col("text")).alias("mixing_key")), "sizes")
    mixed = mixing.apply_plan(sized, mixing.mixing_plan(sized))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words lie in benchmark passages, and of which items."""
    found = contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words go as repeats of earlier documents, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of each document, and whether it is the one to keep."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def held_out() -> Column:
    """Documents whose labels only measure the classifiers."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = quality.quality_scores(docs.select("doc_id", "text"), labels, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), labels, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.main_texts(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors are nearly the same as each vector, and which one stands for them."""
    found = vector_links.vector_links(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The product code of each vector, its error, and a digest of the codebooks."""
    found = vector_codes.encode_vectors(_table(spark, folder, "embeddings"))
    return vector_codes.with_label_errors(found.codes).select(
        "vec_id", "code", "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, whether it fails the fixed rules, and whether it is kept."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return quality_rules.apply_quality_rules(docs, labels, ~held_out()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
