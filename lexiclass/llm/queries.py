"""Named queries: each applies one operator to its whole table and returns digest columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm import decontamination, embedding_dedup, html_text, jaccard, ngram_lm, packing, phrases, quality, repeats, sharding, token_files, toxicity
from lexiclass.llm.common import fold, read_table
from lexiclass.session import work_dir


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside fold 0 of 5."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"), folds=5, held_out=0)
    return toxicity.score(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside fold 2 of 4."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.train(docs, read_table(spark, sf_dir, "labels"), folds=4, held_out=2)
    return quality.score(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which words of every document lie in ten-word windows of benchmark texts."""
    found = decontamination.contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document's ids lie in training sequences of 1024 ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, sf_dir, "documents"), path, length=1024, end=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's ids to seekable files, then list what the files hold."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_dir(spark, "token-files")
    token_files.write_documents(read_table(spark, sf_dir, "documents"), path, folder, end=2)
    found = token_files.read_documents(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and link count of every document at a five-word shingle similarity of 0.8."""
    return jaccard.similar_documents(read_table(spark, sf_dir, "documents"))


def repeated_text_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur elsewhere are gone."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link count and group of every embedding at a cosine of 0.95."""
    return embedding_dedup.similar_vectors(read_table(spark, sf_dir, "embeddings"), least=0.95)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, sf_dir, "pages")
    text = html_text.main_text(pages, html_text.train(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document under a trigram model of the documents outside fold 2 of 7."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    model = ngram_lm.train(docs.where(~held_out))
    found = ngram_lm.score(docs, model)
    return found.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document in 24 random shards with equal row counts."""
    found = sharding.shuffled_shards(read_table(spark, sf_dir, "documents"), 24)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return found.select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language."""
    return phrases.collocations(read_table(spark, sf_dir, "documents"), longest=3, least=10, absorbed=50, most=2000)
