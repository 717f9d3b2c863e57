"""Prepare a corpus for language-model training: filter, de-duplicate, decontaminate, pack.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept and returns documents with the same columns; the last returns
pieces of training sequences.  :func:`run` writes every step's result to the
shared work folder and reads it back, so a lost executor costs one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm import decontamination, jaccard, packing, repeats, toxicity
from lexiclass.llm.common import read_table
from lexiclass.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model learnt from ``labels`` takes for toxic."""
    model = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    copies = jaccard.similar_documents(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur more than once out of all texts.

    A character that a cut splits is dropped, as are characters that already stood
    for unreadable bytes.  ``n_chars`` follows the new text.
    """
    # The other columns travel as one, so that their names can't clash with those of the repeats.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    left = repeats.remove_repeats(docs.select("doc_id", "text", others), length=200)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    left = left.select("others.*", text.alias("text"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select([F.col(f"`{c}`") for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark text."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where(F.size("hits") > 0).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into sequences of 1024 token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeats),
    ("benchmark_contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
