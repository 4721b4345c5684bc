"""Clean a folder's ``documents`` and pack them into training sequences.

``run`` applies the stages one after the other. Each stage reads what the one before kept
and writes its own result as Parquet, so a run that was stopped can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import exact_dedup, packing, queries, simhash, substring_dedup, tokens, toxicity
from shoplens.session import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir), queries.TOXIC_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs, keep="max")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that still occur twice; all other texts are unchanged."""
    cleaned = substring_dedup.remove_repeats(docs, queries.REPEATED_WORDS)
    text = F.when(F.col("parsed.n_removed") > 0, F.col("parsed.kept")).otherwise(F.col("text"))
    cleaned = cleaned.withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("parsed.n_removed") > 0, F.char_length("text"))
                                     .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its sequence and its offset there."""
    pieces = tokens.token_pieces(docs, tokens.tokenizer_file("word_bpe_49k.json"), queries.SEQUENCE_TOKENS)
    return packing.pack(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the folder's documents after all stages."""
    folder = shared_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
