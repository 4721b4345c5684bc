"""Each corpus operator applied to a folder of tables, with the settings used in production.

The functions take the session and the folder and return one row per document, vector or
piece. ``documents`` has doc_id and text, ``labels`` doc_id and toxic, ``embeddings``
vec_id, embedding and label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (embedding_dedup, exact_dedup, filter_audit, language_model, license_scan, packing,
                          sentencepiece_fst, sharding, simhash, substring_dedup, tokens, toxicity, whitening)

SHARDS = 16
SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 1024
REPEATED_WORDS = 35
SIMILAR_COSINE = 0.93
TOXIC_SCORE = 0.7
WHITENED_COMPONENTS = 16
# Phrases that state a licence outright, with its label.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(doc_id: Column, parts: int) -> Column:
    """Deals documents into parts by the CRC-32 of their id's decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: doc_id, fingerprint (hex) and the group's smallest doc_id."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in 16 random shards, and its shard if there were 17."""
    placed = sharding.shuffled_shards(_table(spark, folder, "documents"), shards=SHARDS)
    doc_id, text = F.col("record.doc_id"), F.coalesce("record.text", F.lit("")).cast("binary")
    return placed.select(doc_id.alias("doc_id"), "size", F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
                         "shard", F.col("slot").cast("long").alias("slot"),
                         sharding.shard_of(doc_id, SHARDS + 1).alias("grown_shard"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of the same label: links, group, and whether the vector is kept."""
    groups = embedding_dedup.embedding_groups(_table(spark, folder, "embeddings"), SIMILAR_COSINE)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of each document, and whether they decode to the same text."""
    docs, model = _table(spark, folder, "documents"), sentencepiece_fst.model_file("piece_bpe_32k.model")
    text = F.coalesce("text", F.lit(""))
    doc = F.struct("doc_id", F.xxhash64(text).alias("hash"))
    encoded = sentencepiece_fst.encode(docs.select(doc.alias("doc"), "text"), model, "doc")
    decoded = sentencepiece_fst.decode(encoded, model)
    return decoded.select("doc.doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"),
                          (F.xxhash64("decoded") == F.col("doc.hash")).alias("round_trip"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a model of the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder(F.col("doc_id"), 7) == 2
    model = language_model.train(docs.where(~held_out))
    scores = language_model.text_scores(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur twice in the corpus."""
    cleaned = substring_dedup.remove_repeats(_table(spark, folder, "documents"), REPEATED_WORDS)
    return cleaned.select("doc_id", "parsed.n_words", "parsed.n_removed", F.sha2("parsed.kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    counts = tokens.token_counts(_table(spark, folder, "documents"), tokens.tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2048 tokens."""
    pieces = tokens.token_pieces(_table(spark, folder, "documents"), tokens.tokenizer_file("word_bpe_49k.json"),
                                 SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.FactorizationMachine:
    """The model learnt from the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").where(_remainder(F.col("doc_id"), 3) != 1)
    return toxicity.train(_table(spark, folder, "documents"), labels, "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity."""
    scores = toxicity.toxicity_scores(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select("doc_id", (_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents; the largest doc_id of a group is kept."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"), keep="max")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in each of their orders, per language."""
    judged = filter_audit.judged_documents(_table(spark, folder, "documents"))
    survivors = filter_audit.subset_survivors(judged, _table(spark, folder, "labels"), ["quality", "toxic"])
    return filter_audit.order_report(survivors, ["quality", "toxic"]).withColumnRenamed("quality_lost", "good_lost")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's first principal components, scaled to unit variance."""
    return whitening.whitened_vectors(_table(spark, folder, "embeddings"), WHITENED_COMPONENTS)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document states, with the places of the outright phrases."""
    phrases = [license_scan.phrase(text, label) for text, label in LICENSE_PHRASES.items()]
    scanned = license_scan.license_places(_table(spark, folder, "documents"), [*phrases, *license_scan.NOTICES])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    base = F.filter("places", lambda p: p["template"].isin(list(LICENSE_PHRASES)))
    starts = F.transform(base, lambda p: p["start"])
    return scanned.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                          F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
                          F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
