"""The corpus jobs over a dataset folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochal.llm import (
    chat,
    exact,
    fertility,
    language_model,
    mixing,
    near,
    neighbours,
    packing,
    passages,
    phrases,
    quality,
    token_counts,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are 85 % alike."""
    found = near.group_near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts are equal apart from white space, and which of them stays."""
    return exact.mark_exact_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _held_out(key: str, parts: int, part: int) -> Column:
    """True for the rows whose checksum of the number, written out, falls into ``part``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.fit_quality(docs, labels.filter(~_held_out("doc_id", 5, 0)))
    return quality.score_quality(docs, weights).select(
        "doc_id", _held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources, weighted 5, 2, 1 in turn, takes of every document."""
    plan = mixing.plan_documents(_table(spark, folder, "documents"), mixing.repeating(5, 2, 1))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw.words)
    return plan.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in windows of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Checksums of every conversation and its learned texts, read back from formatted windows."""
    read = chat.read_windows(chat.format_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 20 = 0", 20)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of those outside the held-out seventh."""
    scores = language_model.score_documents(_table(spark, folder, "documents"), ~_held_out("doc_id", 7, 2))
    return scores.select(
        "doc_id", _held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too, exactly or nearly."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_document_tokens(_table(spark, folder, "documents"))


def fertility_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plain counts of every document, and whether public tokenizers find it ordinary."""
    return fertility.judge_fertility(_table(spark, folder, "documents")).drop("measures")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the eight directions of largest variance, scaled to variance 1."""
    return whitening.whiten(_table(spark, folder, "embeddings"), 8)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together best."""
    return phrases.find_phrases(_table(spark, folder, "documents"))
