"""The operators applied to the tables of a data folder.

Each function takes a session and the folder that holds ``documents.parquet``
and its companions, and returns its whole result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    chat, exact_dedup, html_text, minhash_dedup, mixing, near_duplicates, packing, ppm, quality, sharding,
    toxicity, vector_codes)
from tessera.llm.scratch import materialize
from tessera.sources.tables import read_table


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which documents make up a mix in which small sources weigh more?"""
    return mixing.mix(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are too short, repetitive or unlike the rest of their source?"""
    return quality.judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "distance")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one but for white space, and which one stays?"""
    return exact_dedup.mark_copies(read_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations hold when they are read back: turns, and learned text."""
    formatted = chat.format_conversations(turns)
    back = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Which token sequences do the documents give, cut so that none needs padding?"""
    return packing.pack(read_table(spark, root, "documents")).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"), "bucket")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents share most of their five-word shingles?"""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """What do the web pages say without what surrounds their main text?"""
    pages = html_text.extract(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Which of 16 shards of equal bytes does each document go to?"""
    placed = sharding.assign_shards(read_table(spark, root, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each document under a byte model learned from six in seven of them?"""
    held_out = "crc32(cast(doc_id as string)) % 7 = 2"
    scored = ppm.score_texts(read_table(spark, root, "documents"), learn=f"not {held_out}")
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def toxic_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are toxic, judged by labelled examples from four in five of them?"""
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    scored = toxicity.toxicity_scores(read_table(spark, root, "documents"),
                                      read_table(spark, root, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "neighbours", "similarities")


def vector_code_errors(spark: SparkSession, root: str) -> DataFrame:
    """Which four-byte code stands for each embedding, and how much do codes lose by label?"""
    coded, books = vector_codes.compress(read_table(spark, root, "embeddings"), keep=["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = materialize(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def minhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are nearly the same, by their three-word shingles, and which one stays?"""
    return minhash_dedup.near_duplicates(read_table(spark, root, "documents"))
