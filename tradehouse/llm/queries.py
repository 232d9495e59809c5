"""Predefined corpus jobs. Each takes a SparkSession and the folder containing the corpus tables.

Vocabularies are read from the folder set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, size

from tradehouse.llm import recipe
from tradehouse.llm.documents import valid_utf8_text, text_or_empty
from tradehouse.llm.exact_dedup import mark_exact_duplicates
from tradehouse.llm.jaccard_join import JaccardJoin
from tradehouse.llm.merge_dropout import decode_pieces, encode_pieces
from tradehouse.llm.quality_rules import evaluate_quality
from tradehouse.llm.sharding import document_size, shard_documents
from tradehouse.llm.sources import (
    PIECE_VOCABULARY,
    WORD_VOCABULARY,
    read_table,
    vocabulary_path,
)
from tradehouse.llm.token_counts import count_tokens
from tradehouse.llm.token_store import TokenStore
from tradehouse.llm.tokenizing import ids_crc32
from tradehouse.llm.toxicity import score_toxicity
from tradehouse.llm.url_filter import classify_urls
from tradehouse.operators.tables import create_literal_df
from tradehouse.runtime import scratch_folder


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the document retained for the group."""
    return mark_exact_duplicates(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    return shard_documents(
        read_table(spark, folder, "documents"), recipe.NUM_SHARDS
    ).select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document chunk in packed sequences of 2048 tokens."""
    return recipe.build_packing_plan(read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to a token store, read them back, and return their offsets and checksums."""
    store = TokenStore(spark, scratch_folder(spark, "tokens"))
    store.write(
        read_table(spark, folder, "documents"),
        vocabulary_path(WORD_VOCABULARY),
        end_id=recipe.TOKEN_STORE_EOS_ID,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", ids_crc32(col("token_ids")).alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by URL rule, falling back to its host's trust and distrust scores."""
    rules_df = create_literal_df(spark, ["verdict", "host", "path"], recipe.URL_RULES)
    return classify_urls(read_table(spark, folder, "pages"), rules_df)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin(read_table(spark, folder, "documents")).classes()


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document, treating the SentencePiece vocabulary as a unigram model."""
    docs = read_table(spark, folder, "documents")
    return count_tokens(docs, vocabulary_path(PIECE_VOCABULARY)).select(
        "doc_id", "n_tokens"
    )


def dropout_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with 10% BPE-dropout and check whether it decodes losslessly."""
    model_path = vocabulary_path(PIECE_VOCABULARY)
    encoded_df = encode_pieces(
        read_table(spark, folder, "documents"), model_path, dropout=recipe.DROPOUT
    )
    return decode_pieces(encoded_df, model_path).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        (col("decoded") == valid_utf8_text()).alias("lossless"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and verdict, using cutoffs certified per language."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return score_toxicity(docs, recipe.train_toxicity_model(docs, labels)).select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )
