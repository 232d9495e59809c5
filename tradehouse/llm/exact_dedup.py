"""Exact deduplication by two-pass Bloom filtering, using only DataFrame functions.

Each text is hashed once. The first pass builds a Bloom filter of potentially duplicated hashes.
The second pass probes it: non-matching rows are unique and skip the shuffle, and only the
candidates are shuffled and grouped by their full SHA-256 digest.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the
text with the most code points, breaking ties by smallest ``doc_id``, nulls last. Null, empty and
blank texts are all equal. Identical rows are ordinary duplicates, so at most one is kept.
Texts are hashed in full regardless of length, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tradehouse.llm.bloom import BloomFilter
from tradehouse.llm.documents import row_key, filter_by_verdicts, text_or_empty
from tradehouse.operators.lookup import lookup_join
from tradehouse.runtime import materialize

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def mark_exact_duplicates(
    docs: DataFrame, *, ignore: str = ASCII_WHITE_SPACE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    ``keep_id`` is the id of the retained document, and ``text_sha256`` is the digest of the text
    after removing the characters in ``ignore``. Other columns of ``docs`` are not read.
    """
    resolved_df, unique_df = _split_candidates_and_uniques(docs, ignore)
    singletons_df = unique_df.withColumns(
        {"keep_id": col("row_key.doc_id"), "group_size": lit(1), "kept": lit(True)}
    )
    return resolved_df.unionByName(singletons_df).select(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, ignore: str = ASCII_WHITE_SPACE
) -> DataFrame:
    """Return the deduplicated documents with all columns unchanged."""
    resolved_df, _ = _split_candidates_and_uniques(docs, ignore)
    return filter_by_verdicts(docs, resolved_df.where("group_size > 1"))


def _split_candidates_and_uniques(
    docs: DataFrame, ignore: str
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate candidates with their groups resolved, and the known-unique rows."""
    fingerprints_df = materialize(
        docs.select(
            row_key().alias("row_key"),
            _digest(text_or_empty(), ignore).alias("digest"),
            length(text_or_empty()).alias("length"),
            monotonically_increasing_id().alias("serial"),
        ),
        "fingerprints",
    )
    hash_expr = xxhash64("digest")
    candidates_df, unique_df = BloomFilter.of_repeats(fingerprints_df, hash_expr).split(
        fingerprints_df, hash_expr
    )
    return _resolve_duplicate_groups(candidates_df), unique_df


def _digest(text: Column, ignore: str) -> Column:
    for character in ignore:
        text = replace(text, lit(character))
    return unhex(sha2(text, 256))


def _resolve_duplicate_groups(candidates_df: DataFrame) -> DataFrame:
    """Pick the row to keep per digest. Each task shuffles one row per group, avoiding skew."""
    sort_key = struct(
        (-col("length")).alias("shortness"),
        isnull("row_key.doc_id").alias("nameless"),
        "row_key",
        "serial",
    )
    groups_df = candidates_df.groupBy("digest").agg(
        count("*").alias("group_size"), F.min(sort_key).alias("best")
    )
    canonical_df = groups_df.selectExpr(
        "digest",
        "group_size",
        "best.row_key.doc_id AS keep_id",
        "best.serial AS keep_serial",
    )
    return (
        lookup_join(
            candidates_df, materialize(canonical_df, "winners"), "digest", "serial"
        )
        .withColumn("kept", col("serial") == col("keep_serial"))
        .drop("keep_serial")
    )
