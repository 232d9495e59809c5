"""Apply keep/drop decisions to documents while shuffling as little text as possible.

Operators work on narrow tables that identify each document by ``row_key``. The key combines the
id with a hash of the text, so it also distinguishes documents with null or duplicate ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tradehouse.llm.bloom import BloomFilter
from tradehouse.operators.lookup import fits_broadcast, lookup_join
from tradehouse.operators.tables import unique_column_name
from tradehouse.runtime import materialize


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD so Python can read it."""
    return make_valid_utf8(text_or_empty())


def row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def semi_join_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in the materialized ``keys_df``."""
    return _filter_by_keys(docs, keys_df, "left_semi")


def anti_join_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the materialized ``keys_df``."""
    return _filter_by_keys(docs, keys_df, "left_anti")


def filter_by_verdicts(docs: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Drop the documents marked as not kept in ``verdicts_df`` (``row_key``, ``kept``).

    Documents without a verdict are retained. Duplicate rows with conflicting verdicts are
    deduplicated to one row.
    """
    verdicts_by_key_df = verdicts_df.groupBy("row_key").agg(
        bool_or("kept").alias("some"), bool_and("kept").alias("every")
    )
    dropped_keys_df = materialize(
        verdicts_by_key_df.where(~col("every")).drop("every"), "dropped"
    )
    retained_df = anti_join_keys(docs, dropped_keys_df)
    conflicting_keys_df = dropped_keys_df.where(col("some"))
    if conflicting_keys_df.isEmpty():
        return retained_df
    key_col = unique_column_name(docs, "row_key")
    deduplicated_df = (
        semi_join_keys(docs, conflicting_keys_df)
        .withColumn(key_col, row_key())
        .dropDuplicates([key_col])
    )
    return retained_df.union(deduplicated_df.drop(key_col))


def _filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on keys. If too large to broadcast, shuffle only Bloom filter matches."""
    join_key = unique_column_name(docs, "row_key")
    keyed_df = docs.withColumn(join_key, row_key())
    lookup_df = keys_df.select(col("row_key").alias(join_key))
    if fits_broadcast(lookup_df):
        return lookup_join(keyed_df, lookup_df, join_key, how=how).drop(join_key)
    candidates_df, unmatched_df = BloomFilter.of(lookup_df, xxhash64(join_key)).split(
        keyed_df, xxhash64(join_key)
    )
    filtered_df = lookup_join(candidates_df, lookup_df, join_key, how=how).drop(
        join_key
    )
    return (
        filtered_df
        if how == "left_semi"
        else filtered_df.union(unmatched_df.drop(join_key))
    )
