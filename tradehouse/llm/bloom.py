"""Blocked Bloom filters over 64-bit hashes, built and probed using only DataFrame functions.

All bits for a hash fall in one 64-bit word, so a probe is a single broadcast join. The number of
words is a power of two, so a filter can be folded to a smaller size without false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, broadcast, expr

from tradehouse.operators.tables import unique_column_name
from tradehouse.runtime import drop_materialized, materialize

# Session config for the maximum number of words per filter, which caps the broadcast size. Adding
# more members only raises the false positive rate; it never causes false negatives.
MAX_WORDS_CONF = "spark.tradehouse.bloom.maxWords"

_DEFAULT_MAX_WORDS = 2**21
_NUM_PROBES = 3
_SET_BITS_PER_WORD = 8
# All-zero words are never stored, so the filter can be large enough to make collisions rare.
_SPARSE_WORDS_PER_ROW = 64


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``size`` words. ``words`` stores the nonzero ones as ``word`` and ``bits``."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, hash_expr: Column) -> BloomFilter:
        """Build a filter containing the hash of every row."""
        num_words = _choose_filter_size(df, df.count() * _NUM_PROBES)
        return cls(_merge_masks(_compute_masks(df, hash_expr, num_words)), num_words)

    @classmethod
    def of_repeats(cls, df: DataFrame, hash_expr: Column) -> BloomFilter:
        """Build a filter containing every hash that occurs in two or more rows.

        Each task builds a sparse filter of its rows, and these are merged word by word. If a
        word received more bit writes than its final popcount, some bit was set twice. Those words
        form the result, folded to a size based on their count. Each task shuffles at most one
        word per distinct hash.
        """
        masks_df = _compute_masks(
            df, hash_expr, _next_power_of_two(df.count() * _SPARSE_WORDS_PER_ROW)
        )
        merged_df = masks_df.groupBy("word").agg(
            bit_or("bits").alias("bits"), F.sum(bit_count("bits")).alias("times_set")
        )
        collisions_df = materialize(
            merged_df.where("times_set > bit_count(bits)"), "set-twice"
        )
        num_words = _choose_filter_size(df, collisions_df.count() * _NUM_PROBES)
        words_df = _merge_masks(
            collisions_df.selectExpr(f"word & {num_words - 1} AS word", "bits")
        )
        drop_materialized(collisions_df)
        return cls(words_df, num_words)

    def split(self, df: DataFrame, hash_expr: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        hash_col, word_col, bits_col = (
            unique_column_name(df, name) for name in ("hash", "word", "bits")
        )
        probed_df = (
            df.withColumn(hash_col, hash_expr)
            .withColumn(word_col, expr(_word_index_sql(hash_col, self.size)))
            .join(broadcast(self.words.toDF(word_col, bits_col)), word_col, "left")
        )
        is_candidate = expr(f"({_bit_mask_sql(hash_col)}) & ~nvl({bits_col}, 0L) = 0")
        return (
            probed_df.where(is_candidate).drop(hash_col, word_col, bits_col),
            probed_df.where(~is_candidate).drop(hash_col, word_col, bits_col),
        )


def _compute_masks(df: DataFrame, hash_expr: Column, num_words: int) -> DataFrame:
    """Compute each row's ``word`` index and ``bits`` mask for a filter of ``num_words`` words."""
    return df.select(hash_expr.alias("hash")).selectExpr(
        f"{_word_index_sql('hash', num_words)} AS word",
        f"{_bit_mask_sql('hash')} AS bits",
    )


def _bit_mask_sql(hash_col: str) -> str:
    bit_positions = (
        f"int(shiftright({hash_col}, {6 * probe}) & 63)" for probe in range(_NUM_PROBES)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)


def _word_index_sql(hash_col: str, num_words: int) -> str:
    return f"(shiftrightunsigned({hash_col}, {6 * _NUM_PROBES}) & {num_words - 1})"


def _merge_masks(masks_df: DataFrame) -> DataFrame:
    return materialize(
        masks_df.groupBy("word").agg(bit_or("bits").alias("bits")), "bloom"
    )


def _choose_filter_size(df: DataFrame, num_set_bits: int) -> int:
    max_words = int(df.sparkSession.conf.get(MAX_WORDS_CONF, str(_DEFAULT_MAX_WORDS)))
    return min(
        _next_power_of_two(num_set_bits // _SET_BITS_PER_WORD),
        1 << (max_words.bit_length() - 1),
    )


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()
