"""Lookup joins that broadcast small tables and salt skewed join keys for large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, desc, expr, xxhash64

from tradehouse.operators.tables import estimate_size_bytes, unique_column_name

# Session config for the maximum on-disk size, in bytes, of a broadcast table.
BROADCAST_LIMIT = "spark.tradehouse.lookup.broadcastBytes"
# Session config for the target number of rows per join key and task in a salted join.
ROWS_PER_SALT = "spark.tradehouse.lookup.rowsPerSalt"

# On-disk data is compressed. In memory, a table of this size may be ten times as large.
_DEFAULT_BROADCAST_LIMIT = 8 * 2**20
_DEFAULT_ROWS_PER_SALT = 100_000
_MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str = "monotonically_increasing_id()",
    *,
    how: str = "left",
    keys_from: DataFrame | None = None,
    unique: bool = True,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on the column ``join_key``.

    A lookup table known to be small is broadcast, so ``df`` is not shuffled. Otherwise both sides
    are shuffled, and hot keys are salted across several tasks by the hash of ``salt_by``, an
    expression that differs from row to row. The default suits rows read directly from files,
    whose order is stable under task retries. Key frequencies are counted on ``keys_from`` if
    given, which should be a cheaper source of the same key column.

    ``lookup_df`` has one row per key unless ``unique`` is false. A query that uses none of its
    columns then skips the shuffle: Spark removes a left join whose right side is provably unique.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)

    hash_col, num_salts_col, salt_col = (
        unique_column_name(df, name) for name in ("key_hash", "salts", "salt")
    )
    hot_keys = _find_hot_keys(df if keys_from is None else keys_from, join_key).toDF(
        hash_col, num_salts_col
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        hashed_df = input_df.withColumn(hash_col, xxhash64(join_key))
        joined_df = hashed_df.join(broadcast(hot_keys), hash_col, "left")
        return joined_df.withColumn(salt_col, expr(salt_expr)).drop(
            hash_col, num_salts_col
        )

    salted_df = add_salt(df, f"pmod(xxhash64({salt_by}), nvl({num_salts_col}, 1))")
    replicated_df = add_salt(
        lookup_df, f"explode(sequence(0, nvl({num_salts_col}, 1) - 1))"
    )
    join_columns = [join_key, salt_col]
    if unique:
        replicated_df = replicated_df.dropDuplicates(join_columns)
    return salted_df.join(replicated_df.hint("merge"), join_columns, how).drop(salt_col)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's file-based size estimate is within the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT))
    )
    return estimate_size_bytes(df) <= limit


def _find_hot_keys(df: DataFrame, join_key: str) -> DataFrame:
    """Return the hash and salt count of each hot key: two numbers per key, so at most 160 kB.

    A key excluded by the limit covers under 1/10,000 of the rows and is joined without salting.
    """
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT, str(_DEFAULT_ROWS_PER_SALT))
    )
    return (
        df.groupBy(xxhash64(join_key).alias("key_hash"))
        .agg(ceil(count("*") / rows_per_salt).alias("salts"))
        .where("salts > 1")
        .orderBy(desc("salts"), "key_hash")
        .limit(_MAX_HOT_KEYS)
    )
