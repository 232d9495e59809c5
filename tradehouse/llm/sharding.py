"""Size-balanced sharding by sampled range partitioning, using only DataFrame functions.

Keys are sampled in proportion to record size, and the sample quantiles split the key space into
many small ranges. Exact range sizes are then computed, and oversized ranges are resampled and split
again. A shard consists of consecutive ranges. Records are shuffled once, by range, so no task has
to sort or number a whole shard.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from tradehouse.llm.documents import text_or_empty
from tradehouse.operators.lookup import lookup_join
from tradehouse.operators.tables import unique_column_name
from tradehouse.runtime import drop_materialized, materialize

_SAMPLES_PER_RANGE = 8
_RANGES_PER_TOLERANCE = 4


def document_size() -> Column:
    """Return the text's UTF-8 byte length plus one for a separator, so the size is never zero."""
    return octet_length(text_or_empty()).cast("long") + 1


def shard_documents(
    docs: DataFrame, n_shards: int, *, tolerance: float = 0.02
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, balancing the shards by byte size.

    Documents are ordered by text hash, which mixes sources and keeps duplicate texts adjacent. Null
    and empty texts are treated as equal and count as one byte. See :func:`assign_shards`.
    """
    return assign_shards(
        docs,
        n_shards,
        key=xxhash64(text_or_empty()),
        tiebreak=col("doc_id"),
        size=document_size(),
        tolerance=tolerance,
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by ``shard`` with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key: Column,
    tiebreak: Column,
    size: Column,
    tolerance: float = 0.02,
    max_range_size: int = 2**30,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the consecutive row index within that shard.

    Records are ordered by ``key`` and then ``tiebreak`` (numbers or strings, nulls first).
    ``tolerance`` is a fraction of the mean shard size. Each shard boundary is within half of it,
    plus or minus one record, of the ideal offset. Records with the same key stay in one shard
    unless that would violate this bound, so a hot key is spread over several shards. Duplicate rows
    are adjacent and follow the same rule.

    Records are never split, and shards may be empty when there are few records. A ``size`` that is
    null or below 1 counts as 1. Empty input produces empty output, and existing ``shard`` or
    ``slot`` columns are replaced. The driver holds one bound per range. The number of ranges is
    roughly the larger of ``8 * n_shards / tolerance`` and ``2 * total_size / max_range_size``.
    """
    if n_shards < 1 or not 0 < tolerance < 1:
        raise ValueError("shards must be positive and tolerance between 0 and 1")
    range_col = unique_column_name(df, "range")
    position_col = unique_column_name(df, "position")
    salt = lit(0).cast("long")
    position = struct(key.alias("key"), tiebreak.alias("tiebreak"), salt.alias("copy"))
    positioned_df = df.withColumn(position_col, position)
    sizes_df = _aggregate_position_sizes(positioned_df, position_col, size)
    duplicate_size = when(col("rows") > 1, col("size"))
    total_size, max_duplicate_size = sizes_df.agg(
        F.sum("size"), F.max(duplicate_size)
    ).first()
    size_tolerance = (total_size or 0) / n_shards * tolerance
    size_limit = min(size_tolerance / _RANGES_PER_TOLERANCE, max_range_size)
    if (max_duplicate_size or 0) > size_limit:
        positioned_df = _salt_oversized_positions(
            positioned_df, position_col, sizes_df.where(duplicate_size > size_limit)
        )
        sizes_df, stale_sizes_df = (
            _aggregate_position_sizes(positioned_df, position_col, size),
            sizes_df,
        )
        drop_materialized(stale_sizes_df)
    bounds, range_stats = _compute_range_bounds(sizes_df, size_limit)
    drop_materialized(sizes_df)

    shard_boundaries = _choose_shard_boundaries(
        range_stats, n_shards, size_tolerance / 2
    )
    shard_by_range = [0] * bounds.ranges
    slot_offsets = [0] * bounds.ranges
    shard_row_counts = [0] * n_shards
    for index, stats in enumerate(range_stats):
        shard = bisect_right(shard_boundaries, index)
        shard_by_range[stats.range], slot_offsets[stats.range] = (
            shard,
            shard_row_counts[shard],
        )
        shard_row_counts[shard] += stats.rows

    rank = row_number().over(Window.partitionBy(range_col).orderBy(position_col))
    return (
        positioned_df.withColumn(range_col, bounds.range_of(col(position_col)))
        .withColumn(
            "shard",
            get(_array_literal(shard_by_range, LongType()), range_col).cast("int"),
        )
        .withColumn(
            "slot", get(_array_literal(slot_offsets, LongType()), range_col) + rank - 1
        )
        .drop(range_col, position_col)
    )


def _aggregate_position_sizes(
    positioned_df: DataFrame, position_col: str, size: Column
) -> DataFrame:
    """Materialize the total ``size`` and number of ``rows`` for each ``position``."""
    sizes_df = positioned_df.groupBy(col(position_col).alias("position")).agg(
        F.sum(greatest(size.cast("long"), lit(1))).alias("size"),
        F.count("*").alias("rows"),
    )
    return materialize(sizes_df, "weights")


def _salt_oversized_positions(
    positioned_df: DataFrame, position_col: str, oversized_df: DataFrame
) -> DataFrame:
    """Add a unique salt to records at oversized positions so they can be split across ranges.

    These records are otherwise indistinguishable, so they alone are materialized with their salts.
    A retried task then sees the same positions that were used to compute the range sizes.
    """
    hot_keys_df = materialize(
        oversized_df.select(col("position").alias(position_col)), "overfull"
    )
    salted_position = col(position_col).withField("copy", monotonically_increasing_id())
    salted_df = lookup_join(
        positioned_df, hot_keys_df, position_col, how="left_semi"
    ).withColumn(position_col, salted_position)
    unsalted_df = lookup_join(positioned_df, hot_keys_df, position_col, how="left_anti")
    return unsalted_df.union(materialize(salted_df, "copies"))


@dataclass(frozen=True)
class _RangeBounds:
    """Sorted, JSON-encoded positions. Each is the inclusive lower bound of the next range."""

    positions: list[str]
    kind: DataType

    @property
    def ranges(self) -> int:
        return len(self.positions) + 1

    def range_of(self, position: Column) -> Column:
        """Binary search for the range index: the number of bounds at or below ``position``."""
        bounds = _array_literal(self.positions, self.kind)
        steps = [1 << power for power in reversed(range(self.ranges.bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            can_advance = get(bounds, index + step - 1) <= position
            return when(can_advance, index + step).otherwise(index)

        return aggregate(lit(steps), lit(0), advance)

    def subdivided(self, splits: Sequence[Row]) -> _RangeBounds:
        splits_by_range = defaultdict(list)
        for split in sorted(splits):
            splits_by_range[split.range].append(split.position)
        merged = list(splits_by_range[0])
        for range_id, lower_bound in enumerate(self.positions, 1):
            merged += [lower_bound, *splits_by_range[range_id]]
        return _RangeBounds(merged, self.kind)


def _compute_range_bounds(
    sizes_df: DataFrame, size_limit: float
) -> tuple[_RangeBounds, list[Row]]:
    """Split ranges until none exceeds ``size_limit`` by more than its largest record."""
    bounds = _RangeBounds([], sizes_df.schema["position"].dataType)
    for attempt in count():
        ranged_df = sizes_df.withColumn("range", bounds.range_of(col("position")))
        stats_df = ranged_df.groupBy("range").agg(
            F.sum("size").alias("size"),
            F.sum("rows").alias("rows"),
            F.max("size").alias("largest"),
            F.min("position").getField("key").alias("first_key"),
            F.max("position").getField("key").alias("last_key"),
        )
        range_stats = sorted(stats_df.collect())
        is_oversized = [0] * bounds.ranges
        for stats in range_stats:
            is_oversized[stats.range] = int(stats.size - stats.largest > size_limit)
        if not any(is_oversized):
            return bounds, range_stats
        oversized_df = ranged_df.where(
            get(_array_literal(is_oversized, LongType()), "range") == 1
        )
        bounds = bounds.subdivided(
            _sample_quantiles(oversized_df, size_limit / 2, attempt)
        )


def _sample_quantiles(ranged_df: DataFrame, target_size: float, seed: int) -> list[Row]:
    """Return split points about ``target_size`` apart in each range, from a size-weighted sample.

    A record is sampled with probability ``size / step`` and gets a weight of at least ``step``.
    Sampling uses a hash of the position, so it is deterministic across task retries.
    """
    step = target_size / _SAMPLES_PER_RANGE
    uniform = shiftrightunsigned(xxhash64("position", lit(seed)), 11) / 2.0**53
    weight = greatest("size", lit(step))
    preceding_weight = (
        F.sum(weight).over(Window.partitionBy("range").orderBy("position")) - weight
    )
    return (
        ranged_df.where(uniform * step < col("size"))
        .withColumn("quantile", floor(preceding_weight / target_size))
        .where("quantile > 0")
        .groupBy("range", "quantile")
        .agg(to_json(F.min("position")).alias("position"))
        .collect()
    )


def _choose_shard_boundaries(
    range_stats: Sequence[Row], n_shards: int, max_deviation: float
) -> list[int]:
    """Return the number of ranges preceding each shard except the first.

    Boundaries that do not split a key are preferred.
    """
    offsets = [0, *accumulate(stats.size for stats in range_stats)]
    all_boundaries = range(len(offsets))
    key_boundaries = [
        i
        for i in all_boundaries
        if i in (0, len(range_stats))
        or range_stats[i - 1].last_key != range_stats[i].first_key
    ]

    def find_nearest(boundaries: Sequence[int], target: float) -> int:
        index = bisect_left(boundaries, target, key=offsets.__getitem__)
        return min(
            boundaries[max(index - 1, 0) : index + 1],
            key=lambda i: abs(offsets[i] - target),
        )

    def choose_boundary(target: float) -> int:
        preferred = find_nearest(key_boundaries, target)
        return (
            preferred
            if abs(offsets[preferred] - target) <= max_deviation
            else find_nearest(all_boundaries, target)
        )

    return sorted(
        choose_boundary(offsets[-1] * shard / n_shards) for shard in range(1, n_shards)
    )


def _array_literal(values: Sequence[int | str], element_type: DataType) -> Column:
    """Build a single array constant from any number of integers or JSON values."""
    return from_json(lit(f"[{','.join(map(str, values))}]"), ArrayType(element_type))
