"""Token ids stored as Parquet list columns, with a layout optimized for selective reads.

``documents/`` holds the ids, one row per document, in files sorted by ``doc_id``. Row groups and
pages have a configured size and pages are indexed, so statistics can prune reads to a range of
documents or token offsets. Counts and other metadata are separate columns and can be read without
scanning the ids. ``parts/`` has one row per file with its global token offset; it is written last,
and a store without it cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tradehouse.functions.literals import identifier
from tradehouse.llm.documents import valid_utf8_text
from tradehouse.llm.tokenizing import broadcast_encoder
from tradehouse.operators.lookup import lookup_join

_TOKEN_COLUMNS = "part_start long, part_stop long, n_tokens long, token_ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet writer settings. Use ``dictionary`` for vocabulary ids, ``delta`` for sequential ids."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 2**20
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding}")
        return {
            "compression": self.compression,
            # In this format version, integers without a dictionary are delta encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary too much for the writer's page size estimate to be reliable.
            "parquet.page.size.check.estimate": False,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 100,
        }


@dataclass(frozen=True)
class TokenStore:
    """A Parquet store of tokenized documents.

    Reads return ``doc_id``, ``start``, ``n_tokens``, ``token_ids`` and any stored ``metadata``.
    ``start`` is the global token offset: the total token count of all preceding documents.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str,
        *,
        end_id: int,
        metadata: Sequence[str] = (),
        layout: StorageLayout = StorageLayout(),
        files: int | None = None,
    ) -> None:
        """Tokenize each text in full, append ``end_id``, and write a new store.

        A null or empty text yields only the end id. Null document ids sort first, and rows with
        the same id are all written, ordered by text hash; a heavily duplicated row spans several
        files. Columns listed in ``metadata`` are nested in a struct of that name to avoid name
        collisions, and other columns are not read. Empty input produces an empty store. If
        ``files`` is not set, files are sized like shuffle partitions.
        """
        options = layout.writer_options()
        metadata_cols = (
            [struct(*map(identifier, metadata)).alias("metadata")] if metadata else []
        )
        # Break ties between duplicates by source partition id, which is stable across task retries.
        sort_keys = ["doc_id", xxhash64("text"), "origin"]
        sorted_df = (
            docs_df.select(
                "doc_id", *metadata_cols, "text", spark_partition_id().alias("origin")
            )
            .repartitionByRange(*([files] if files else []), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumns({"text": valid_utf8_text(), "part": spark_partition_id()})
            .drop("origin")
        )
        _tokenize_documents(sorted_df, tokenizer_path, end_id).write.options(
            **options
        ).parquet(f"{self.folder}/documents")
        sizes_df = (
            self._table("documents")
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("tokens"))
        )
        running_total = F.sum("tokens").over(Window.orderBy("part"))
        sizes_df.withColumn("first_token", running_total - col("tokens")).write.parquet(
            f"{self.folder}/parts"
        )

    def read(self) -> DataFrame:
        """Read all documents. Filters on ``doc_id`` are pushed down to skip row groups and pages."""
        return self._positioned(self._table("documents"))

    def read_metadata(self) -> DataFrame:
        """Read all documents without scanning the ``token_ids`` column."""
        return self.read().drop("token_ids")

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Read the documents that overlap token offsets ``[start, stop)``, trimmed to that range."""
        stop = max(start, stop)
        overlapping_df = self._table("documents").where(self._touches(start, stop))
        offset = greatest("start", lit(start).cast("long"))
        length = least(col("start") + col("n_tokens"), lit(stop)) - offset
        ids = F.slice(
            "token_ids", (offset - col("start") + 1).cast("int"), length.cast("int")
        )
        return self._positioned(overlapping_df).withColumns(
            {"start": offset, "n_tokens": length, "token_ids": ids}
        )

    def _touches(self, start: int, stop: int) -> Column:
        """Build the span overlap filter from stored columns only, to allow predicate pushdown."""
        part = struct("part", "first_token")
        first, last = (
            self._table("parts")
            .where((col("first_token") < stop) & (expr("first_token + tokens") > start))
            .agg(F.min(part), F.max(part))
            .first()
        )
        if first is None or start == stop:
            return lit(False)
        return (
            col("part").between(first.part, last.part)
            & (
                (col("part") > first.part)
                | (col("part_stop") > start - first.first_token)
            )
            & (
                (col("part") < last.part)
                | (col("part_start") < stop - last.first_token)
            )
        )

    def _positioned(self, docs_df: DataFrame) -> DataFrame:
        start = (col("first_token") + col("part_start")).alias("start")
        metadata_cols = {"metadata"} & set(docs_df.columns)
        return lookup_join(docs_df, self._table("parts"), "part", "part_start").select(
            "doc_id", start, "n_tokens", "token_ids", *metadata_cols
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def _tokenize_documents(
    sorted_df: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Replace ``text`` with its token ids, token count and offsets within the partition."""
    encoder = broadcast_encoder(sorted_df.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            passthrough = batch.drop_columns(["text"])
            for row_slice, ids in encoder.get().encode(batch["text"], end_id):
                yield pa.record_batch(
                    {
                        **{
                            name: passthrough[name][row_slice]
                            for name in passthrough.column_names
                        },
                        "part_start": token_offset + ids.offsets[:-1],
                        "part_stop": token_offset + ids.offsets[1:],
                        "n_tokens": ids.lengths,
                        "token_ids": ids.to_arrow(),
                    }
                )
                token_offset += len(ids.values)

    fields = [*sorted_df.drop("text").schema, *StructType.fromDDL(_TOKEN_COLUMNS)]
    return sorted_df.mapInArrow(encode_partition, StructType(fields))
