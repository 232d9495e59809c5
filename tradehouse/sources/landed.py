"""Readers for the landing folder: raw feed and prior-year warehouse tables at ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradehouse.functions.literals import text, string_literal_list
from tradehouse.model.feed import LEVELS, Level
from tradehouse.model.star import BRAND, FACTS, PRODUCT, SMALL_DIMENSIONS, Fact
from tradehouse.operators.cleaning import clean, clean_for_filtering
from tradehouse.sources.filesystem import FileSystem
from tradehouse.sources.monthly_feed import RECORD_SCHEMA


@dataclass(frozen=True)
class LandedTables:
    """Readers for the tables in a landing folder. Each table may be a single file or a folder."""

    spark: SparkSession
    folder: str

    def csv_records(self) -> DataFrame:
        """Read the delivered CSV files as one row per record."""
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self._path("bronze_csv"))

    def raw(self, level: Level) -> DataFrame:
        """Read a level's bronze rows, split into string columns but not cleaned."""
        return self.spark.read.schema(level.raw_schema).parquet(
            self._path(f"bronze_{level.name}")
        )

    def raw_stream(self, level: Level, files_per_batch: int | None = None) -> DataFrame:
        """Read the same rows as :meth:`raw` as a stream that picks up new files."""
        path = self._path(f"bronze_{level.name}")
        if FileSystem(self.spark, path).is_file(path):
            # The file stream source needs a directory or a glob, so turn the file path into a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(level.raw_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    def raw_levels(self, *levels: Level) -> dict[Level, DataFrame]:
        """Read the raw rows for the given levels, defaulting to both."""
        return {level: self.raw(level) for level in levels or LEVELS}

    def cleaned(self, level: Level, columns: Sequence[str] | None = None) -> DataFrame:
        """Return a level's typed rows. Passing ``columns`` speeds up planning and filtering."""
        if columns is None:
            return clean(self.raw(level), level)
        return clean_for_filtering(self.raw(level).selectExpr(*columns), level, columns)

    def cleaned_levels(self) -> dict[Level, DataFrame]:
        return {level: self.cleaned(level) for level in LEVELS}

    def prior(self, table: str) -> DataFrame:
        """Read a prior-year table. ``dim_codes`` is the union of the ten small dimensions."""
        return self.spark.read.parquet(self._path(f"prior_{table}"))

    def prior_facts(self) -> dict[Fact, DataFrame]:
        return {fact: self.prior(fact.table) for fact in FACTS}

    def prior_members(self) -> DataFrame:
        """Return prior-year dimension members with ``dim_name``, ``sk``, ``clave`` and attributes."""
        is_small_dimension = (
            f"dim_name IN ({string_literal_list(d.name for d in SMALL_DIMENSIONS)})"
        )
        members_df = self.prior("dim_codes").where(is_small_dimension)
        for dimension in (PRODUCT, BRAND):
            dimension_df = self.prior(dimension.table).selectExpr(
                f"{text(dimension.name)} AS dim_name",
                f"{dimension.key} AS sk",
                f"{dimension.business_key} AS clave",
                *(attribute.name for attribute in dimension.attributes),
            )
            members_df = members_df.unionByName(dimension_df, allowMissingColumns=True)
        return members_df

    def prior_member_keys(self) -> DataFrame:
        return self.prior_members().select("dim_name", "sk", "clave")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
