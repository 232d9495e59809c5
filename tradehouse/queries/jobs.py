"""End-to-end batch jobs. Each returns control totals computed from the data it wrote."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tradehouse.analytics import control
from tradehouse.analytics.star import FeedStar
from tradehouse.analytics.summaries import VIEWS
from tradehouse.model.feed import DEFAULT_YEAR, ITEM, MONTHS
from tradehouse.model.measures import AGGREGATES
from tradehouse.model.star import FACTS, FILING_MONTH, ITEM_FACT
from tradehouse.operators.dimensions import extract_raw_members
from tradehouse.operators.tables import profile_tables, count_and_sum
from tradehouse.plans import exports, monthly_totals
from tradehouse.plans.latest_items import LatestItems
from tradehouse.plans.month_append import append_months
from tradehouse.plans.month_replace import replace_month
from tradehouse.plans.rebuild import control_totals, monthly_control_totals, rebuild
from tradehouse.plans.repair import repair
from tradehouse.plans.reporting import (
    deliver_analyses,
    read_analysis,
    refresh_olap,
    store_aggregates,
    update_aggregates,
)
from tradehouse.plans.sql_schema import publish_schema, profile_schema
from tradehouse.plans.sql_scripts import results_to_df, run_scripts
from tradehouse.plans.staging import build_load_report, load_staging
from tradehouse.plans.star_load import last_key, load_staged_star, store_dimensions
from tradehouse.plans.year_append import append_year
from tradehouse.plans.yearly import run_year
from tradehouse.queries.workspace import create_scratch_warehouse, build_stored_star
from tradehouse.runtime import scratch_folder, run_concurrently
from tradehouse.sources.landed import LandedTables
from tradehouse.sources.monthly_feed import MonthlyFeed
from tradehouse.sources.warehouse import Warehouse

_EXAMPLES = Path(__file__).resolve().with_name("example_scripts")
EXAMPLE_SCRIPTS = tuple(f"file:{path}" for path in sorted(_EXAMPLES.glob("*.sql")))


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver, staging, dimensions and facts from the year's CSV files."""
    warehouse = create_scratch_warehouse(spark)
    rebuild(warehouse, LandedTables(spark, folder).csv_records())
    return control_totals(warehouse)


def trial_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild from the first 5000 rows of each January file, skipping the silver layer."""
    warehouse = create_scratch_warehouse(spark)
    records = LandedTables(spark, folder).csv_records()
    rebuild(warehouse, records, months=["enero"], rows_per_file=5000, silver=False)
    return control_totals(warehouse)


def restarted_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery by stopping a rebuild before the fact load and resuming from saved state."""
    warehouse = create_scratch_warehouse(spark)
    records = LandedTables(spark, folder).csv_records()
    rebuild(warehouse, records, run_id="drill", until="dimensions")
    reopened_warehouse = Warehouse(spark, warehouse.root)
    rebuild(reopened_warehouse, records, run_id="drill")
    return monthly_control_totals(reopened_warehouse)


def appended_month(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse through November, then load December incrementally."""
    warehouse = create_scratch_warehouse(spark)
    records = LandedTables(spark, folder).csv_records()
    rebuild(warehouse, records, months=MONTHS[:-1], silver=False)
    append_months(warehouse, records, MONTHS[-1:], silver=False)
    return control_totals(warehouse)


def replaced_month(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse from the landed tables, then reload March from its reissued CSV files."""
    warehouse = create_scratch_warehouse(spark)
    landed = LandedTables(spark, folder)
    load_staged_star(warehouse, landed.raw_levels())
    update_aggregates(warehouse)
    replace_month(warehouse, landed.csv_records(), "marzo", silver=False)
    return control.totals_by_table_and_month(warehouse)


def repaired_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the prior-year warehouse and aggregate its facts by foreign key and member."""
    return control.totals_by_member(
        _build_repaired_warehouse(LandedTables(spark, folder))
    )


def added_year(spark: SparkSession, folder: str) -> DataFrame:
    """Append this year to the repaired prior-year warehouse and aggregate by month and product."""
    landed = LandedTables(spark, folder)
    warehouse = _build_repaired_warehouse(landed)
    last_keys = {fact: last_key(warehouse, fact) for fact in FACTS}
    append_year(warehouse, landed.raw_levels(), str(DEFAULT_YEAR))
    return control.totals_by_month_and_product(warehouse, last_keys)


def published_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse to the ``dw`` SQL schema and profile the published columns."""
    warehouse = create_scratch_warehouse(spark)
    load_staged_star(warehouse, LandedTables(spark, folder).raw_levels())
    update_aggregates(warehouse)
    publish_schema(warehouse)
    return profile_schema(spark).where(f"column_name != '{FILING_MONTH}'")


def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the year's CSV files into staging and return a per-file load report."""
    warehouse = create_scratch_warehouse(spark)
    load_staging(warehouse, MonthlyFeed.open(LandedTables(spark, folder).csv_records()))
    return build_load_report(warehouse).where("status != 'missing'").drop("status")


def silver_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned rows as CSV by month and level, then read back and profile the output."""
    silver_path = scratch_folder(spark, "silver")
    exports.export_silver(LandedTables(spark, folder).cleaned_levels(), silver_path)
    return exports.silver_report(spark, silver_path)


def olap_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six views and four aggregates and return their CIF totals for reconciliation."""
    refresh_olap(build_stored_star(spark, folder, ITEM_FACT).warehouse)
    cif_dfs = {
        name: spark.table(name).select("cif_usd") for name in (*VIEWS, *AGGREGATES)
    }
    return count_and_sum(cif_dfs).selectExpr(
        "name AS object_name", "row_count", "CAST(total AS decimal(28,2)) AS cif_usd"
    )


def gold_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dimensions and aggregates as CSV, then read back and profile the output.

    The gold layer has no fact tables, so none are built. Aggregates are computed directly from the
    landed tables.
    """
    warehouse = create_scratch_warehouse(spark)
    gold_path = scratch_folder(spark, "gold")
    raw_dfs = LandedTables(spark, folder).raw_levels()
    run_concurrently(
        spark,
        lambda: store_dimensions(warehouse, extract_raw_members(raw_dfs)),
        lambda: store_aggregates(warehouse, FeedStar(raw_dfs)),
    )
    exports.export_gold(warehouse, gold_path)
    gold_dfs = {
        name: exports.read_gold(warehouse, gold_path, name)
        for name in exports.GOLD_TABLES
    }
    return profile_tables(gold_dfs).withColumnRenamed("name", "table_name")


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run and store the 24 analyses in a single warehouse, then profile each result."""
    warehouse = build_stored_star(spark, folder, *FACTS).warehouse
    refresh_olap(warehouse)
    analysis_codes = deliver_analyses(warehouse)
    result_dfs = {
        code: read_analysis(warehouse, code, ordered=False) for code in analysis_codes
    }
    return profile_tables(result_dfs).withColumnRenamed("name", "analysis")


def whole_year(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline from CSV files to gold and analyses; return the gold monthly totals."""
    warehouse = create_scratch_warehouse(spark)
    gold_path = scratch_folder(spark, "gold")
    run_year(warehouse, LandedTables(spark, folder).csv_records(), gold_path)
    return exports.read_gold(warehouse, gold_path, "agg_mensual_operacion")


def script_results(
    spark: SparkSession, folder: str, scripts: Sequence[str] = EXAMPLE_SCRIPTS
) -> DataFrame:
    """Run SQL files against a new warehouse; return each result's rows as JSON, numbered from 1."""
    star = build_stored_star(spark, folder, *FACTS)
    store_aggregates(star.warehouse, star)
    return results_to_df(spark, run_scripts(star.warehouse, scripts))


def latest_items(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert items month by month and return the latest version of each."""
    table = LatestItems(create_scratch_warehouse(spark))
    table.upsert(LandedTables(spark, folder).cleaned(ITEM))
    table.merge_pending()
    return table.read().select(
        *ITEM.grain, "file_month", "cancelacion", "imponible_usd", "first_file_month"
    )


def merged_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build the country-by-month aggregate incrementally, merging one monthly file at a time."""
    items_df = LandedTables(spark, folder).cleaned(ITEM, monthly_totals.ITEM_COLUMNS)
    return monthly_totals.merge_months(create_scratch_warehouse(spark), items_df)


def _build_repaired_warehouse(landed: LandedTables) -> Warehouse:
    warehouse = create_scratch_warehouse(landed.spark)
    repair(warehouse, landed.prior_members(), landed.prior_facts())
    return warehouse
