"""Control totals for auditing how corrections and appends changed the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tradehouse.functions.attributes import year_month
from tradehouse.functions.literals import text, string_literal_at
from tradehouse.model.measures import AGGREGATES
from tradehouse.model.star import DIMENSIONS, FACTS, FILING_MONTH, PRODUCT, Fact
from tradehouse.operators.dimensions import union_member_keys
from tradehouse.operators.tables import union_all
from tradehouse.sources.warehouse import Warehouse


def totals_by_table_and_month(warehouse: Warehouse) -> DataFrame:
    """Return row count and amount per fact and aggregate table, by filing month where available."""
    table_specs = {
        fact.table: (year_month(FILING_MONTH), fact.level.amount) for fact in FACTS
    }
    for name, aggregate in AGGREGATES.items():
        table_specs[name] = (
            "anio_mes" if "anio_mes" in aggregate.by else text(None),
            "cif_usd",
        )
    return union_all(
        warehouse.read(name)
        .selectExpr(
            f"{text(name)} AS table_name", f"{month_expr} AS anio_mes", amount_column
        )
        .groupBy("table_name", "anio_mes")
        .agg(count("*").alias("row_count"), _sum_amount(amount_column))
        for name, (month_expr, amount_column) in table_specs.items()
    )


def totals_by_member(warehouse: Warehouse) -> DataFrame:
    """Return row count and amount per fact table, foreign key and referenced dimension member."""

    def aggregate_by_foreign_key(fact: Fact) -> DataFrame:
        foreign_keys = [role.key for role in fact.roles]
        return (
            warehouse.read(fact.table)
            .selectExpr(
                fact.level.amount,
                f"posexplode(array({', '.join(foreign_keys)})) AS (place, sk)",
            )
            .groupBy("place", "sk")
            .agg(count("*").alias("row_count"), _sum_amount(fact.level.amount))
            .selectExpr(
                f"{text(fact.table)} AS fact_name",
                f"{string_literal_at('place', foreign_keys)} AS key_column",
                f"{string_literal_at('place', (role.dimension.name for role in fact.roles))} AS dim_name",
                "* EXCEPT (place)",
            )
        )

    members = union_member_keys(
        {dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS}
    )
    member_totals = union_all(map(aggregate_by_foreign_key, FACTS)).join(
        members, ["dim_name", "sk"]
    )
    return member_totals.select(
        "fact_name", "key_column", "clave", "row_count", "amount"
    )


def totals_by_month_and_product(
    warehouse: Warehouse, high_water_marks: Mapping[Fact, int]
) -> DataFrame:
    """Return each fact's amount and prior/new row counts, split at its key's high-water mark."""
    products = warehouse.read(PRODUCT.table)

    def aggregate_fact(fact: Fact) -> DataFrame:
        is_new = col(fact.key) > high_water_marks[fact]
        counts = count_if(~is_new).alias("prior_rows"), count_if(is_new).alias(
            "new_rows"
        )
        return (
            warehouse.read(fact.table)
            .groupBy(FILING_MONTH, PRODUCT.key)
            .agg(*counts, _sum_amount(fact.level.amount))
            .join(products, PRODUCT.key)
            .selectExpr(
                f"{text(fact.table)} AS fact_name",
                f"{year_month(FILING_MONTH)} AS anio_mes",
                PRODUCT.business_key,
                "prior_rows",
                "new_rows",
                "amount",
            )
        )

    return union_all(map(aggregate_fact, FACTS))


def _sum_amount(column: str) -> Column:
    return F.sum(column).cast("decimal(28,3)").alias("amount")
