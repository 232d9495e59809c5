"""Aggregate measures by dimension attributes, from a stored warehouse or directly from raw rows.

Views and analyses are written against the :class:`Star` interface. :class:`StoredStar` queries
fact and dimension tables, :class:`AggregateAwareStar` uses stored aggregates where possible, and
:class:`FeedStar` returns the same results without building a warehouse first.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tradehouse.functions.attributes import (
    month_attributes,
    operation_flags,
    coalesce_to_unknown,
)
from tradehouse.functions.literals import text
from tradehouse.model.feed import Level
from tradehouse.model.measures import AGGREGATES, Aggregate, get_measure_columns
from tradehouse.model.star import (
    DATE,
    DIMENSIONS,
    FILING_MONTH,
    ITEM_FACT,
    OPERATION,
    Attribute,
    Dimension,
    Fact,
    Role,
)
from tradehouse.operators.cleaning import clean, clean_for_filtering
from tradehouse.operators.lookup import lookup_join
from tradehouse.operators.tables import alias_exprs
from tradehouse.operators.totals import (
    roll_up,
    summed,
    aggregate_measures,
    aggregate_grouping_sets,
)
from tradehouse.runtime import materialize
from tradehouse.sources.warehouse import Warehouse

# Filing month attributes. Derived from the partition column, so filters on them prune partitions.
MONTH_ATTRIBUTES = month_attributes(FILING_MONTH)

# Maps every other attribute to (cleaned source column of its role, dimension column).
ROLE_ATTRIBUTES = {
    "fecha_oficializacion": ("oficializacion", "fecha"),
    "fecha_cancelacion": ("cancelacion", "fecha"),
    "operacion": ("operacion", "operacion"),
    "es_importacion": ("operacion", "es_importacion"),
    "es_exportacion": ("operacion", "es_exportacion"),
    "cod_destinacion": ("destinacion", "cod_destinacion"),
    "destinacion_desc": ("destinacion", "descripcion"),
    "regimen": ("regimen", "regimen"),
    "aduana": ("aduana", "aduana"),
    "pais_origen": ("pais_origen", "pais"),
    "pais_destino": ("pais_destino", "pais"),
    "posicion_ncm": ("posicion", "posicion_ncm"),
    "rubro": ("posicion", "rubro"),
    "medio_transporte": ("medio_transporte", "medio_transporte"),
    "canal": ("canal", "canal"),
    "unidad_medida": ("unidad_medida", "unidad_medida"),
    "acuerdo": ("acuerdo", "acuerdo"),
    "marca": ("marca_item", "marca"),
    "marca_subitem": ("marca_subitem", "marca"),
}


def group_attributes_by_role(
    fact: Fact, names: Iterable[str]
) -> dict[Role, dict[str, str]]:
    """Group the role attributes in ``names`` by the role (foreign key) used to look them up."""
    attributes_by_role: dict[Role, dict[str, str]] = {}
    for name in names:
        if name in ROLE_ATTRIBUTES:
            source, column = ROLE_ATTRIBUTES[name]
            attributes_by_role.setdefault(fact.role(source), {})[name] = column
    return attributes_by_role


class Star(ABC):
    """Interface for aggregating facts by their dimension attributes."""

    @abstractmethod
    def totals(
        self, group_cols: Sequence[str], measures: Sequence[str], fact: Fact = ITEM_FACT
    ) -> DataFrame:
        """Aggregate ``measures``, grouped by the attributes in ``group_cols``."""

    @abstractmethod
    def rows(self, fact: Fact, columns: Sequence[str]) -> DataFrame:
        """Select the given grain or pass-through columns from every fact row."""


class StoredStar(Star):
    """A star schema backed by warehouse tables.

    Facts are pre-aggregated to one row per combination of foreign keys, then joined to only the
    requested dimensions.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def facts(self, fact: Fact) -> DataFrame:
        return self.warehouse.read(fact.table)

    def dimensions(self) -> dict[Dimension, DataFrame]:
        return {
            dimension: self.warehouse.read(dimension.table) for dimension in DIMENSIONS
        }

    def rows(self, fact: Fact, columns: Sequence[str]) -> DataFrame:
        return self.facts(fact).selectExpr(*columns)

    def totals(
        self, group_cols: Sequence[str], measures: Sequence[str], fact: Fact = ITEM_FACT
    ) -> DataFrame:
        attributes_by_role = group_attributes_by_role(fact, group_cols)
        month_exprs = {
            name: MONTH_ATTRIBUTES[name]
            for name in group_cols
            if name in MONTH_ATTRIBUTES
        }
        keys = _get_source_keys(fact, group_cols)
        fact_df = self.facts(fact)
        df = self._totals_by_keys(fact, keys, measures)
        for role, columns in attributes_by_role.items():
            dimension_df = self.warehouse.read(role.dimension.table)
            lookup_df = dimension_df.selectExpr(
                *alias_exprs({role.key: role.dimension.key, **columns})
            )
            if len(attributes_by_role) == 1:
                df = df.join(lookup_df, role.key)
            else:
                # The join key may be skewed, e.g. a common product occurs with many brands.
                df = lookup_join(
                    df,
                    lookup_df,
                    role.key,
                    ", ".join(keys),
                    how="inner",
                    keys_from=fact_df,
                )
        return roll_up(
            df.selectExpr("*", *alias_exprs(month_exprs)), group_cols, measures
        )

    def _totals_by_keys(
        self, fact: Fact, keys: list[str], measures: Sequence[str]
    ) -> DataFrame:
        return aggregate_measures(self.facts(fact), keys, measures)


class PreaggregatedStar(StoredStar):
    """A stored star that scans the item fact once for all the given ``aggregates``.

    Their totals by foreign key are materialized in the temporary table ``by_keys``.
    """

    def __init__(self, warehouse: Warehouse, aggregates: Iterable[Aggregate]) -> None:
        super().__init__(warehouse)
        self._groupings = {
            frozenset(_get_source_keys(ITEM_FACT, a.by)): a.measures for a in aggregates
        }
        self.by_keys = materialize(
            aggregate_grouping_sets(self.facts(ITEM_FACT), self._groupings), "totals"
        )

    def _totals_by_keys(
        self, fact: Fact, keys: list[str], measures: Sequence[str]
    ) -> DataFrame:
        for index, (grouping_keys, grouping_measures) in enumerate(
            self._groupings.items()
        ):
            if (
                fact is ITEM_FACT
                and set(keys) == grouping_keys
                and set(measures) <= set(grouping_measures)
            ):
                return self.by_keys.where(f"place = {index}").select(*keys, *measures)
        return super()._totals_by_keys(fact, keys, measures)


class AggregateAwareStar(StoredStar):
    """A stored star that skips the item fact scan when an up-to-date aggregate covers the query."""

    def totals(
        self, group_cols: Sequence[str], measures: Sequence[str], fact: Fact = ITEM_FACT
    ) -> DataFrame:
        for table, aggregate in AGGREGATES.items():
            available_exprs = {
                name: name for name in (*aggregate.by, *aggregate.measures)
            }
            if "anio_mes" in available_exprs:
                available_exprs = month_attributes("date(anio_mes)") | available_exprs
            if "operacion" in available_exprs:
                available_exprs |= operation_flags("operacion")
            covers_query = (
                fact is ITEM_FACT and {*group_cols, *measures} <= available_exprs.keys()
            )
            if covers_query and is_aggregate_current(self.warehouse, table):
                columns = alias_exprs(
                    {name: available_exprs[name] for name in (*group_cols, *measures)}
                )
                df = self.warehouse.read(table).selectExpr(*columns)
                return (
                    df
                    if set(aggregate.by) <= set(group_cols)
                    else roll_up(df, group_cols, measures)
                )
        return super().totals(group_cols, measures, fact)


def is_aggregate_current(warehouse: Warehouse, aggregate: str) -> bool:
    """Return whether the aggregate exists and was built from the current item fact version."""
    version = item_fact_version(warehouse)
    return aggregate in warehouse.tables and warehouse.marks.get(aggregate) == version


def item_fact_version(warehouse: Warehouse) -> list[str]:
    """Return the item fact's version marker, which is stored with aggregates to detect staleness."""
    fact_table = warehouse.tables.get(ITEM_FACT.table)
    return list(fact_table.folders[-1:]) if fact_table else []


class FeedStar(Star):
    """A virtual star schema computed directly from raw rows.

    Only amounts are cleaned row by row. Rows are first aggregated by their raw date and code
    values, and this much smaller result is then cleaned and re-aggregated.
    """

    def __init__(self, raw_dfs: Mapping[Level, DataFrame]) -> None:
        self._raw = raw_dfs

    def rows(self, fact: Fact, columns: Sequence[str]) -> DataFrame:
        return clean_for_filtering(
            self._raw[fact.level].selectExpr(*columns), fact.level, columns
        )

    def totals(
        self, group_cols: Sequence[str], measures: Sequence[str], fact: Fact = ITEM_FACT
    ) -> DataFrame:
        attributes_by_role = group_attributes_by_role(fact, group_cols)
        group_exprs = {
            n: sql
            for n, sql in month_attributes("oficializacion").items()
            if n in group_cols
        }
        source_cols = {role.source for role in attributes_by_role} | (
            {"oficializacion"} if group_exprs else set()
        )
        joined_roles = [
            role
            for role in attributes_by_role
            if _needs_dimension_join(fact, role, attributes_by_role[role].values())
        ]
        if fact is ITEM_FACT and joined_roles and len(source_cols) == 1:
            df = self._totals_by_member(joined_roles[0], measures)
        else:
            df = self._totals_by_spelling(fact, sorted(source_cols), measures)
            for role in joined_roles:
                dimension_df = self._totals_by_member(role, ["items"]).drop("items")
                df = df.join(dimension_df, expr(f"{role.source} = {role.key}"), "left")
        for role, columns in attributes_by_role.items():
            member_exprs = _build_member_expressions(role, joined=role in joined_roles)
            group_exprs |= {
                name: member_exprs[column] for name, column in columns.items()
            }
        return roll_up(
            df.selectExpr(*alias_exprs(group_exprs), *measures), group_cols, measures
        )

    def _totals_by_spelling(
        self, fact: Fact, source_cols: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Aggregate by raw ``source_cols``, then clean them, keeping one row per raw variant."""
        amount_cols = get_measure_columns(measures)
        raw_df = self._raw[fact.level].selectExpr(*source_cols, *amount_cols)
        aggregated_df = aggregate_measures(
            clean(raw_df, fact.level, amount_cols), source_cols, measures
        )
        return clean_for_filtering(aggregated_df, fact.level, source_cols)

    def _totals_by_member(self, role: Role, measures: Sequence[str]) -> DataFrame:
        """Aggregate items by business key (aliased to ``role.key``), with member descriptions."""
        description_attributes = _get_description_attribute(role)
        source_cols = [
            role.source,
            *(attribute.source for attribute in description_attributes),
        ]
        is_known = f"{role.source} != {text(role.dimension.unknown)}"
        description_exprs = (
            f"min(IF({is_known}, {a.source}, {text(a.unknown)})) AS {role.key}_description"
            for a in description_attributes
        )
        return (
            self._totals_by_spelling(ITEM_FACT, source_cols, measures)
            .groupBy(expr(f"{coalesce_to_unknown(role)} AS {role.key}"))
            .agg(*map(summed, measures), *map(expr, description_exprs))
        )


def _get_source_keys(fact: Fact, attributes: Sequence[str]) -> list[str]:
    """Return the fact table columns needed to resolve ``attributes``."""
    has_month = any(name in MONTH_ATTRIBUTES for name in attributes)
    return [role.key for role in group_attributes_by_role(fact, attributes)] + (
        [FILING_MONTH] if has_month else []
    )


def _get_description_attribute(role: Role) -> tuple[Attribute, ...]:
    """Return the dimension's first attribute, if any. Each member uses the minimum across its rows."""
    return role.dimension.attributes[:1]


def _needs_dimension_join(fact: Fact, role: Role, columns: Collection[str]) -> bool:
    """Return True if the dimension columns cannot be derived from the row's own value alone."""
    needs_description = any(
        attribute.name in columns for attribute in _get_description_attribute(role)
    )
    return needs_description or role.dimension in fact.missable_dimensions


def _build_member_expressions(role: Role, *, joined: bool) -> dict[str, str]:
    """Build SQL expressions for a row's dimension columns, with or without a dimension join."""
    dimension = role.dimension
    if dimension is DATE:
        return {dimension.business_key: role.source}
    key_expr = (
        f"coalesce({role.key if joined else role.source}, {text(dimension.unknown)})"
    )
    exprs = {dimension.business_key: key_expr}
    for attribute in _get_description_attribute(role):
        description_col = f"{role.key}_description"
        exprs[attribute.name] = (
            f"nvl2({role.key}, {description_col}, {text(attribute.unknown)})"
        )
    return exprs | (operation_flags(key_expr) if dimension is OPERATION else {})
