"""Tests for dimension members, surrogate keys, fact tables and their constraints."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pyarrow as pa
import pytest

from tests.builders import collect_multiset, collect_rows, make_rows, raw_levels, table
from tradehouse.model import star
from tradehouse.operators import keys
from tradehouse.operators.cleaning import clean
from tradehouse.operators.constraints import (
    ConstraintViolation,
    foreign_keys,
    aggregate_by_key_range,
    unique_keys,
)
from tradehouse.operators.dimensions import (
    build_dimension_table,
    extract_raw_members,
    extract_members,
)
from tradehouse.operators.facts import with_business_keys
from tradehouse.operators.feed_audits import (
    find_grain_duplicates,
    count_unknown_references,
)
from tradehouse.plans.dimension_merge import (
    STACKED_CODES,
    merge_dimension,
    merge_stacked_codes,
)
from tradehouse.plans.star_load import load_star, validate_star

ITEMS = make_rows(
    "posicion rubro desc_capitulo destinacion regimen canal marca_item oficializacion",
    ("0101", "B", "a", "IC", "GENERAL", "NO DEFINIDO", "ACME", "5/1/2025"),
    (" 0101", "A", None, "IC", "ESPECIAL", "ND", "Acme", "05/01/2025"),
    ("0101", "A", "z", "IC", None, None, "NO DEFINIDO", None),
    ("0202", None, "c", "ND", "AAA", "V", None, "31/02/2025"),
    ("ND", "A", "d", None, None, "V", "ACME ", None),
)
SUBITEMS = make_rows(
    "posicion marca_subitem cancelacion",
    ("0101", "SOLO", "01/07/2024"),
    ("9999", "ACME", None),
    ("ND", None, None),
)


def dimension(spark, dim: star.Dimension):
    members_df = extract_raw_members(raw_levels(spark, ITEMS, SUBITEMS), [dim])
    return build_dimension_table(keys.assign_keys(members_df), dim)


def test_product_takes_all_attributes_from_first_ranked_row(spark):
    columns = ("posicion_ncm", "rubro", "desc_capitulo", "producto_sk > 0")
    assert sorted(collect_rows(dimension(spark, star.PRODUCT), *columns)) == [
        ("0101", "A", "z", True),
        ("0202", None, "c", True),
        ("ND", "NO DEFINIDO", None, False),
    ]


def test_date_dimension_includes_item_and_subitem_dates(spark):
    assert sorted(collect_rows(dimension(spark, star.DATE))) == [
        (-1, *[None] * 10),
        (20240701, date(2024, 7, 1), 2024, 7, "Julio", 3, 2, "2024-07", 1, 1, "Lunes"),
        (
            20250105,
            date(2025, 1, 5),
            2025,
            1,
            "Enero",
            1,
            1,
            "2025-01",
            5,
            7,
            "Domingo",
        ),
    ]


def test_each_dimension_has_one_unknown_member_and_distinct_positive_keys(spark):
    raw_dfs = raw_levels(spark, ITEMS, SUBITEMS)
    members = collect_multiset(keys.assign_keys(extract_raw_members(raw_dfs)))
    unknown_members = [
        (name, business_key)
        for sk, name, business_key, *_ in members.elements()
        if sk == -1
    ]
    assert Counter(unknown_members) == Counter(
        (d.name, d.unknown) for d in star.DIMENSIONS
    )
    assert (
        len({(name, sk) for sk, name, *_ in members if sk > 0}) == members.total() - 12
    )
    cleaned_dfs = {
        level: clean(df.repartition(3), level) for level, df in raw_dfs.items()
    }
    assert collect_multiset(keys.assign_keys(extract_members(cleaned_dfs))) == members


def test_fact_keys_resolve_despite_hash_collisions(
    spark, warehouse, monkeypatch, either_lookup
):
    monkeypatch.setattr(keys, "HOME_SLOTS", 2)
    stored_star = load_star(warehouse, raw_levels(spark, ITEMS, SUBITEMS))

    def collect_business_keys(fact, *columns):
        df = with_business_keys(fact, stored_star.facts(fact), stored_star.dimensions())
        return sorted(collect_rows(df, *columns))

    assert collect_business_keys(star.ITEM_FACT, "posicion", "canal", "marca_item") == [
        ("0101", "ND", "Acme"),
        ("0101", "ND", "NO DEFINIDO"),
        ("0101", "NO DEFINIDO", "ACME"),
        ("0202", "V", "NO DEFINIDO"),
        ("ND", "V", "ACME"),
    ]
    assert collect_business_keys(star.SUBITEM_FACT, "posicion", "marca_subitem") == [
        ("0101", "SOLO"),
        ("ND", "ACME"),
        ("ND", "NO DEFINIDO"),
    ]


def test_validation_reports_each_constraint_violation(spark, warehouse):
    load_star(warehouse, raw_levels(spark, ITEMS), [star.ITEM_FACT])
    channels_df = warehouse.read("dim_canal")
    brands_df = warehouse.read("dim_marca")
    warehouse.append("dim_canal", channels_df.where("canal = 'V'"))
    warehouse.replace("dim_marca", brands_df.where("marca != 'ACME'"))
    with pytest.raises(ConstraintViolation) as exc_info:
        validate_star(warehouse)
    failures = str(exc_info.value).splitlines()[1:]
    assert ["dim_canal" in line for line in failures] == [True, True, False]
    assert "key_column='marca_sk', orphan_rows=2, orphan_keys=1" in failures[-1]


def test_audits_count_duplicates_nulls_and_orphans(spark):
    members_df = table(
        spark,
        dim_name=["canal", "canal", "canal", "canal", "aduana"],
        sk=[1, 1, None, 2, 7],
        clave=["V", "R", "R", "R", None],
    )
    columns = {role.key: pa.nulls(4, pa.int64()) for role in star.ITEM_FACT.roles}
    columns |= {"item_sk": [1, 1, 1, None], "canal_sk": [1, 7, 7, -1]}
    facts = {star.ITEM_FACT: table(spark, **columns)}
    assert sorted(
        collect_rows(
            unique_keys(members_df, facts).where("NOT passed OR null_rows > 0")
        )
    ) == [
        ("dim_aduana", "business", 0, 0, 1, True),
        ("dim_canal", "business", 1, 2, 0, False),
        ("dim_canal", "primary", 1, 1, 1, False),
        ("fact_item", "primary", 1, 2, 1, False),
    ]
    failed_df = foreign_keys(members_df, facts).where("NOT passed")
    assert collect_rows(failed_df) == [("fact_item", "canal_sk", 3, 2, 0, False)]


def test_key_range_aggregation_gives_exact_distinct_counts(spark):
    values = [
        *range(-70, 200),
        0,
        63,
        64,
        -1,
        -64,
        2**63 - 1,
        -(2**63),
        2**33,
        None,
        None,
    ]
    key_ranges_df = aggregate_by_key_range(table(spark, sk=values), "sk")
    assert collect_rows(key_ranges_df, "sum(row_count)", "sum(distinct_keys)") == [
        (280, 273)
    ]


@pytest.mark.parametrize("stored_keys", [[40, 40, None], [-5, None, None]])
def test_merge_inserts_only_new_members_with_keys_above_existing_max(
    spark, warehouse, stored_keys
):
    existing_df = table(spark, marca_sk=stored_keys, marca=["ACME", "ACME", " SOLO"])
    warehouse.replace("dim_marca", existing_df)
    members_df = extract_raw_members(raw_levels(spark, ITEMS, SUBITEMS), [star.BRAND])
    new_rows = collect_rows(merge_dimension(warehouse, star.BRAND, members_df))
    new_keys = {brand: key for key, brand in new_rows}
    assert new_keys.pop("NO DEFINIDO") == -1
    assert new_keys.keys() == {"Acme", "SOLO"}
    assert max(stored_keys[0], 0) < min(new_keys.values()) < max(new_keys.values())
    assert merge_dimension(warehouse, star.BRAND, members_df).isEmpty()
    assert collect_multiset(warehouse.read("dim_marca")) == collect_multiset(
        existing_df
    ) + Counter(new_rows)


def test_merge_matches_existing_dates_by_surrogate_key(spark, warehouse):
    existing_df = table(
        spark,
        dim_name=["fecha", "fecha"],
        sk=[20250105, 5],
        clave=["unreadable", "2024-07-01"],
        descripcion=pa.nulls(2, pa.string()),
    )
    warehouse.replace(STACKED_CODES, existing_df)
    members_df = extract_raw_members(
        raw_levels(spark, ITEMS, SUBITEMS), star.SMALL_DIMENSIONS
    )
    new_dates_df = merge_stacked_codes(warehouse, members_df).where(
        "dim_name = 'fecha'"
    )
    assert sorted(collect_rows(new_dates_df, "sk", "clave")) == [
        (-1, None),
        (20240701, "2024-07-01"),
    ]
    assert merge_stacked_codes(warehouse, members_df).isEmpty()


def test_unknown_references_are_counted_by_cause(spark):
    report_df = count_unknown_references(raw_levels(spark, ITEMS, SUBITEMS))
    causes = {
        (fact, key): tuple(counts) for fact, key, *counts in collect_rows(report_df)
    }
    assert len(causes) == 25
    assert causes["fact_item", "canal_sk"] == (5, 1, 1, 0, 2)
    assert causes["fact_item", "fecha_oficializacion_sk"] == (5, 3, 0, 0, 3)
    assert causes["fact_subitem", "producto_sk"] == (3, 0, 1, 1, 2)
    assert causes["fact_subitem", "marca_subitem_sk"] == (3, 1, 0, 0, 1)


def test_duplicate_detection_compares_cleaned_values_and_null_positions(
    spark, either_lookup
):
    items = make_rows(
        "despacho_cifrado item uso unidad_medida file_month",
        ("A", "1", "x", None, 1),
        ("A ", "1.0", " x", "NA", 2),
        ("A", "1", None, "x", 2),
        ("A", "2", None, None, 1),
        (None, None, None, None, 1),
        (None, "junk", None, None, 1),
    )
    subitems = make_rows(
        "despacho_cifrado item numero_subitem", ("A", "1", None), ("A", None, "1")
    )
    assert collect_multiset(
        find_grain_duplicates(raw_levels(spark, items, subitems))
    ) == Counter([("item", "A", 1, None, 3, 2, 2), ("item", None, None, None, 2, 1, 1)])
