"""Check studies with no SQL equivalent against brute force, and estimates against exact values."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from itertools import combinations
from os.path import commonprefix
from statistics import fmean, pstdev

import pytest

from tests.builders import collect_multiset, cleaned, collect_rows, make_rows, table
from tradehouse.analytics.brands import cluster_brand_spellings
from tradehouse.analytics.estimates import (
    estimate_monthly_distinct_counts,
    estimate_unit_price_bands,
)
from tradehouse.analytics.prices import (
    compute_trimmed_price_per_kilo,
    find_undervalued_imports,
)
from tradehouse.model.feed import ITEM


def brands_match(*brands: str) -> bool:
    normalized = (
        "".join(c for c in b.upper() if c.isalpha() or c.isdecimal()) for b in brands
    )
    shorter, longer = sorted(normalized, key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    within_one_edit = longer[prefix_len + 1 :] in (
        shorter[prefix_len:],
        shorter[prefix_len + 1 :],
    )
    return shorter == longer != "" or (len(shorter) >= 6 and within_one_edit)


@pytest.mark.parametrize("piece_length", [3, 1024])
def test_brand_clusters_match_pairwise_comparison(
    spark, monkeypatch, either_lookup, piece_length
):
    monkeypatch.setattr("tradehouse.analytics.brands._PIECE_LENGTH", piece_length)
    rng = random.Random(3)
    # Synthetic brands: random strings, a long chain of typos, and edge cases of the matching rule.
    spellings = [
        "".join(rng.choices("abcÑ𝐀-", k=rng.randint(5, 8))) for _ in range(400)
    ]
    spellings += ["X" * n + "Y" * (80 - n) for n in range(40)] + ["X" * 39 + "Y" * 42]
    spellings += [
        "Q" * 63,
        "Q" * 64,
        "Q" * 65,
        "***",
        "--",
        "Straße",
        "STRASSE",
        "acme",
        "A.C.M.E",
    ]
    spellings += ["ACME²", "ACMES", "CAFÉ", "CAFE", "ZORROS", "ZORRO", "ZOORRS"]
    spellings += rng.choices(spellings, k=300)
    counts = Counter(spellings)
    clusters = {brand: {brand} for brand in counts}
    for first, second in combinations(counts, 2):
        if brands_match(first, second):
            merged = clusters[first] | clusters[second]
            clusters |= dict.fromkeys(merged, merged)

    items_df = table(spark, marca_item=[*spellings[::2], None, "NO DEFINIDO"])
    assert collect_multiset(
        cluster_brand_spellings(items_df, table(spark, marca_subitem=spellings[1::2]))
    ) == Counter(
        (
            brand,
            counts[brand],
            min(cluster, key=lambda b: (-counts[b], b)),
            len(cluster),
        )
        for brand, cluster in clusters.items()
    )


def test_long_brands_are_compared_without_truncation(spark):
    original = "".join(random.Random(6).choices("ABCDEFÑ", k=100_000))
    one_edit = original[:70_000] + original[70_001:]
    two_edits = original[:-2] + "XY"
    items_df = table(spark, marca_item=[original, one_edit])
    subitems_df = table(spark, marca_subitem=[two_edits])
    sizes = dict(
        collect_rows(
            cluster_brand_spellings(items_df, subitems_df), "marca", "group_size"
        )
    )
    assert [sizes[brand] for brand in (original, one_edit, two_edits)] == [2, 2, 1]


def expected_trimmed_stats(prices: list[int]) -> tuple[int, int, int, float]:
    log_prices, iterations = [math.log(price) for price in prices], 0
    while True:
        mean, max_deviation = fmean(log_prices), 3 * pstdev(log_prices) + 1e-6
        inliers = [x for x in log_prices if abs(x - mean) <= max_deviation]
        if inliers == log_prices:
            return len(prices), len(inliers), iterations, math.exp(mean)
        log_prices, iterations = inliers, iterations + 1


def test_trimmed_prices_and_undervalued_items_match_python_reference(
    spark, either_lookup
):
    rng = random.Random(4)
    prices_by_code = {
        "tails": [
            round(9000 * rng.paretovariate(2) ** rng.choice([1, -1]))
            for _ in range(400)
        ],
        "equal": [700] * 30 + [7],
        "alone": [5],
    }
    rows = make_rows(
        "operacion posicion imponible_usd kilo_neto total",
        *(
            ("Importacion", code, str(p), "1", "10")
            for code, prices in prices_by_code.items()
            for p in prices
        ),
        ("EXPORTACION", "alone", "1", "1", None),
        ("IMPORTACION", "alone", "1", "0", None),
        ("IMPORTACION", "alone", "-1", "1", None),
        ("IMPORTACION", "ND", "1", "1", None),
        ("IMPORTACION", None, "1", "1", None),
    )
    items_df = cleaned(spark, ITEM, rows)
    expected = {
        code: expected_trimmed_stats(prices) for code, prices in prices_by_code.items()
    }
    assert expected["tails"][2] > 2

    result_df = compute_trimmed_price_per_kilo(items_df)
    assert {code: rest for code, *rest in collect_rows(result_df)} == {
        code: pytest.approx(stats) for code, stats in expected.items()
    }
    undervalued = collect_rows(
        find_undervalued_imports(items_df, result_df),
        "posicion",
        "cif_usd",
        "taxes_at_risk_usd",
    )
    assert sorted(undervalued) == [
        (code, price, pytest.approx(10 * (expected[code][3] / price - 1)))
        for code in sorted(prices_by_code)
        for price in sorted(prices_by_code[code])
        if price < expected[code][3] / 4
    ]


def test_approx_distinct_counts_are_accurate_for_large_and_small_months(spark):
    subitems_df = spark.range(300_003).selectExpr(
        "IF(id < 3, NULL, DATE '2025-03-09') AS oficializacion",
        "IF(id < 3, NULL, string(id div 3)) AS despacho_cifrado",
        "int(nullif(id % 2, 0)) AS item",
        "IF(id < 3, 'NO DEFINIDO', string(id % 5000)) AS marca_subitem",
    )
    estimates = {
        month: rest
        for month, *rest in collect_rows(estimate_monthly_distinct_counts(subitems_df))
    }
    assert estimates == {
        None: [3, 0, 2, 0],
        "2025-03": pytest.approx([300_000, 100_000, 200_000, 5000], rel=0.02),
    }


def test_approx_quartiles_are_input_prices_within_rank_tolerance(spark):
    rng = random.Random(5)
    prices_by_code = {
        "many": [Decimal(rng.randint(1, 10**9)).scaleb(-4) for _ in range(60_000)],
        "huge": [Decimal(10**18 - n).scaleb(-4) for n in range(1, 7)],
        "pair": [Decimal("0.0001"), Decimal("3.0000")],
    }
    rows = [
        (code, price) for code, prices in prices_by_code.items() for price in prices
    ]
    codes, values = zip(*rows, ("pair", Decimal(0)), ("pair", None), ("ND", Decimal(1)))
    subitems_df = table(spark, posicion=codes, precio_unitario=values)
    bands = collect_rows(
        estimate_unit_price_bands(
            subitems_df.selectExpr("*", "string(NULL) AS unidad_medida")
        )
    )
    assert len(bands) == 3
    for code, unit, count, min_price, *quartiles, max_price in bands:
        prices = sorted(prices_by_code[code])
        assert (unit, count, min_price, max_price) == (
            "NO DEFINIDO",
            len(prices),
            prices[0],
            prices[-1],
        )
        for quantile, price in zip((0.25, 0.5, 0.75), quartiles):
            assert price in prices
            assert bisect_left(prices, price) / count <= quantile + 0.01
            assert bisect_right(prices, price) / count >= quantile - 0.01
