"""Fuzzy clustering of free-text brand names, so spelling variants do not split rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from tradehouse.functions.literals import text
from tradehouse.model.star import UNKNOWN_NAME
from tradehouse.operators.components import connected_components
from tradehouse.operators.lookup import lookup_join
from tradehouse.runtime import materialize

# Shorter names that differ by one character are more likely distinct brands than a typo.
MIN_FUZZY_MATCH_LENGTH = 6

_NON_ALPHANUMERIC_PATTERN = text(r"[^\p{L}\p{Nd}]+")
_MAX_UNHASHED_KEY_LENGTH = 64
_PIECE_LENGTH = 1024


def cluster_brand_spellings(items: DataFrame, subitems: DataFrame) -> DataFrame:
    """Return each known brand with its ``uses``, and its cluster's most common spelling and size.

    Names are normalized to uppercase letters and digits (``form``). Two brands match if their
    normalized names are equal and non-empty, or meet the minimum length and have an edit distance
    of 1. Clusters are the connected components of the match graph.
    """
    spellings = items.selectExpr("marca_item AS marca").union(
        subitems.select("marca_subitem")
    )
    brands = materialize(
        spellings.groupBy("marca")
        .agg(count_if(col("marca") != UNKNOWN_NAME).alias("uses"))
        .where("uses > 0")
        .selectExpr(
            "*",
            f"regexp_replace(upper(marca), {_NON_ALPHANUMERIC_PATTERN}, '') AS form",
        )
        .selectExpr(
            "*", f"""{_hash_long_key("IF(form = '', '#' || marca, form)")} AS node"""
        ),
        "brands",
    )
    components = connected_components(_build_one_edit_edges(brands))
    clustered = lookup_join(brands, components, "node", "marca").selectExpr(
        "marca", "uses", "nvl(root, node) AS root"
    )
    clustered = materialize(clustered, "brand-groups")
    cluster_summary = clustered.groupBy("root").agg(
        expr("min_by(marca, (-uses, marca)) AS group_marca"),
        count("*").alias("group_size"),
    )
    return lookup_join(clustered, cluster_summary, "root", "marca").drop("root")


def _build_one_edit_edges(brands: DataFrame) -> DataFrame:
    """Build edges connecting normalized names at edit distance 1, without pairwise comparison.

    Each name yields one deletion variant (``stem``) per character position (``place``), plus
    itself at position 0. Names with the same variant and position differ by a substitution, and a
    name that is a variant of another differs by a deletion. One edge per name and variant is enough
    to connect all matches. The alphabet size bounds how many names can share a variant.
    """
    normalized_names = brands.where(f"length(form) >= {MIN_FUZZY_MATCH_LENGTH}").select(
        "node", "form"
    )
    variant_window = Window.partitionBy("stem")
    shared_variants = (
        _generate_deletion_variants(normalized_names.distinct())
        .select(
            "*",
            count("*").over(variant_window).alias("sharers"),
            F.min(expr("IF(place = 0, node, NULL)"))
            .over(variant_window)
            .alias("shorter"),
        )
        .where("sharers > 1")
    )
    min_matching_node = F.min("node").over(Window.partitionBy("stem", "place"))
    return shared_variants.select(
        "node", coalesce("shorter", min_matching_node).alias("partner")
    )


def _generate_deletion_variants(normalized_names: DataFrame) -> DataFrame:
    """Generate each name's deletion variants, with the deleted character's position in ``place``.

    Very long names are processed one chunk at a time, with the remainder replaced by a hash. This
    avoids quadratic cost when long text is pasted into the brand column.
    """
    chunk_size = f"({_PIECE_LENGTH} + left_out)"
    remainder_expr = f"left(form, start) || substr(form, start + {chunk_size} + 1)"
    return (
        normalized_names.selectExpr(
            "*", f"explode(sequence(0, length(form), {_PIECE_LENGTH})) AS start"
        )
        .selectExpr("*", "explode(sequence(0, int(start < length(form)))) AS left_out")
        .selectExpr(
            "node",
            "left_out",
            f"substr(form, start + 1, {chunk_size}) AS piece",
            f"IF({remainder_expr} = '', '', '#' || sha2(start || ':' || {remainder_expr}, 256)) AS rest",
        )
        .selectExpr(
            "*", "explode(sequence(left_out, left_out * length(piece))) AS place"
        )
        .selectExpr(
            "*", "left(piece, place - 1) || substr(piece, place + 1) || rest AS stem"
        )
        .selectExpr("node", "place", f"{_hash_long_key('stem')} AS stem")
    )


def _hash_long_key(key: str) -> str:
    """Build a SQL expression that replaces long keys with their SHA-256 to limit shuffle size."""
    return f"IF(octet_length({key}) > {_MAX_UNHASHED_KEY_LENGTH}, '~' || sha2({key}, 256), {key})"
