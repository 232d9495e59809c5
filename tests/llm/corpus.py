"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ne su ra ti vo be da fu gi ña zé".split()

# Names of the operators' intermediate and output columns, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "row_key",
    "ROW_KEY_",
    "hash",
    "word",
    "bits",
    "serial",
    "digest",
    "salt",
    "salts",
    "key_hash",
    "range",
    "position",
    "size",
    "length",
    "start",
    "part",
    "node",
    "label",
    "features",
    "stratum",
    "kept",
    "n_words",
    "quality",
    "toxic",
    "score",
    "n_tokens",
    "piece_ids",
    "shard",
    "a.b",
    "c `d",
)


def random_prose(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def random_edge_case_text(rng: random.Random, length: int) -> str:
    """Generate text that exercises edge cases in tokenizers and splitters."""
    fragments = [
        *"aAeEstnΣςİßéñ漢😀0179.,'-!#|",
        "e\u0301",
        "\u0301",
        " ",
        " ",
        " ",
        "   ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "the",
        "ing",
        "'s",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "\U000e0041",
    ]
    return "".join(rng.choices(fragments, k=length))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[Row]:
    """Return rows with nulls, empty and very long texts, duplicates, and reused or extreme ids."""
    rng = random.Random(0)
    duplicate_text = random_prose(rng, 30)
    shared_text = random_prose(rng, 30)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "word"),
        (5, random_prose(rng, 90_000)),
        (6, "ab" * 20_000),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, random_prose(rng, 30)),
        (8, random_prose(rng, 30)),
        (None, shared_text),
        (9, shared_text),
        (None, random_prose(rng, 30)),
        (None, None),
        (-(2**63), random_prose(rng, 12)),
        (2**63 - 1, random_edge_case_text(rng, 300)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], langs: Sequence | None = None
) -> DataFrame:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(langs or [None] * len(rows), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_labels_df(
    spark: SparkSession, label_col: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_col: pa.int32()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
