"""Production settings and steps shared by the predefined jobs and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from tradehouse.llm.packing import tokenize_and_split, pack
from tradehouse.llm.sources import WORD_VOCABULARY, vocabulary_path
from tradehouse.llm.toxicity import ToxicityModel, fit_toxicity

NUM_SHARDS = 8
SEQUENCE_LENGTH = 2048
PACKING_EOS_ID = 0
TOKEN_STORE_EOS_ID = 1
DROPOUT = 0.1

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split for toxicity evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.where(~is_held_out()))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's placement, with its token ids replaced by a checksum."""
    chunks_df = tokenize_and_split(
        docs,
        vocabulary_path(WORD_VOCABULARY),
        capacity=SEQUENCE_LENGTH,
        end_id=PACKING_EOS_ID,
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack(checksummed_df, SEQUENCE_LENGTH).placements
