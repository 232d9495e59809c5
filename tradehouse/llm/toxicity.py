"""A toxicity classifier: logistic regression on character n-grams with naive Bayes scaling.

Each binary n-gram feature is multiplied by the n-gram's log-count ratio between toxic and clean
texts, so regularization shrinks weak evidence more than strong evidence (Wang and Manning,
"Baselines and Bigrams", 2012). Using presence rather than frequency means that an insult is not
diluted in a long text, and n-grams also match its inflections and compounds.

Counting, fitting and scoring all run on the executors. Only a fixed-size table of hash buckets is
collected to the driver and broadcast.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, xxhash64
from pyspark.sql.types import StructType

from tradehouse.llm.batches import WorkerSingleton, RaggedArray, iter_text_slices
from tradehouse.llm.char_ngrams import CharNgrams
from tradehouse.llm.documents import valid_utf8_text
from tradehouse.operators.lookup import lookup_join
from tradehouse.runtime import drop_materialized, materialize

THRESHOLD = 0.7

_COUNTING_BATCH_BYTES = 2**19
_SCORING_BATCH_BYTES = 2**21
_COUNT_BLOCKS = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most ``max_rows`` labelled documents are sampled, taking those with the smallest id hashes.
    An n-gram becomes a feature if its absolute log-count ratio is at least ``min_ratio`` and its
    G statistic reaches ``min_evidence`` (the default is p = 0.001); the top ``max_features`` by
    G statistic are selected. ``penalty`` is the L2 strength relative to the summed log loss.
    """

    ngrams: CharNgrams = CharNgrams()
    max_rows: int = 200_000
    max_features: int = 2**17
    min_ratio: float = 1.0
    min_evidence: float = 10.83
    penalty: float = 0.3
    iterations: int = 60


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted model. ``weights`` holds coefficient times ratio for each of the sorted ``buckets``."""

    ngrams: CharNgrams
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, model_json: str) -> ToxicityModel:
        fields = json.loads(model_json)
        return cls(
            CharNgrams(**fields["ngrams"]),
            np.array(fields["buckets"], np.int64),
            np.array(fields["weights"], np.float64),
            fields["intercept"],
        )


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels_df`` (``doc_id``, ``toxic``).

    Labels with null ids or other values are ignored. Identical texts and repeated rows are
    deduplicated, and count as toxic if any of their labels is 1. Training needs both classes;
    otherwise every score is 0.5.
    """
    examples_df = materialize(
        _sample_training_examples(docs_df, labels_df, config.max_rows), "examples"
    )
    n_toxic, n_examples = examples_df.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    model = ToxicityModel(config.ngrams, np.empty(0, np.int64), np.empty(0), 0.0)
    if 0 < n_toxic < n_examples:
        buckets, ratios = _compute_log_count_ratios(
            _count_ngrams_by_class(examples_df, config.ngrams), config
        )
        coefficients = np.empty(0)
        intercept = math.log(n_toxic / (n_examples - n_toxic))
        if len(buckets):
            vectors_df = materialize(
                _vectorize_examples(examples_df, config.ngrams, buckets, ratios),
                "vectors",
            )
            lr_model = LogisticRegression(
                regParam=config.penalty / n_examples,
                standardization=False,
                maxIter=config.iterations,
            ).fit(vectors_df)
            coefficients = lr_model.coefficients.toArray()
            intercept = lr_model.intercept
            drop_materialized(vectors_df)
        model = ToxicityModel(config.ngrams, buckets, coefficients * ratios, intercept)
    drop_materialized(examples_df)
    return model


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, 1 if the score is at least ``threshold``.

    The score depends only on the full text, so duplicate rows get the same score. A null or empty
    text is scored on the intercept alone. Existing columns with these two names are replaced and
    all others are preserved. Empty input produces an empty result. No shuffle is needed.
    """
    scored_df = docs_df.withColumn(
        "score", _build_score_column(docs_df.sparkSession, model)
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with all columns unchanged."""
    return docs_df.where(_build_score_column(docs_df.sparkSession, model) < threshold)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    worker_model = WorkerSingleton(
        spark,
        lambda params: (_build_feature_index(*params[:2]), params[2]),
        _source(model),
    )
    ngrams, intercept = model.ngrams, model.intercept

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_index, weights = worker_model.get()
        for texts in batches:
            for row_slice in iter_text_slices(texts, _SCORING_BATCH_BYTES):
                features = ngrams.present(texts[row_slice], feature_index)
                weight_sums = np.bincount(
                    features.row_of_values(),
                    weights[features.values],
                    len(features.lengths),
                )
                yield pa.array(np.exp(-np.logaddexp(0, -(weight_sums + intercept))))

    return score(valid_utf8_text())


def _source(model: ToxicityModel) -> tuple[int, np.ndarray, np.ndarray]:
    return model.ngrams.buckets, model.buckets, model.weights


def _build_feature_index(n_buckets: int, buckets: np.ndarray) -> np.ndarray:
    feature_index = np.full(n_buckets, -1, np.int32)
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    sampled_df = (
        labels_df.select("doc_id", col("toxic").cast("double").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", valid_utf8_text().alias("text"))
    labelled_df = lookup_join(
        texts_df, materialize(sampled_df, "labels"), "doc_id", how="inner"
    )
    return labelled_df.groupBy("text").agg(F.max("label").alias("label"))


def _count_ngrams_by_class(examples_df: DataFrame, ngrams: CharNgrams) -> np.ndarray:
    """Count document frequency per class and bucket. Tasks emit counts in compressed blocks."""
    block_bytes = 2 * ngrams.buckets * 4 // _COUNT_BLOCKS

    def compress_block(counts: np.ndarray) -> bytes:
        return pa.compress(counts.astype(np.int32, copy=False), "zstd", asbytes=True)

    def decompress_block(block: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(block, block_bytes, "zstd"), np.int32)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * ngrams.buckets, np.int32)
        for batch in batches:
            class_offsets = batch["label"].to_numpy().astype(np.int64) * ngrams.buckets
            for row_slice in iter_text_slices(batch["text"], _COUNTING_BATCH_BYTES):
                buckets = ngrams.present(batch["text"][row_slice])
                flat_indices = (
                    np.repeat(class_offsets[row_slice], buckets.lengths)
                    + buckets.values
                )
                np.add.at(counts, flat_indices, np.int32(1))
        blocks = list(map(compress_block, counts.reshape(_COUNT_BLOCKS, -1)))
        yield pa.record_batch({"block": np.arange(_COUNT_BLOCKS), "counts": blocks})

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        total = sum(
            decompress_block(block.as_py()) for block in partial_counts["counts"]
        )
        return pa.table(
            {"block": partial_counts["block"][:1], "counts": [compress_block(total)]}
        )

    schema = "block long, counts binary"
    counts_df = (
        examples_df.mapInArrow(count_partition, schema)
        .groupBy("block")
        .applyInArrow(merge_counts, schema)
    )
    return np.concatenate(
        [decompress_block(row.counts) for row in sorted(counts_df.collect())]
    ).reshape(2, -1)


def _compute_log_count_ratios(
    counts: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets and their log-count ratios.

    Each bucket is smoothed with two pseudocounts, split in proportion to the class totals. Add-one
    smoothing would instead make every rare n-gram look toxic, because that is the minority class.
    """
    class_totals = counts.sum(axis=1, keepdims=True, dtype=np.int64) + 1
    priors = class_totals / class_totals.sum()
    min_doc_freq = config.min_evidence / (-2 * np.log(priors.min()))
    buckets = np.flatnonzero(counts.sum(axis=0) >= max(min_doc_freq, 1))
    observed = counts[:, buckets].astype(np.float32)
    priors = priors.astype(np.float32)
    log_clean, log_toxic = np.log(observed / priors + 2)
    ratios = (log_toxic - log_clean).astype(np.float64)
    g_stats = 2 * (
        observed * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * priors))
    ).sum(axis=0)
    candidates = np.flatnonzero(
        (g_stats >= config.min_evidence) & (np.abs(ratios) >= config.min_ratio)
    )
    selected = np.sort(
        candidates[
            np.argsort(-g_stats[candidates], kind="stable")[: config.max_features]
        ]
    )
    return buckets[selected], ratios[selected]


def _vectorize_examples(
    examples_df: DataFrame, ngrams: CharNgrams, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return ``label`` and ``features``, a sparse vector with the ratio of each n-gram present."""
    broadcast_features = examples_df.sparkSession.sparkContext.broadcast(
        (buckets, ratios)
    )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selected_buckets, scales = broadcast_features.value
        feature_index = _build_feature_index(ngrams.buckets, selected_buckets)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SCORING_BATCH_BYTES):
                features = ngrams.present(batch["text"][row_slice], feature_index)
                yield pa.record_batch(
                    {
                        "label": batch["label"][row_slice],
                        "features": _build_sparse_vectors(features, scales),
                    }
                )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    return examples_df.mapInArrow(vectorize, schema)


def _build_sparse_vectors(features: RaggedArray, scales: np.ndarray) -> pa.StructArray:
    n_rows = len(features.lengths)
    return pa.StructArray.from_arrays(
        [
            np.zeros(n_rows, np.int8),
            np.full(n_rows, len(scales), np.int32),
            features.to_arrow(),
            RaggedArray(features.offsets, scales[features.values]).to_arrow(),
        ],
        ["type", "size", "indices", "values"],
    )
