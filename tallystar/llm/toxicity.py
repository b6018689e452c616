"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). Each feature has its own learning rate, and L1 regularization keeps nearly all weights at
exactly zero, so the model is sparse enough to broadcast when scoring the corpus.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.corpus import bounded_sample, doc_id, select_texts, sanitized_text
from tallystar.llm.words import (
    extend_hashes,
    hash_strings,
    split_words,
    flatten_non_empty,
)
from tallystar.llm.workers import (
    Batches,
    sizes_to_offsets,
    slice_batches,
    map_batches,
    make_text_udf,
)

MAX_EXAMPLES = 20_000
MAX_CHARACTERS = 64_000_000
REJECT_THRESHOLD = 0.5

_STEM_LENGTH = 5
# Word distances for pair features: bigrams and skip-grams that skip one word.
_WORD_PAIR_DISTANCES = (1, 2)
_PREFILTER_BITS = 22
_COUNTING_PASSES = 16


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal hyperparameters.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    A feature is used only if it occurs in at least ``min_examples`` distinct examples.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    epochs: int = 6
    min_examples: int = 2


def _hash_ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row index and 32-bit hash of every feature occurrence, grouped by feature type.

    The types are words, stems (fixed-length prefixes shared by inflections) and word pairs.
    """
    chunks, n_chunks = split_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(chunks.dictionary), r"[^\pL\pM\pN]+")
    vocabulary, n_parts = flatten_non_empty(parts)
    chunk_word_ids = pa.ListArray.from_arrays(
        sizes_to_offsets(n_parts).astype(np.int32), np.arange(len(vocabulary))
    )
    word_ids = chunk_word_ids.take(chunks.indices).flatten().to_numpy()
    row_ids = np.repeat(
        np.repeat(np.arange(len(texts)), n_chunks), n_parts[chunks.indices]
    )

    words = hash_strings(vocabulary)[word_ids]
    stems = extend_hashes(
        hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH)), 0
    )
    ngrams = [(row_ids, words), (row_ids, stems[word_ids])]
    for distance in _WORD_PAIR_DISTANCES:
        pairs = extend_hashes(words[:-distance] + distance, words[distance:])
        same_row = row_ids[:-distance] == row_ids[distance:]
        ngrams.append((row_ids[distance:][same_row], pairs[same_row]))
    return [(row_ids, (hashes >> 32).astype(np.uint32)) for row_ids, hashes in ngrams]


def _deduplicate_features(
    ngrams: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate features within each text, returning row indices and hashes sorted by row."""
    keys = np.sort(
        np.concatenate([row_ids << 32 | features for row_ids, features in ngrams])
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> 32, keys.astype(np.uint32)


def _lookup_features(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the features found in the sorted ``vocabulary``, and their indices in it."""
    indices = np.searchsorted(vocabulary, features)
    found = indices < len(vocabulary)
    found[found] = vocabulary[indices[found]] == features[found]
    return found, indices[found]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: feature hashes in ascending order, their nonzero weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.features >> (32 - _PREFILTER_BITS)] = True
        return prefilter

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        candidates = []
        for row_ids, features in _hash_ngrams(texts):
            mask = self._sieve[features >> (32 - _PREFILTER_BITS)]
            candidates.append((row_ids[mask], features[mask]))
        row_ids, features = _deduplicate_features(candidates)
        found, indices = _lookup_features(self.features, features)
        margins = np.bincount(row_ids[found], self.weights[indices], len(texts))
        return pa.array(_sigmoid(self.bias + margins))


def _select_frequent_features(
    examples: list[np.ndarray], min_examples: int
) -> np.ndarray:
    """Return the features that occur in at least ``min_examples`` examples.

    Features are counted one hash range at a time to save memory.
    """
    edges = np.linspace(0, 1 << 32, _COUNTING_PASSES + 1, dtype=np.int64)
    offsets = [np.searchsorted(features, edges).tolist() for features in examples]
    selected = [np.empty(0, np.uint32)]
    for i in range(_COUNTING_PASSES if examples else 0):
        parts = [
            features[idx[i] : idx[i + 1]]
            for features, idx in zip(examples, offsets, strict=True)
        ]
        hashes = np.sort(np.concatenate(parts))
        shifted = hashes[min_examples - 1 :]
        frequent = shifted[shifted == hashes[: len(shifted)]]
        selected.append(
            np.append(frequent[:1], frequent[1:][frequent[1:] != frequent[:-1]])
        )
    return np.concatenate(selected)


def _train(
    examples: list[np.ndarray], labels: list[int], config: FtrlConfig
) -> ToxicityModel:
    vocabulary = _select_frequent_features(examples, config.min_examples)
    for i, features in enumerate(examples):
        # The last coordinate is the bias term, which is active in every example.
        examples[i] = np.append(
            _lookup_features(vocabulary, features)[1], len(vocabulary)
        ).astype(np.int32)

    def compute_weights(z: np.ndarray, sq_grads: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
        return -thresholded / (
            (config.beta + np.sqrt(sq_grads)) / config.alpha + config.l2
        )

    # Start from the log-odds of the toxic class, smoothed toward non-toxic if there are no examples.
    prior = np.log((sum(labels) + 1) / (len(labels) - sum(labels) + 2))
    z, sq_grads = np.zeros((2, len(vocabulary) + 1))
    for _ in range(config.epochs):
        for active, label in zip(examples, labels, strict=True):
            active_z = z[active]
            active_sq_grads = sq_grads[active]
            weights = compute_weights(active_z, active_sq_grads)
            gradient = _sigmoid(prior + weights.sum()) - label
            sigma = (
                np.sqrt(active_sq_grads + gradient**2) - np.sqrt(active_sq_grads)
            ) / config.alpha
            z[active] = active_z + gradient - sigma * weights
            sq_grads[active] = active_sq_grads + gradient**2
    weights = compute_weights(z, sq_grads)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        vocabulary[nonzero], weights[nonzero], float(prior + weights[-1])
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    max_examples: int = MAX_EXAMPLES,
    max_characters: int = MAX_CHARACTERS,
) -> ToxicityModel:
    """Train on the full text of documents that ``labels`` marks as ``toxic`` (1) or not (0).

    A single task trains on a deterministic sample capped at ``max_examples`` ids and
    ``max_characters``, which also bounds the model size. Null labels and ids are ignored, an id
    with conflicting labels is treated as toxic, each id contributes one text, and duplicate texts
    count once. With no examples, all scores are 1/3.
    """
    doc_labels = labels.select(doc_id(), F.col("toxic").cast("int")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = bounded_sample(doc_labels, max_examples, F.xxhash64("doc_id"))
    cumulative_window = Window.partitionBy(F.spark_partition_id()).orderBy("lot")
    sample = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("text", "toxic", F.xxhash64("text", "toxic").alias("lot"))
        .dropDuplicates(["lot"])
        .coalesce(1)
        .withColumn("so_far", F.sum(F.length("text")).over(cumulative_window))
        .where(F.col("so_far") <= max_characters)
    )

    def train_partition(batches: Batches) -> Batches:
        examples, targets = [], []
        for batch in slice_batches(batches, "text"):
            row_ids, features = _deduplicate_features(_hash_ngrams(batch["text"]))
            offsets = np.searchsorted(row_ids, np.arange(batch.num_rows + 1))
            examples += [features[start:stop] for start, stop in pairwise(offsets)]
            targets += batch["toxic"].to_pylist()
        model = _train(examples, targets, config)
        columns = [[model.features.astype(np.int64)], [model.weights], [model.bias]]
        yield pa.record_batch(columns, names=["features", "weights", "bias"])

    schema = "features array<long>, weights array<double>, bias double"
    for features, weights, bias in map_batches(
        sample, train_partition, schema
    ).collect():
        return ToxicityModel(
            np.array(features, np.uint32), np.array(weights, float), bias
        )
    # Spark schedules no task when it can determine that the sample is empty.
    return _train([], [], config)


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Score each row's full ``text`` from 0 to 1. Null text is scored as an empty string."""
    model_bc = spark.sparkContext.broadcast(model)
    return make_text_udf(spark, lambda texts: model_bc.value.scores(texts), "double")(
        sanitized_text()
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, reject_from: float = REJECT_THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``reject_from``, preserving all columns, without a shuffle."""
    return docs.where(toxicity_score(docs.sparkSession, model) < reject_from)
