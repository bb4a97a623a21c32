"""Score toxicity by logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates and keeps a weight at exactly zero until its
accumulated gradient exceeds the L1 penalty. Only the few non-zero weights are sent to the executors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from routemark.functions.columns import evaluate_once
from routemark.llm.arrays import PRIMARY_HASH_BASE, combine_hashes, parent_indices
from routemark.llm.frames import corpus_steps, sample_training_data
from routemark.llm.text import Terms, map_texts, split_batches, sanitize_text
from routemark.session import materialize

# The intercept is a constant feature. A large value makes it converge faster and reduces its regularization.
_INTERCEPT_VALUE = 5.0


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings.

    Each shape lists word offsets: ``(0,)`` is a unigram, ``(0, 1)`` a bigram and ``(0, 2)`` a skip-gram. Word
    prefixes of ``stem_lengths`` characters are also counted, so that inflected forms share features. A feature's
    value is its count divided by its number of words, scaled down by text length and capped at ``max_value``.
    """

    shapes: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    stem_lengths: tuple[int, ...] = (4, 6)
    hash_bits: int = 22
    halving_length: int = 250
    max_value: float = 2.0


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    n_epochs: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model with at most ``2**hash_bits`` non-zero weights, sorted by hash slot."""

    features: FeatureConfig
    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    max_training_bytes: int = 32 << 20,
    features: FeatureConfig = FeatureConfig(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a model on ``docs`` joined on ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

    Training runs in a single task, on a sample capped at ``max_examples`` ids and then at ``max_training_bytes`` of
    text. Each class gets half of each limit, and the intercept is corrected for the resulting sampling bias.

    Null labels and labels with null or unknown ids are ignored, and an id with conflicting labels is treated as
    toxic. Duplicate texts count once per label. With no training examples, every score is 0.5.
    """
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("label")
    ).dropna()
    with corpus_steps(docs.sparkSession):
        doc_labels = materialize(
            doc_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "marks"
        )
        class_counts = {False: 0, True: 0} | dict(
            doc_labels.groupBy("label").count().collect()
        )
        toxic, clean = (
            _sample_by_label(doc_labels, label, class_counts[label], max_examples // 2)
            for label in (True, False)
        )
        examples = docs.select("doc_id", sanitize_text().alias("text")).join(
            broadcast(toxic.union(clean)), "doc_id"
        )
        sample = sample_training_data(
            materialize(examples, "examples"), max_training_bytes
        )
        sorted_sample = sample.repartition(1).sortWithinPartitions(
            xxhash64("text"), "label"
        )
        train = partial(
            _train, features, ftrl, _log_odds(class_counts[True], class_counts[False])
        )
        coefficients = sorted_sample.mapInArrow(
            train, "slot long, weight double"
        ).toArrow()
    slots = coefficients["slot"].to_numpy()
    weights = coefficients["weight"].to_numpy()
    is_feature = slots < 2**features.hash_bits
    return ToxicityModel(
        features, slots[is_feature], weights[is_feature], weights[~is_feature].sum()
    )


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic."""
    return map_texts(partial(_score_batch, model), text, "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for each row, based only on its full text.

    Texts with no words, including null texts, are scored by the intercept alone. Null and duplicate ids are
    allowed, empty input returns no rows, and other columns are ignored.
    """
    return docs.select(
        "doc_id", evaluate_once(predict_toxicity("text", model)).alias("score")
    )


def _sample_by_label(
    doc_labels: DataFrame, label: bool, class_count: int, sample_size: int
) -> DataFrame:
    """Sample the rows of one class with the smallest id hashes.

    The pre-filter stops the sort from collecting ``sample_size`` rows from every partition.
    """
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = doc_labels.filter(
        (col("label") == label) & (uniform_hash * class_count <= 2 * sample_size + 100)
    )
    return candidates.orderBy(uniform_hash, "doc_id").limit(sample_size)


def _extract_features(
    texts: pa.Array, features: FeatureConfig, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix as ``(rows, slots, values)``, sorted by row and optionally filtered by ``slot_mask``."""
    terms = Terms(texts)
    words = terms.hashes()
    text_indices = parent_indices(terms.bounds)
    feature_groups = [
        ([terms.hashes(length)], text_indices) for length in features.stem_lengths
    ]
    for shape in features.shapes:
        end_text_indices = text_indices[shape[-1] :]
        starts = np.flatnonzero(
            text_indices[: len(end_text_indices)] == end_text_indices
        )
        feature_groups.append(
            ([words[starts + offset] for offset in shape], text_indices[starts])
        )

    flat_indices, increments = [], []
    for group_index, (columns, rows) in enumerate(feature_groups):
        slots = (
            (combine_hashes(group_index, *columns) * PRIMARY_HASH_BASE)
            >> (64 - features.hash_bits)
        ).view(np.int64)
        selected = (
            slice(None) if slot_mask is None else np.flatnonzero(slot_mask[slots])
        )
        flat_indices.append(rows[selected] << features.hash_bits | slots[selected])
        increments.append(np.full(len(flat_indices[-1]), 1 / len(columns)))
    distinct, inverse = np.unique(np.concatenate(flat_indices), return_inverse=True)
    rows, slots = np.divmod(distinct, 2**features.hash_bits)
    length_norm = 1 + np.diff(terms.bounds) / features.halving_length
    return (
        rows,
        slots,
        np.minimum(
            np.bincount(inverse, np.concatenate(increments)) / length_norm[rows],
            features.max_value,
        ),
    )


def _train(
    features: FeatureConfig,
    ftrl: FtrlConfig,
    log_odds: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield its non-zero weights, with the intercept stored after the last feature slot."""
    intercept_slot = 2**features.hash_bits
    examples = []
    for batch in split_batches(batches):
        rows, slots, values = _extract_features(batch["text"], features)
        row_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        for label, (start, stop) in zip(
            batch["label"].to_pylist(), pairwise(row_offsets)
        ):
            example_slots = np.append(slots[start:stop], intercept_slot).astype(
                np.int32
            )
            examples.append(
                (
                    example_slots,
                    np.append(values[start:stop], _INTERCEPT_VALUE).astype(np.float16),
                    label,
                )
            )

    weights = ftrl_proximal(examples, intercept_slot + 1, ftrl)
    n_toxic = sum(label for *_, label in examples)
    weights[-1] = (
        _INTERCEPT_VALUE * weights[-1]
        + log_odds
        - _log_odds(n_toxic, len(examples) - n_toxic)
    )
    if examples:
        yield pa.record_batch(
            {
                "slot": np.flatnonzero(weights),
                "weight": weights[weights != 0].astype(np.float64),
            }
        )


def ftrl_proximal(
    examples: list[tuple[np.ndarray, np.ndarray, bool]], n_slots: int, ftrl: FtrlConfig
) -> np.ndarray:
    """Fit logistic regression weights on ``(slots, values, label)`` examples. Slots must be unique per example."""
    z_sums = np.zeros(n_slots, np.float32)
    squared_grad_sums = np.zeros(n_slots, np.float32)

    def compute_weights(z: np.ndarray, squared_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -ftrl.l1, ftrl.l1) - z
        return soft_thresholded / (
            (ftrl.beta + np.sqrt(squared_sum)) / ftrl.alpha + ftrl.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(ftrl.n_epochs):
        for index in rng.permutation(len(examples)):
            slots, values, label = examples[index]
            slots = slots.astype(np.intp)
            values = values.astype(np.float32)
            z, squared_sum = z_sums[slots], squared_grad_sums[slots]
            weights = compute_weights(z, squared_sum)
            gradients = (_logistic(weights @ values) - label) * values
            squared_grad_sums[slots] = new_squared_sum = squared_sum + gradients**2
            z_sums[slots] = (
                z
                + gradients
                - (np.sqrt(new_squared_sum) - np.sqrt(squared_sum))
                / ftrl.alpha
                * weights
            )
    return compute_weights(z_sums, squared_grad_sums)


def _score_batch(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    has_weight = np.zeros(2**model.features.hash_bits, bool)
    has_weight[model.slots] = True
    rows, slots, values = _extract_features(texts, model.features, has_weight)
    weighted_sums = np.bincount(
        rows,
        values * model.weights[np.searchsorted(model.slots, slots)],
        minlength=len(texts),
    )
    return pa.array(_logistic(weighted_sums + model.intercept))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_odds(n_toxic: int, n_clean: int) -> float:
    return math.log((n_toxic + 1) / (n_clean + 1))
