"""Language identification using one interpolated Kneser-Ney character model per language.

Text is normalized to lowercase letters and combining marks, with each run of other characters replaced by a space.
"""

import math
import unicodedata
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from routemark.functions.columns import evaluate_once
from routemark.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    factorize,
    concat_ranges,
)
from routemark.llm.frames import corpus_steps, sample_training_data
from routemark.llm.text import lowercase_code_points, map_texts, sanitize_text

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
# Unigrams back off to a uniform distribution over roughly the number of Unicode letters.
_ALPHABET_SIZE = 2**17
_N_FOLDS = 5
# Text length at which sampling noise and topic contribute equally to the variance of the cross-entropy.
_NOISE_LENGTH_SCALE = 200
_MODEL_SCHEMA = (
    "lang string, gram_keys binary, gram_shares binary, context_keys binary, context_shares binary, "
    "usual_entropy double, excesses array<double>"
)
_PREDICTION_SCHEMA = (
    "struct<lang: string, confidence: double, cross_entropy: double, rejected: boolean>"
)


class HashTable(NamedTuple):
    """A lookup table of numeric values keyed by sorted 64-bit hashes."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class CharacterModel(NamedTuple):
    """``P(c | h) = grams[h c] + contexts[h] * P(c | h without its first character)``, for all lengths of ``h``."""

    grams: HashTable
    contexts: HashTable


@dataclass(frozen=True)
class LanguageModels:
    """Languages in ascending order, each with its model and baseline (median) cross-entropy on held-out text."""

    order: int
    languages: list[str]
    models: list[CharacterModel]
    usual_entropies: np.ndarray
    max_excess: float


def fit_language_models(
    labelled: DataFrame,
    order: int = 5,
    max_training_bytes: int = 8 << 20,
    false_rejection_rate: float = 0.001,
    min_excess: float = 1.0,
) -> LanguageModels:
    """Fit one model per ``lang`` on a sample of the ``text`` column.

    The sample is limited to ``max_training_bytes`` plus one text per language. This also bounds model size, since
    each character adds at most ``order`` n-grams. Rows with a null label or no letters are ignored, and duplicate
    rows count once.

    The rejection threshold is calibrated by cross-validation. A text's excess entropy is its bits per character
    above the median for its language, scaled down for short texts. The threshold is the ``1 - false_rejection_rate``
    quantile of the held-out excesses, with a floor of ``min_excess``. A language with only one training text never
    rejects.
    """
    examples = labelled.select(
        col("lang").cast("string").alias("label"), sanitize_text().alias("text")
    )
    with corpus_steps(labelled.sparkSession):
        sample = sample_training_data(
            examples.filter(col("text").rlike(r"\p{L}")), max_training_bytes
        )
        by_language = sample.withColumn("draw", xxhash64("text")).groupBy("label")
        model_rows = sorted(
            by_language.applyInArrow(
                lambda group: _fit_language(group, order), _MODEL_SCHEMA
            ).collect()
        )

    def deserialize_table(keys: bytes, weights: bytes) -> HashTable:
        return HashTable(
            np.frombuffer(keys, np.uint64), np.frombuffer(weights, np.float32)
        )

    excesses = [excess for row in model_rows for excess in row.excesses] or [min_excess]
    return LanguageModels(
        order,
        [row.lang for row in model_rows],
        [
            CharacterModel(deserialize_table(*row[1:3]), deserialize_table(*row[3:5]))
            for row in model_rows
        ],
        np.array([row.usual_entropy for row in model_rows]),
        max(
            min_excess, np.quantile(excesses, 1 - false_rejection_rate, method="higher")
        ),
    )


def predict_language(text: Column | str, models: LanguageModels) -> Column:
    """Return a struct of ``lang``, ``confidence``, ``cross_entropy`` and ``rejected``; see ``identify_languages``."""
    return map_texts(partial(_predict_batch, models), text, _PREDICTION_SCHEMA)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``(doc_id, lang, confidence, cross_entropy, rejected)`` for each row, based only on its full text.

    ``lang`` is the language with the lowest cross-entropy in bits per character, with ties broken by ascending name.
    ``confidence`` is its posterior probability. A text is ``rejected`` if even the best language is a poor fit.

    Texts that are null or have no letters are labelled ``und`` with confidence 0 and rejected. If no models were
    fitted, all other texts are also ``und`` but are not rejected. Ids may be null or duplicated, empty input returns
    no rows, and other columns are ignored.
    """
    return docs.select(
        "doc_id", evaluate_once(predict_language("text", models)).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, preserving all columns."""
    return docs.filter(~predict_language("text", models)["rejected"])


class _CharNgrams:
    """The highest-order n-gram ending at each character in a batch of texts. Texts are left-padded with spaces."""

    def __init__(self, texts: pa.Array, order: int):
        code_points, offsets = lowercase_code_points(
            texts, lambda char: unicodedata.category(char)[0] in "LM"
        )
        keep_mask = code_points != 0
        keep_mask[1:] |= code_points[:-1] != 0
        self.order = order
        self.lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        stops = concat_ranges(
            self.starts + (order - 1) * np.arange(1, len(texts) + 1) + 1, self.lengths
        )
        padded = np.full(
            len(stops) + (order - 1) * len(texts), _SPACE_CODE_POINT, np.uint32
        )
        padded[stops - 1] = np.maximum(code_points[keep_mask], _SPACE_CODE_POINT)
        self.hash = RollingHash(padded)
        self.numbers, first_indices = factorize(self.hash(stops - order, stops))
        self.distinct_stops = stops[first_indices]


def _fit_character_model(ngrams: _CharNgrams) -> CharacterModel:
    """Fit a Kneser-Ney model, using raw counts for the highest order and continuation counts for lower orders."""
    stops, counts = ngrams.distinct_stops, np.bincount(ngrams.numbers)
    ngram_parts, context_parts = [], []
    for length in range(ngrams.order, 0, -1):
        n_singletons, n_doubletons = (
            np.count_nonzero(counts == frequency) + 1 for frequency in (1, 2)
        )
        discount = n_singletons / (n_singletons + 2 * n_doubletons)
        context_keys, context_ids = np.unique(
            ngrams.hash(stops - length, stops - 1), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        ngram_parts.append(
            (
                ngrams.hash(stops - length, stops),
                (counts - discount) / totals[context_ids],
            )
        )
        context_parts.append(
            (context_keys, discount * np.bincount(context_ids) / totals)
        )
        _, first_indices, counts = np.unique(
            ngrams.hash(stops - length + 1, stops),
            return_index=True,
            return_counts=True,
        )
        stops = stops[first_indices]

    def build_table(parts: list[tuple[np.ndarray, np.ndarray]]) -> HashTable:
        keys, weights = map(np.concatenate, zip(*parts))
        sort_order = np.argsort(keys)
        return HashTable(keys[sort_order], weights[sort_order].astype(np.float32))

    return CharacterModel(build_table(ngram_parts), build_table(context_parts))


def _cross_entropies(ngrams: _CharNgrams, models: list[CharacterModel]) -> np.ndarray:
    """Return bits per character as an ``(n_texts, n_models)`` matrix. Every text must contain a letter."""
    stops = ngrams.distinct_stops
    starts = stops - np.arange(1, ngrams.order + 1)[:, np.newaxis]
    ngram_keys, ngram_ids_by_order = np.unique(
        ngrams.hash(starts, stops), return_inverse=True
    )
    context_keys, context_ids_by_order = np.unique(
        ngrams.hash(starts, stops - 1), return_inverse=True
    )
    columns = []
    for model in models:
        discounted_probs = model.grams.get(ngram_keys, 0.0)
        backoff_weights = model.contexts.get(context_keys, 1.0)
        probabilities = np.full(len(stops), 1 / _ALPHABET_SIZE)
        for ngram_ids, context_ids in zip(ngram_ids_by_order, context_ids_by_order):
            probabilities = (
                discounted_probs[ngram_ids]
                + backoff_weights[context_ids] * probabilities
            )
        columns.append(
            np.add.reduceat(-np.log2(probabilities)[ngrams.numbers], ngrams.starts)
            / ngrams.lengths
        )
    return np.column_stack(columns)


def _normalized_excess_entropy(
    entropies: np.ndarray, baseline: np.ndarray | float, lengths: np.ndarray
) -> np.ndarray:
    return (entropies - baseline) / np.sqrt(1 + _NOISE_LENGTH_SCALE / lengths)


def _fit_language(examples: pa.Table, order: int) -> pa.Table:
    texts = examples.sort_by("draw")["text"].combine_chunks()
    baseline, excesses = math.inf, np.empty(0)
    if len(texts) > 1:
        folds = np.arange(len(texts)) % _N_FOLDS
        entropies = np.empty(len(texts))
        lengths = np.empty(len(texts))
        for is_held_out in (folds == fold for fold in np.unique(folds)):
            held_out = _CharNgrams(texts.filter(is_held_out), order)
            train = _CharNgrams(texts.filter(~is_held_out), order)
            entropies[is_held_out] = _cross_entropies(
                held_out, [_fit_character_model(train)]
            )[:, 0]
            lengths[is_held_out] = held_out.lengths
        baseline = np.median(entropies)
        excesses = _normalized_excess_entropy(entropies, baseline, lengths)
    ngrams, contexts = _fit_character_model(_CharNgrams(texts, order))
    return pa.table(
        {
            "lang": examples["label"][:1],
            "gram_keys": [ngrams.keys.tobytes()],
            "gram_shares": [ngrams.values.tobytes()],
            "context_keys": [contexts.keys.tobytes()],
            "context_shares": [contexts.values.tobytes()],
            "usual_entropy": [baseline],
            "excesses": [excesses],
        }
    )


def _predict_batch(models: LanguageModels, texts: pa.Array) -> pa.Array:
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()])
    is_scored = has_letter & bool(models.languages)
    lang_ids = np.full(len(texts), len(models.languages))
    rejected = ~has_letter
    confidence = np.zeros(len(texts))
    min_entropy = np.zeros(len(texts))
    if is_scored.any():
        ngrams = _CharNgrams(texts.filter(is_scored), models.order)
        entropies = _cross_entropies(ngrams, models.models)
        lang_ids[is_scored], min_entropy[is_scored] = entropies.argmin(
            axis=1
        ), entropies.min(axis=1)
        confidence[is_scored] = 1 / np.exp2(
            (min_entropy[is_scored] - entropies.T) * ngrams.lengths
        ).sum(axis=0)
        excesses = _normalized_excess_entropy(
            min_entropy[is_scored],
            models.usual_entropies[lang_ids[is_scored]],
            ngrams.lengths,
        )
        rejected[is_scored] = excesses > models.max_excess
    labels = pc.take([*models.languages, UNDETERMINED], lang_ids)
    columns = [labels, confidence, pa.array(min_entropy, mask=~is_scored), rejected]
    return pa.StructArray.from_arrays(
        columns, ["lang", "confidence", "cross_entropy", "rejected"]
    )
