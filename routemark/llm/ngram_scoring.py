"""Score texts with a word n-gram model represented as a weighted backoff automaton.

The model is smoothed with a Dirichlet prior (MacKay and Peto, 1995). For a history ``h``, where ``h'`` is ``h``
without its first word,

    P(w | h) = (count(h w) + prior_weight * P(w | h')) / (count(h) + prior_weight),

down to add-one smoothed unigrams with an extra class for out-of-vocabulary words. Each history seen in training is
a state, and each n-gram is an arc. A state's failure arc leads to ``h'`` and has weight
``prior_weight / (count(h) + prior_weight)``.

The model is not pruned, so the automaton is larger than the corpus and is never materialized in full. Because its
weights depend only on counts, each block of documents looks up the counts of its own n-grams and compiles only the
states and arcs reachable from its texts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from routemark.llm.arrays import combine_hashes, mix_hashes, factorize
from routemark.llm.blocks import BLOCK_BYTES, AggregateLookup, TextBlocks, KeyedValues
from routemark.llm.frames import corpus_steps
from routemark.llm.text import factorize_words, split_words, sanitize_text

_END_TOKEN = 0
_ROOT, _START = 0, 1
_LANE_LENGTH = 128
_RESULT_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, unigram_score double, score double"


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    prior_weight: float = 500.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each text's log10 probability under a model trained on the rows where ``is_training`` is true.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The output columns are
    ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``unigram_score`` (from unigram
    probabilities only), ``score`` and ``train_tokens``. To train on one corpus and score another, pass their union.

    A null or empty text consists of just the end token. Duplicate rows are counted and scored separately, ids may be
    null or duplicated, and a null ``is_training`` is treated as false. Without training rows every score is 0. Empty
    input returns no rows, and other columns are ignored. N-grams are identified by 64-bit hashes.
    """
    if order < 2 or prior_weight <= 0:
        raise ValueError(
            "the order must be at least 2, and the prior's weight positive"
        )
    train_flag = coalesce(is_training, lit(False)).alias("is_training")
    with corpus_steps(docs.sparkSession) as materialize_result:
        blocks = TextBlocks(
            docs.select(
                col("doc_id").cast("long"), train_flag, sanitize_text().alias("text")
            ),
            block_bytes,
        )
        ngram_counts = [
            blocks.total(partial(_count_ngrams, length), [np.add])
            for length in range(1, order + 1)
        ]
        train_tokens = ngram_counts[0].total
        vocabulary_size = ngram_counts[0].n_keys
        scores = blocks.map(
            partial(_score_block, train_tokens + vocabulary_size + 1, prior_weight),
            ngram_counts,
            _RESULT_SCHEMA,
        )
        return materialize_result(
            scores.withColumn("train_tokens", lit(train_tokens).cast("long")), "scores"
        )


class _Ngrams(NamedTuple):
    """A block's distinct n-grams of one length, with their counts in its training rows.

    ``histories`` and ``suffixes`` hold the ids of the (n-1)-grams without the last and first token, respectively.
    """

    counted: KeyedValues
    last_tokens: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray


class _TokenStream:
    """A block flattened into token ids. The end token doubles as the start token, so the stream begins with one."""

    def __init__(self, docs: pa.RecordBatch):
        words = split_words(pc.ascii_lower(docs["text"]))
        word_ids, hashes = factorize_words(words.values)
        word_offsets = words.offsets.to_numpy().astype(np.int64)
        self.stream = np.insert(word_ids + 1, word_offsets, _END_TOKEN)
        self.hashes = np.insert(hashes, _END_TOKEN, 0)
        self.lengths = np.diff(word_offsets) + 1
        self._starts = word_offsets[:-1] + np.arange(1, len(word_offsets))
        is_training = docs["is_training"].to_numpy(zero_copy_only=False)
        self._is_training = np.insert(np.repeat(is_training, self.lengths), 0, False)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts)

    def ngrams(self) -> Iterator[_Ngrams]:
        """Yield the n-grams of length 1, 2 and so on. End tokens may appear only first or last in an n-gram."""
        vocabulary_size = len(self.hashes)
        ends = np.arange(len(self.stream))
        id_by_position = self.stream.astype(np.int64)
        hashes = self.hashes
        zeros = np.zeros(vocabulary_size, np.int64)
        yield _Ngrams(
            self._counted(hashes, id_by_position, ends),
            np.arange(vocabulary_size),
            zeros,
            zeros,
        )
        ends = ends[1:]
        while True:
            ngram_ids, first_indices = factorize(
                id_by_position[ends - 1] * vocabulary_size + self.stream[ends]
            )
            distinct_ends = ends[first_indices]
            last_tokens = self.stream[distinct_ends]
            histories = id_by_position[distinct_ends - 1]
            hashes = mix_hashes(
                combine_hashes(0, hashes[histories], self.hashes[last_tokens])
            )
            yield _Ngrams(
                self._counted(hashes, ngram_ids, ends),
                last_tokens,
                histories,
                id_by_position[distinct_ends],
            )
            id_by_position[ends] = ngram_ids
            ends = ends[self.stream[ends] != _END_TOKEN] + 1

    def _counted(
        self, hashes: np.ndarray, ngram_ids: np.ndarray, ends: np.ndarray
    ) -> KeyedValues:
        counts = np.bincount(ngram_ids[self._is_training[ends]], minlength=len(hashes))
        return KeyedValues(hashes, hashes, counts[:, np.newaxis])


class _Automaton:
    """The part of the backoff automaton reachable from one block, with log10 weights.

    State 0 is the root, followed by the n-grams shorter than the model order. State 1 is therefore the end token,
    which is the start state for each text.
    """

    def __init__(
        self,
        tokens: _TokenStream,
        answers: list[AggregateLookup],
        unigram_mass: int,
        prior_weight: float,
    ):
        self._order = len(answers)
        self._n_tokens = len(tokens.hashes)
        ngrams_by_order = tokens.ngrams()
        counts = answers[0](next(ngrams_by_order).counted)[:, 0]
        probabilities = (counts + 1) / unigram_mass
        targets = np.where(counts > 0, _START + np.arange(len(counts)), _ROOT)
        self.is_known = counts > 0
        self.unigram_weights = np.log10(probabilities)

        arcs = [(np.arange(len(counts)), targets, self.unigram_weights)]
        failure_arcs = [(np.array([_ROOT]), np.zeros(1))]
        state_offset = _START
        suffix_states = np.full(len(counts), _ROOT)
        for length, (lookup_counts, ngrams) in enumerate(
            zip(answers[1:], ngrams_by_order), start=2
        ):
            denominators = counts + prior_weight
            failure_arcs.append((suffix_states, np.log10(prior_weight / denominators)))
            sources = state_offset + ngrams.histories
            suffix_states = state_offset + ngrams.suffixes
            state_offset += len(counts)

            counts = lookup_counts(ngrams.counted)[:, 0]
            probabilities = (
                counts + prior_weight * probabilities[ngrams.suffixes]
            ) / denominators[ngrams.histories]
            is_arc = counts > 0
            is_state = (
                is_arc & (ngrams.last_tokens != _END_TOKEN) & (length < self._order)
            )
            targets = np.where(
                is_state,
                state_offset + np.arange(len(counts)),
                targets[ngrams.suffixes],
            )
            arc_keys = self._label(sources[is_arc], ngrams.last_tokens[is_arc])
            arcs.append((arc_keys, targets[is_arc], np.log10(probabilities[is_arc])))

        arc_keys, self._arc_targets, self._arc_weights = map(np.concatenate, zip(*arcs))
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )
        self._arcs = pd.Index(arc_keys)

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Run the automaton over the stream and return each token's log10 probability.

        The stream is split into lanes for vectorized traversal. A state depends only on the last ``order - 1``
        tokens, so overlapping each lane with the previous one by that many tokens recovers its initial state.
        """
        overlap = self._order - 1
        n_lanes = -(-len(stream) // _LANE_LENGTH)
        padded = np.pad(
            stream,
            (overlap, n_lanes * _LANE_LENGTH - len(stream)),
            constant_values=_END_TOKEN,
        )
        states = np.full(n_lanes, _ROOT)
        weights = np.empty((overlap + _LANE_LENGTH, n_lanes))
        for step in range(len(weights)):
            states, weights[step] = self._advance(
                states, padded[step::_LANE_LENGTH][:n_lanes]
            )
        return weights[overlap:].T.ravel()[: len(stream)]

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, following failure arcs until an arc matches. The root matches every token."""
        weights = np.zeros(len(states))
        arcs = self._arcs.get_indexer(self._label(states, tokens))
        while len(unmatched := np.flatnonzero(arcs < 0)):
            weights[unmatched] += self._failure_weights[states[unmatched]]
            states[unmatched] = self._failure_targets[states[unmatched]]
            arcs[unmatched] = self._arcs.get_indexer(
                self._label(states[unmatched], tokens[unmatched])
            )
        return self._arc_targets[arcs], weights + self._arc_weights[arcs]

    def _label(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states * self._n_tokens + tokens


def _count_ngrams(length: int, docs: pa.RecordBatch) -> KeyedValues:
    return next(islice(_TokenStream(docs).ngrams(), length - 1, None)).counted


def _score_block(
    unigram_mass: int,
    prior_weight: float,
    docs: pa.RecordBatch,
    answers: list[AggregateLookup],
) -> pa.Table:
    tokens = _TokenStream(docs)
    automaton = _Automaton(tokens, answers, unigram_mass, prior_weight)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "is_training": docs["is_training"],
            "n_tokens": tokens.lengths,
            "n_known": tokens.per_text(
                automaton.is_known[tokens.stream].astype(np.int64)
            ),
            "unigram_score": tokens.per_text(automaton.unigram_weights[tokens.stream]),
            "score": tokens.per_text(automaton.traverse(tokens.stream)),
        }
    )
