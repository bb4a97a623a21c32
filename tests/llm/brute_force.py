"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import math
import re
from collections import Counter
from itertools import combinations, pairwise

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def extract_terms(text):
    return re.findall(r"[^\W_]+", "".join(char.lower()[0] for char in text or ""))


def contiguous_intervals(positions):
    """Return the maximal runs of consecutive integers in a set, as half-open intervals."""
    starts = sorted(positions - {pos + 1 for pos in positions})
    ends = sorted({pos + 1 for pos in positions} - positions)
    return list(zip(starts, ends))


def components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    edges = [pair for pair in combinations(component_ids, 2) if has_edge(*pair)]
    while any(component_ids[left] != component_ids[right] for left, right in edges):
        for left, right in edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def simhash(text, shingle_words=4):
    words = split_lowercase_words(text)
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def repeated_positions(docs, window=13, min_count=2):
    """For each ``(doc_id, text)``, return the word positions covered by an n-gram also found under a smaller ID."""

    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    docs = [
        (math.inf if doc_id is None else doc_id, extract_ngrams(text))
        for doc_id, text in docs
    ]
    counts = Counter(ngram for _, ngrams in docs for ngram in ngrams)
    min_doc_ids = {
        ngram: doc_id
        for doc_id, ngrams in sorted(docs, reverse=True)
        for ngram in ngrams
    }
    starts = [
        [
            i
            for i, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id and counts[ngram] >= min_count
        ]
        for doc_id, ngrams in docs
    ]
    return [
        {start + offset for start in doc_starts for offset in range(window)}
        for doc_starts in starts
    ]


class NgramModel:
    """A Dirichlet-smoothed n-gram language model, implemented directly from the formula."""

    START, END = object(), object()

    def __init__(self, texts, order, prior_weight):
        self.order = order
        self.prior_weight = prior_weight
        self.counts = Counter(
            ngram[i:]
            for text in texts
            for ngram in self.grams(text)
            for i in range(len(ngram))
        )
        self.history_counts = Counter()
        for ngram, count in self.counts.items():
            self.history_counts[ngram[:-1]] += count
        self.vocabulary = {ngram[0] for ngram in self.counts if len(ngram) == 1}

    def grams(self, text):
        tokens = (self.START, *split_lowercase_words(text), self.END)
        return [
            tokens[max(0, stop - self.order) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (
                self.history_counts[()] + len(self.vocabulary) + 1
            )
        prior = self.prior_weight * self.probability(ngram[1:])
        return (self.counts[ngram] + prior) / (
            self.history_counts[ngram[:-1]] + self.prior_weight
        )

    def describe(self, text):
        """Return the token and in-vocabulary counts, unigram and n-gram log10 scores, and training token count."""
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1] in self.vocabulary for ngram in ngrams),
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
            self.history_counts[()],
        )


def overlapping_positions(
    text, item, window=13, min_matches=10, min_item_words=5, min_fuzzy_words=8
):
    """Return the word positions in ``text`` that overlap ``item``, checking every alignment and window."""
    words = extract_terms(text)
    item_words = extract_terms(item)
    positions = set()
    for shift in (
        range(-len(item_words), len(words)) if len(item_words) >= min_item_words else []
    ):
        matches = [
            pos
            for pos, word in enumerate(item_words, shift)
            if 0 <= pos < len(words) and words[pos] == word
        ]
        for start in matches:
            window_matches = [pos for pos in matches if start <= pos < start + window]
            if len(window_matches) >= min(
                min_matches, len(item_words) - (len(item_words) >= min_fuzzy_words)
            ):
                positions.update(range(start, window_matches[-1] + 1))
    return positions


def hash_chain_to_unit_interval(chain):
    """Hash a chain of words to a number between 0 and 1."""
    base = 0xBF58476D1CE4E5B9
    second_multiplier = 0x94D049BB133111EB

    def mix64(value):
        value %= 2**64
        value = (value ^ value >> 30) * base % 2**64
        value = (value ^ value >> 27) * second_multiplier % 2**64
        return value ^ value >> 31

    chain_hash = 2
    for word in chain:
        chain_hash = chain_hash * base + mix64(
            sum(ord(char) * base**i for i, char in enumerate(word, 1))
        )
    return mix64(chain_hash) / 2**64


def spot_signatures(text, anchors, chain_length=2, distance=1, max_gap=16):
    words, signatures = extract_terms(text), set()
    for i, antecedent in enumerate([None, *words]):
        if antecedent is None or antecedent in anchors:
            chain = [word for word in words[i:] if word not in anchors][
                distance - 1 :: distance
            ][:chain_length]
            signatures |= {(antecedent, *chain)} if chain else set()
    signatures = signatures or {" ".join(words)}
    spots = [
        i
        for i in range(1, len(words))
        if words[i - 1] in anchors and words[i] not in anchors
    ]
    signatures |= {
        " ".join(words[start:end])
        for start, end in pairwise([0, *spots, len(words)])
        if end - start > max_gap
    }
    for i in range(len(words)):
        chain = (words[i::distance] + [""] * chain_length)[: chain_length + 1]
        if hash_chain_to_unit_interval(chain) <= 1 - max_gap * len(spots) / len(words):
            signatures.add(("any word", *chain))
    return signatures


def jaccard(left, right):
    return len(left & right) / len(left | right)


def find_secret_spans(text, whole_matches=False):
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = [
        match
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans = [
        ("assign", *match.span(0 if whole_matches else 2)) for match in assignments
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])
