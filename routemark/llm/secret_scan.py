"""Find and redact secrets using regex patterns and two character-level Markov models.

One model describes random strings and the other ordinary identifiers. A long token is flagged as a secret if it is
much more likely under the first. Training and scanning use only built-in Spark functions, and the scan needs no shuffle.

Only tokens of at least 8 characters are scored. Below that, the models can't distinguish random strings from names
like ``B2B`` or ``H2SO4``, so a shorter secret is detected only as the value of an assignment.
"""

import codecs
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    explode,
    get,
    initcap,
    instr,
    isnotnull,
    left,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from routemark.functions.columns import collection_literal, evaluate_once
from routemark.llm.frames import corpus_steps, sample_training_data
from routemark.llm.spans import bind, merge_spans, prefix_scan
from routemark.llm.text import sanitize_text

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

# Regex patterns for each kind of secret. In an assignment, the value is the secret if it meets the minimum length.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
_HEX_RUN = r"[0-9a-f]{24,}"
_LONG_TOKEN = r"[\w+/-]{8,}"

# Characters allowed in a long token, by class. State 0 is the start state, and these are numbered from 1.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_N_STATES = len(_ALPHABET) + 1
# Weight of the class-level estimate in each transition probability, which allows for words from other languages.
_CLASS_MIXTURE_WEIGHT = 0.4

# Common alphabets for generated keys: hex, base32, base36, base62 and base64.
_KEY_ALPHABETS = [
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
]
# Common source code words, which are underrepresented in a prose corpus.
_CODE_WORDS = """
    abstract access account add address application array async attribute auth buffer build cache callback check
    class client column command config connection content context controller count create current data debug
    default delete directory document element error event exception execute factory field file filter format
    function get handler header http image import index init input instance item json key length library list
    load local lock manager map max message method min model module name network node number object option output
    package parse path process property provider public query queue read request resource response result retry
    schema server service session set size source state status string system table test thread timeout type
    update user utils valid value version view window worker write
""".split()


@dataclass(frozen=True)
class SecretModel:
    """The log2 probability ratio (random over ordinary) of each state transition."""

    log_ratios: list[float]


def generate_labelled_samples(
    docs: DataFrame, max_training_bytes: int = 1 << 19, n_code_names: int = 10_000
) -> DataFrame:
    """Generate synthetic ``(text, is_random)`` training examples for an unlabelled corpus.

    Negative examples are three-word phrases formatted in common identifier styles. They come from a sample of
    ``docs`` (at most ``max_training_bytes`` plus one text) and from common source code words. Each is paired
    with a positive example drawn uniformly from a key alphabet.
    """
    with corpus_steps(docs.sparkSession) as materialize_result:
        sample = sample_training_data(
            docs.select(lit(0).alias("label"), sanitize_text().alias("text")),
            max_training_bytes,
        )
        phrase_pattern = r"(?<![a-z0-9])[a-z]{1,24}+(?:[^a-z0-9]{1,8}+[a-z]{1,24}+){2}"
        prose_phrases = sample.select(
            explode(regexp_extract_all(lower("text"), lit(phrase_pattern), 0)).alias(
                "run"
            )
        )
        code_words = [
            _seeded_choice(collection_literal(_CODE_WORDS, "array<string>"), "id", salt)
            for salt in range(3)
        ]
        code_phrases = docs.sparkSession.range(0, n_code_names, 1, 1).select(
            concat_ws(" ", *code_words)
        )
        phrases = prose_phrases.select(
            regexp_replace("run", "[^a-z]+", " ").alias("phrase")
        ).union(code_phrases)
        examples = stack(
            lit(2),
            _format_identifier(col("phrase")),
            lit(False),
            _random_key(col("phrase")),
            lit(True),
        )
        return materialize_result(
            phrases.select(examples.alias("text", "is_random")), "secret-samples"
        )


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit the model by counting character transitions in ``(text, is_random)`` rows. Only the counts are collected.

    Rows containing a null are ignored, and a character outside the alphabet resets to the start state. With no
    samples, all characters in a class are equally likely.
    """
    transitions = samples.select(
        col("is_random").cast("boolean"),
        explode(_transitions(col("text"))).alias("step"),
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition, _N_STATES)] = count
    prob_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return SecretModel(
        [
            round(math.log2(p_random / p_ordinary), 2)
            for p_random, p_ordinary in prob_pairs
        ]
    )


def randomness_score(token: Column, model: SecretModel) -> Column:
    """Return a token's log-likelihood ratio in bits. It is positive if the random-string model fits better."""
    log_ratios = collection_literal(model.log_ratios, "array<double>")
    return aggregate(
        _transitions(token),
        lit(0.0),
        lambda acc, transition: acc + log_ratios[transition],
    )


def secret_spans(
    text: Column,
    model: SecretModel,
    min_bits: float = 12.0,
    whole_matches: bool = False,
) -> Column:
    """Return a text's secrets as ``(kind, start, end)`` code point spans, sorted by start and then ``KINDS`` order.

    Within each kind, matches are leftmost and non-overlapping. Spans of different kinds may overlap or coincide.
    An assignment's span covers only its value. With ``whole_matches`` it starts at the keyword instead.
    """

    def value_length(match: Column) -> Column:
        return F.length(regexp_extract(match["text"], _ASSIGNMENT, 2))

    def build_spans(kind: str, matches: Column) -> Column:
        def to_sortable_span(match: Column) -> Column:
            is_value_only = kind == ASSIGN and not whole_matches
            start = match["end"] - (
                value_length(match) if is_value_only else F.length(match["text"])
            )
            span = struct(
                lit(kind).alias("kind"), start.alias("start"), match["end"].alias("end")
            )
            return struct(
                start.alias("start"),
                lit(KINDS.index(kind)).alias("rank"),
                span.alias("span"),
            )

        return transform(matches, to_sortable_span)

    def scan(sanitized: Column) -> Column:
        assignments = F.filter(
            _find_matches(sanitized, _ASSIGNMENT),
            lambda match: value_length(match) >= _MIN_VALUE_LENGTH,
        )
        random_tokens = _find_matches(
            sanitized,
            _LONG_TOKEN,
            lambda token: randomness_score(token, model) >= min_bits,
        )
        matches = [
            assignments,
            _find_matches(sanitized, _ACCESS_KEY),
            _find_matches(sanitized, _HEX_RUN),
            random_tokens,
        ]
        return sort_array(concat(*map(build_spans, KINDS, matches)))["span"]

    return bind(sanitize_text(text), scan)


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_bits: float = 12.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``(doc_id, secrets)`` for each row by applying ``secret_spans`` to its full text.

    Null or empty text has no secrets. Ids may be null or duplicated, empty input returns no rows, and other
    columns are ignored.
    """
    return docs.select(
        "doc_id",
        evaluate_once(secret_spans(col("text"), model, min_bits, whole_matches)).alias(
            "secrets"
        ),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_bits: float = 12.0,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each merged secret span in ``text`` with ``placeholder``, preserving all rows, columns and nulls."""
    text = col("text")
    merged = merge_spans(secret_spans(text, model, min_bits))
    redacted = bind(
        merged,
        lambda spans: when(
            size(spans) > 0, _redact_spans(text, spans, placeholder)
        ).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def _find_matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column] = isnotnull
) -> Column:
    """Return the ``text`` and ``end`` offset of each match that satisfies ``predicate``.

    End offsets are cumulative sums of the match and gap lengths.
    """

    def locate_matches(match_texts: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(match_texts))
        ends = prefix_scan(
            zip_with(
                gaps, match_texts, lambda gap, match: F.length(gap) + F.length(match)
            ),
            lambda a, b: a + b,
        )
        matches = zip_with(
            match_texts,
            ends,
            lambda match, end: struct(match.alias("text"), end.alias("end")),
        )
        filtered = F.filter(matches, lambda match: predicate(match["text"]))
        return when(exists(match_texts, predicate), filtered).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each span with ``placeholder``. The text is sliced as UTF-32 for constant-time code point indexing."""

    def slice_between_spans(encoded: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(text))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(encoded, 4 * start + 1, 4 * (end - start)),
        )

    parts = bind(encode(sanitize_text(text), "UTF-32"), slice_between_spans)
    # The decoder strips a leading byte order mark, so prepend an extra one to each part.
    decoded = transform(
        parts, lambda part: decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")
    )
    return array_join(decoded, placeholder)


def _transitions(token: Column) -> Column:
    """Return each character's transition index, which encodes the previous and current states.

    Runs of one character are truncated to two, since separator lines and padding are not evidence of randomness.
    """

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _N_STATES + state,
        )

    characters = regexp_extract_all(
        regexp_replace(token, r"(.)\1++", "$1$1"), lit("(?s)."), 0
    )
    return bind(
        transform(characters, lambda character: instr(lit(_ALPHABET), character)),
        encode_transitions,
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Estimate transition probabilities by mixing add-one smoothed character-level and class-level estimates."""
    classes = [
        [_ALPHABET.index(character) + 1 for character in members]
        for members in _CHAR_CLASSES
    ]
    probabilities = []
    for sources in [[0], *classes]:
        class_counts = [
            1 + sum(counts[source, target] for source in sources for target in targets)
            for targets in classes
        ]
        class_probs = [
            n / sum(class_counts) / len(targets)
            for targets, n in zip(classes, class_counts)
            for _ in targets
        ]
        for source in sources:
            char_counts = [counts[source, target] + 1 for target in range(1, _N_STATES)]
            mixed_probs = [
                (1 - _CLASS_MIXTURE_WEIGHT) * n / sum(char_counts)
                + _CLASS_MIXTURE_WEIGHT * p_class
                for n, p_class in zip(char_counts, class_probs)
            ]
            # A transition to a character outside the alphabet contributes nothing to the score.
            probabilities += [1.0, *mixed_probs]
    return probabilities


def _format_identifier(phrase: Column) -> Column:
    """Format a lowercase phrase as an identifier, path or number, choosing the style by its hash."""
    number = pmod(xxhash64(phrase), lit(10**18)).cast("string")
    pascal_case = translate(initcap(phrase), " ", "")
    camel_case = overlay(pascal_case, left(phrase, lit(1)), 1)
    joined = [translate(phrase, " ", separator) for separator in ("", "_", "-", "/")]
    numbered = [
        concat_ws("_", joined[1], left(number, lit(4))),
        concat(camel_case, left(number, lit(2))),
    ]
    grouped_digits = regexp_replace(number, r"(\d{4})(?=\d)", "$1-")
    styles = [
        *joined,
        *map(upper, joined[:2]),
        pascal_case,
        camel_case,
        *numbered,
        number,
        grouped_digits,
    ]
    return _seeded_choice(array(*styles), phrase, 1)


def _random_key(seed: Column, length: int = 24) -> Column:
    alphabet = _seeded_choice(
        collection_literal(
            [list(letters) for letters in _KEY_ALPHABETS], "array<array<string>>"
        ),
        seed,
        0,
    )
    salts = sequence(lit(2), lit(length + 1))
    return array_join(
        transform(salts, lambda salt: _seeded_choice(alphabet, seed, salt)), ""
    )


def _seeded_choice(options: Column, seed: Column | str, salt: Column | int) -> Column:
    return options[pmod(xxhash64(seed, lit(salt)), size(options)).cast("int")]
