"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion".split(),
    "fi": "kä lä ssa ta ki yy nen ö vat ksi ään uo ja".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ще".split(),
}
COMMON_WORDS = ("the", "of", "and", "is")

# Column names used internally by the operators, which may collide with input columns.
CLASHING_COLUMNS = """
    all block bucket cell component_id context count draw fingerprint held_out id ids is_training item item_id label
    length offset owner piece place point print root row score secrets seed sequence_id signatures size start verdict
""".split() + ["with.dot"]


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        rng.choice(COMMON_WORDS) if lang == "en" and rng.random() < 0.25 else word
        for word in words
    )


def replace_words(text, positions, replacement="changed"):
    return " ".join(
        replacement if i in positions else word for i, word in enumerate(text.split())
    )


LONG_TEXT = generate_text("long", 200_000)

# Covers nulls, blank texts, a very long text, a duplicate row, duplicate IDs and IDs near the int64 limits.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "ÄÖ İß \U0001f600\0 é no\xa0break 中文 <|endoftext|> ^ 12,5"),
    (6, LONG_TEXT),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (8, generate_text(8, 30)),
    (8, generate_text("tie", 30)),
    (None, generate_text("nameless", 30)),
    (None, generate_text(7, 40)),
    (None, None),
    (-(2**63), generate_text("least", 20)),
    (2**63 - 2, generate_text("least", 20) + " more"),
]


def make_documents_df(spark, rows, n_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding every column in ``CLASHING_COLUMNS``."""
    doc_ids, texts = zip(*rows) if rows else ((), ())
    df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        )
    )
    return df.repartition(n_partitions).select(
        "*", *[lit("extra").alias(name) for name in CLASHING_COLUMNS]
    )


def collect_ids_and_texts(df):
    """Collect sorted ``(doc_id, text)`` pairs from a filter's output, asserting that other columns are preserved."""
    assert df.columns[: 2 + len(CLASHING_COLUMNS)] == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
    ]
    rows = df.collect()
    assert all(set(row[2 : 2 + len(CLASHING_COLUMNS)]) == {"extra"} for row in rows)
    return sorted_tuples(row[:2] for row in rows)


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
