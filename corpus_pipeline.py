"""Turn a table of raw documents into packed training sequences: ``python corpus_pipeline.py TABLES DESTINATION``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and processes the full
output of the previous stage. All stages except the last preserve their input columns. Every stage accepts an empty
DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from routemark.llm import decontamination, languages, packing, secret_scan, simhash
from routemark.llm.queries import SEQUENCE_LENGTH, build_checksummed_pieces, read_table
from routemark.session import release, scratch_space, session_builder
from routemark.sources.snapshots import Snapshots


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column.

    Rows are filtered on text alone, so duplicates and rows with a null id or label are kept if their text passes.
    """
    return languages.drop_rejected(docs, languages.fit_language_models(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each SimHash group and one row per duplicate id.

    Null and empty texts are duplicates of each other, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text shares a passage with ``benchmark``, regardless of id. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` by the change in text length.

    No rows are dropped, regardless of id. Rows without secrets are unchanged, including their nulls.
    """
    model = secret_scan.fit_secret_model(secret_scan.generate_labelled_samples(docs))
    n_chars = col("n_chars")
    text_length = zeroifnull(length("text"))
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn("n_chars", n_chars - text_length), model
    )
    return redacted_df.withColumn("n_chars", n_chars + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence. Null or empty text yields a piece with one end token."""
    packed_df = packing.pack_pieces(build_checksummed_pieces(docs), SEQUENCE_LENGTH)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_space(spark) as materialise:
            previous_docs, docs = docs, materialise(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, publish a snapshot with one row per sequence, and print its path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("destination", help="the folder that gets a new snapshot")
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    with scratch_space(spark):
        print(
            Snapshots(spark, args.destination).publish(
                packing.assemble_sequences(run(spark, args.tables))
            )
        )


if __name__ == "__main__":
    main()
