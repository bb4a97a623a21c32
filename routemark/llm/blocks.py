"""Compute corpus-wide aggregates by key and join them back to each block of documents.

A corpus has about as many n-grams or windows as words. As rows they would be many times larger than the text,
and joining their totals back would shuffle them all again. Instead, each block pre-aggregates its keys and sends
packed partial aggregates to hash buckets. Each bucket merges them and replies to each one in its key order.

A block emits each key only once, however frequent it is. A task holds one block, or the distinct keys of one
bucket, at a time, and the number of buckets scales with the corpus.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, monotonically_increasing_id

from routemark.llm.arrays import (
    lengths_to_offsets,
    concat_bytes,
    factorize,
    run_offsets,
    to_binary,
)
from routemark.llm.text import split_batches
from routemark.session import ObservedMetrics, materialize, shuffle_partitions

BLOCK_BYTES = 4 << 20
_BLOCKS_PER_BUCKET = 2
_MIN_KEYS_PER_MERGE = 1 << 20


class KeyedValues(NamedTuple):
    """A block's distinct 64-bit keys, each with a row of integers.

    ``routes`` determine the bucket of each key, and keys are compared only within a bucket. When routes come
    from a second hash, the collision probability per key stays constant as the corpus grows.
    """

    keys: np.ndarray
    routes: np.ndarray
    values: np.ndarray


class GlobalAggregates(NamedTuple):
    """The materialized deltas for all blocks, the sum of the first value, and the count of keys where it is nonzero."""

    answers: DataFrame
    total: int
    n_keys: int


AggregateLookup = Callable[[KeyedValues], np.ndarray]


class TextBlocks:
    """A table with a ``text`` column, materialized as compressed blocks of about ``block_bytes`` of text.

    Materializing pins the assignment of rows to blocks, so every pass and every task retry sees the same rows.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        metrics = ObservedMetrics(n_bytes=col("n_bytes"))
        serialized = metrics.watch(
            docs.mapInArrow(
                partial(_serialize_blocks, block_bytes), "rows binary, n_bytes long"
            )
        )
        self._table = materialize(
            serialized.select(monotonically_increasing_id().alias("block"), "rows"),
            "blocks",
        )
        self._n_tasks = shuffle_partitions(docs.sparkSession)
        buckets_per_task = metrics.totals()["n_bytes"] / (
            _BLOCKS_PER_BUCKET * block_bytes * self._n_tasks
        )
        self._n_buckets = self._n_tasks * max(1, math.ceil(buckets_per_task))

    def total(
        self,
        measure: Callable[[pa.RecordBatch], KeyedValues],
        reducers: Sequence[np.ufunc],
    ) -> GlobalAggregates:
        """Apply ``measure`` to each block and reduce the results by key, with one ufunc per value column."""
        emit_partials = partial(_emit_partial_aggregates, measure, self._n_buckets)
        partials = self._table.mapInArrow(
            emit_partials, "block long, bucket long, keys binary, values binary"
        )
        partitioned = partials.repartitionById(
            self._n_tasks, (col("bucket") % self._n_tasks).cast("int")
        )
        # Emit each partial aggregate twice: once to merge and once to compute deltas. Spark's sorter can spill them.
        duplicated = partitioned.withColumn(
            "visit", explode(array(2 * col("bucket"), 2 * col("bucket") + 1))
        )
        deltas = duplicated.sortWithinPartitions("visit").mapInArrow(
            partial(_reduce_buckets, reducers),
            "block long, bucket long, changes binary, total long, n_keys long",
        )
        deltas = materialize(deltas, "answers")
        total, n_keys = deltas.agg(F.sum("total"), F.sum("n_keys")).first()
        return GlobalAggregates(deltas.drop("total", "n_keys"), total or 0, n_keys or 0)

    def map(
        self,
        compute: Callable[[pa.RecordBatch, list[AggregateLookup]], pa.Table],
        aggregates: Sequence[GlobalAggregates],
        schema: str,
    ) -> DataFrame:
        """Apply ``compute`` to each block, passing one ``AggregateLookup`` per entry in ``aggregates``.

        A lookup takes the block's ``measure`` output and returns the corpus-wide values for those keys.
        """
        deltas = [
            aggregate.answers.withColumn("part", lit(part))
            for part, aggregate in enumerate(aggregates)
        ]
        n_parts = len(aggregates)
        n_buckets = self._n_buckets

        def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            lookups = [
                partial(_apply_deltas, replies, part, n_buckets)
                for part in range(n_parts)
            ]
            return compute(_deserialize_block(block["rows"][0]), lookups)

        cogrouped = self._table.groupBy("block").cogroup(
            reduce(DataFrame.union, deltas).groupBy("block")
        )
        return cogrouped.applyInArrow(process_block, schema)


def reduce_by_key(
    keys: np.ndarray, values: np.ndarray, reducers: Sequence[np.ufunc]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the codes and first indices from ``factorize(keys)``, plus the reduced values for each distinct key."""
    codes, first_indices = factorize(keys)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[first_indices] = False
    reduced = values.take(first_indices, axis=0)
    duplicate_indices = np.flatnonzero(is_duplicate)
    for column, reducer in enumerate(reducers):
        reducer.at(
            reduced[:, column],
            codes[duplicate_indices],
            values[duplicate_indices, column],
        )
    return codes, first_indices, reduced


def _serialize_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for docs in split_batches(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
            writer.write_batch(docs)
        yield pa.record_batch(
            {"rows": [sink.getvalue().to_pybytes()], "n_bytes": [docs["text"].nbytes]}
        )


def _deserialize_block(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        rows.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _emit_partial_aggregates(
    measure: Callable[[pa.RecordBatch], KeyedValues],
    n_buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, rows in zip(batch["block"], batch["rows"]):
            keyed = measure(_deserialize_block(rows))
            buckets, order = _assign_buckets(keyed, n_buckets)
            offsets = run_offsets(buckets[order])
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(offsets) - 1),
                    "bucket": buckets[order[offsets[:-1]]].astype(np.int64),
                    "keys": to_binary(keyed.keys[order], offsets),
                    "values": to_binary(keyed.values.take(order, axis=0), offsets),
                }
            )


def _reduce_buckets(
    reducers: Sequence[np.ufunc], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the deltas between global and per-block values, which are mostly 0 and so compress well.

    The first output row of each bucket also holds the bucket's summary.
    """
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch["visit"].to_numpy()))
    )
    for pass_id, partial_batches in groupby(
        slices, lambda partials: partials["visit"][0].as_py()
    ):
        if pass_id % 2 == 0:
            index, totals = _merge_partial_aggregates(partial_batches, reducers)
            summary = totals[:, 0].sum(), np.count_nonzero(totals[:, 0])
            continue
        for partials in partial_batches:
            keys, values = _open(partials)
            deltas = totals.take(index.get_indexer(keys), axis=0) - values
            deltas = to_binary(
                deltas,
                lengths_to_offsets(
                    pc.binary_length(partials["keys"]).to_numpy() // keys.itemsize
                ),
            )
            summaries = np.zeros((2, len(partials)), np.int64)
            summaries[:, 0], summary = summary, 0
            columns = [partials["block"], partials["bucket"], deltas, *summaries]
            yield pa.record_batch(
                columns, ["block", "bucket", "changes", "total", "n_keys"]
            )


def _merge_partial_aggregates(
    partial_batches: Iterable[pa.RecordBatch], reducers: Sequence[np.ufunc]
) -> tuple[pd.Index, np.ndarray]:
    """Return a bucket's distinct keys and their totals, merging duplicates incrementally to bound memory use."""

    def merge_chunks(
        chunks: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        all_keys, all_values = map(np.concatenate, zip(*chunks))
        _, first_indices, reduced = reduce_by_key(all_keys, all_values, reducers)
        return all_keys[first_indices], reduced

    buffered, n_buffered = [], 0
    for partials in partial_batches:
        buffered.append(_open(partials))
        n_buffered += len(buffered[-1][0])
        if n_buffered > 2 * max(len(buffered[0][0]), _MIN_KEYS_PER_MERGE):
            buffered = [merge_chunks(buffered)]
            n_buffered = len(buffered[0][0])
    keys, totals = merge_chunks(buffered)
    return pd.Index(keys), totals


def _apply_deltas(
    replies: pa.Table, part: int, n_buckets: int, keyed: KeyedValues
) -> np.ndarray:
    deltas = (
        replies.filter(pc.equal(replies["part"], part))
        .sort_by("bucket")["changes"]
        .combine_chunks()
    )
    inverse_order = np.empty(len(keyed.keys), np.intp)
    inverse_order[_assign_buckets(keyed, n_buckets)[1]] = np.arange(len(inverse_order))
    return keyed.values + np.frombuffer(concat_bytes(deltas), np.int64).reshape(
        keyed.values.shape
    ).take(inverse_order, axis=0)


def _assign_buckets(
    keyed: KeyedValues, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's bucket and the order in which the keys are emitted."""
    buckets = (keyed.routes % n_buckets).astype(np.min_scalar_type(n_buckets))
    return buckets, np.argsort(buckets, kind="stable")


def _open(partials: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(concat_bytes(partials["keys"]), np.uint64)
    return keys, np.frombuffer(concat_bytes(partials["values"]), np.int64).reshape(
        len(keys), -1
    )
