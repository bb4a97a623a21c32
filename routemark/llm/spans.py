"""Column expressions over arrays of spans, which are structs with a ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)

_SCAN_CHUNK_SIZE = 128


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` or its lambdas reference it."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a cumulative aggregate, such as a running sum or maximum, over an integer array, starting from 0.

    Appending copies the array, so long arrays are scanned in chunks, each seeded with the preceding chunks' result.
    """

    def scan(
        items: Column, start: Column, func: Callable[[Column, Column], Column]
    ) -> Column:
        return aggregate(
            items,
            array(start),
            lambda acc, item: concat(acc, array(func(element_at(acc, -1), item))),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        chunk_prefixes = scan(
            chunks, lit(0), lambda carry, chunk: aggregate(chunk, carry, combine)
        )
        carries = F.slice(chunk_prefixes, 1, size(chunks))
        return flatten(
            zip_with(
                chunks,
                carries,
                lambda chunk, carry: F.slice(
                    scan(chunk, carry, combine), 2, _SCAN_CHUNK_SIZE
                ),
            )
        )

    return bind(bind(values, split_into_chunks), scan_chunks)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(sorted_spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""

    def merge(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(max_ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            max_ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    def bind_and_merge(spans: Column) -> Column:
        running_max_ends = prefix_scan(
            spans["end"], lambda acc, end: greatest(acc, end)
        )
        return bind(
            spans["start"],
            lambda starts: bind(
                running_max_ends, lambda max_ends: merge(starts, max_ends)
            ),
        )

    return bind(sorted_spans, bind_and_merge)


def total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
