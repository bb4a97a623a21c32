"""A resumable backfill that commits in batches and reports its progress."""

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from routemark.functions.columns import is_labelled
from routemark.operators.backfill import backfill_by_key
from routemark.operators.keys import key_counts
from routemark.operators.labelling import apply_labels
from routemark.operators.matching import Catalog
from routemark.plans.relabel import RelabelResult, relabel
from routemark.schemas import KEY
from routemark.session import ObservedMetrics, materialize, scratch_space
from routemark.sources.snapshots import Snapshots

log = logging.getLogger(__name__)

DEFAULT_BATCHES = 3


def _log_step(step: dict[str, int]) -> None:
    log.info("backfill: %s", step)


def backfill_until_done(
    events: DataFrame,
    catalog: Catalog,
    destination: str,
    batch_size: int | None = None,
    progress: bool = True,
    report: Callable[[dict[str, int]], None] = _log_step,
) -> RelabelResult:
    """Label pending events with their key's smallest matching id, ``batch_size`` keys at a time, until a batch is empty.

    Each batch commits its labels to a journal. The log is rewritten once, at the end, so that cost doesn't
    grow with the number of batches. An interrupted run resumes after the last committed batch. A journal is
    specific to one catalog, and valid for any state of the log. Without a ``batch_size`` the work is split into
    ``DEFAULT_BATCHES`` batches.

    ``report`` receives ``n_updated`` after each batch and, with ``progress``, the counts of labelled
    (``found``) and pending (``not_found``) keys before it.
    """
    if batch_size is not None and batch_size < 1:
        raise ValueError("a batch must hold at least one key")
    output = Snapshots(events.sparkSession, destination)
    journal = output / "journal" / f"run-{output.next_version()}-{catalog.digest()}"
    with scratch_space(events.sparkSession):
        _commit_batches(events, catalog, journal, batch_size, progress, report)
    # The completed journal holds exactly the labels the catalog assigns, and matching on the catalog avoids a shuffle.
    return relabel(events, backfill_by_key, catalog, destination=destination)


def _commit_batches(
    events: DataFrame,
    catalog: Catalog,
    journal: Snapshots,
    batch_size: int | None,
    progress: bool,
    report: Callable[[dict[str, int]], None],
) -> None:
    journal_schema = events.select(*KEY, "op_id").schema
    queue, counts = _build_work_queue(
        events,
        catalog,
        journal.read_all(journal_schema) if journal.versions() else None,
    )
    keys_per_batch = batch_size or math.ceil(len(queue) / DEFAULT_BATCHES)

    batch_id = journal.next_version()
    n_processed = 0
    n_labelled_keys = counts["found"]
    n_updated = None
    while n_updated != 0:
        if progress:
            report(
                {
                    "batch": batch_id,
                    "found": n_labelled_keys,
                    "not_found": counts["not_found"] - n_processed,
                }
            )
        metrics = ObservedMetrics(
            n_keys=lit(1),
            n_updated=col("n_pending"),
            n_first_labels=col("n_labelled") == 0,
        )
        batch_keys = queue.between(n_processed, n_processed + keys_per_batch)
        journal.publish(
            metrics.watch(batch_keys).select(*journal_schema.fieldNames()), batch_id
        )
        totals = metrics.totals()
        n_updated = totals["n_updated"]
        report({"batch": batch_id, "n_updated": n_updated})
        batch_id = batch_id + 1
        n_processed = n_processed + totals["n_keys"]
        n_labelled_keys = n_labelled_keys + totals["n_first_labels"]


class _MaterializedQueue:
    """Sorted rows, materialized once so that any range can be read without a full scan."""

    def __init__(self, sorted_df: DataFrame):
        indexed = sorted_df.withColumns(
            {"block": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
        self._rows = materialize(indexed, "queue")
        self._blocks = sorted(
            self._rows.groupBy("block").agg(F.min("serial"), count("*")).collect()
        )

    def __len__(self) -> int:
        return sum(n_rows for _, _, n_rows in self._blocks)

    def between(self, start: int, stop: int) -> DataFrame:
        return self._rows.filter(
            (col("serial") >= self._serial(start))
            & (col("serial") < self._serial(stop))
        )

    def _serial(self, offset: int) -> int:
        """Return the row id at ``offset``. Ids increase across partitions and are consecutive within each."""
        for _, first_row_id, n_rows in self._blocks:
            if offset < n_rows:
                return first_row_id + offset
            offset -= n_rows
        return 2**63 - 1


def _build_work_queue(
    events: DataFrame, catalog: Catalog, committed: DataFrame | None
) -> tuple[_MaterializedQueue, dict[str, int]]:
    """Return a sorted queue of the keys left to label after ``committed``, each with its label, and the key counts."""
    calls = events.select(*KEY, "op_id", "audit_id", "stage")
    keys = key_counts(
        calls if committed is None else apply_labels(calls, committed)
    ).repartitionByRange(*KEY)
    is_pending = col("n_pending") > 0
    matched = catalog.with_smallest_id(keys, only=is_pending).withColumnRenamed(
        "smallest_id", "op_id"
    )
    metrics = ObservedMetrics(found=col("n_labelled") > 0, not_found=is_pending)
    return (
        _MaterializedQueue(
            metrics.watch(matched).filter(is_labelled()).sortWithinPartitions(*KEY)
        ),
        metrics.totals(),
    )
