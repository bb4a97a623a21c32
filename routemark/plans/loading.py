"""Jobs that ingest data from dumps, databases and the delivery feed, and export it as dumps."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    when,
)

from routemark.functions.columns import all_not_null
from routemark.operators.bloom import with_may_match
from routemark.operators.merging import merge_feed, rejected_deliveries
from routemark.operators.skew import skew_join
from routemark.schemas import EVENT_COLUMNS, EVENTS, PRIMARY_KEY, RULES
from routemark.session import (
    ObservedMetrics,
    materialize,
    run_concurrently,
    scratch_space,
)
from routemark.sources.dumps import decode_lines, decode_column, write_dump
from routemark.sources.snapshots import Snapshots

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class LoadResult:
    """Result of a load job: the accepted rows, the rejected rows with their reasons, and the counts."""

    path: str
    counts: dict[str, int]
    table: DataFrame
    quarantine: DataFrame


def load_event_dump(lines: DataFrame, destination: str) -> LoadResult:
    """Load every valid event from the dump ``lines``, and write rejected lines to ``destination/quarantine``.

    Lines that decode to the same row are deduplicated. If rows with the same primary key differ, there is no way to
    tell which is correct, so all are rejected. Each line is counted as loaded, duplicate (``n_repeated``) or rejected.

    A first pass over only the primary keys finds the few duplicate keys. Only their rows are compared and shuffled.
    """
    row = struct(*EVENT_COLUMNS)
    input_metrics = ObservedMetrics(n_lines=lit(1))
    spark = lines.sparkSession
    keyed = lines.withColumns(
        {name: decode_column(EVENTS, name) for name in PRIMARY_KEY}
    )
    duplicate_keys = keyed.groupBy(*PRIMARY_KEY).count().filter("count > 1")
    decoded = decode_lines(
        with_may_match(keyed, duplicate_keys, PRIMARY_KEY).drop(*PRIMARY_KEY), EVENTS
    )
    # Keep the raw line only for rows that may be quarantined.
    decoded = decoded.withColumn(
        "line", when(col("may_match") | all_not_null("reason"), col("line"))
    )
    with scratch_space(spark):
        decoded = materialize(
            input_metrics.watch(
                decoded.withColumn("serial", monotonically_increasing_id())
            ),
            "decoded",
        )
        valid = decoded.filter(col("reason").isNull())
        unique = valid.filter("NOT may_match")
        possible_duplicates = valid.filter("may_match")

        # Partial aggregation reduces any number of duplicates of an event to one row before the shuffle.
        digest = sha2(to_json(row, _TIMESTAMP_OPTIONS), 256)
        grouped = possible_duplicates.withColumn("digest", digest).groupBy(*PRIMARY_KEY)
        deduplicated = grouped.agg(
            any_value(row).alias("row"),
            (F.min("digest") == F.max("digest")).alias("all_agree"),
        )
        deduplicated = materialize(deduplicated, "repeated")
        conflicting_keys = deduplicated.filter("NOT all_agree").select(
            *PRIMARY_KEY, lit("*: conflicting_key").alias("reason")
        )
        conflicts = skew_join(
            possible_duplicates.drop("reason"),
            conflicting_keys,
            PRIMARY_KEY,
            "inner",
            deal_by=["serial"],
        )
        rejected = decoded.filter(all_not_null("reason")).unionByName(conflicts)

        events = unique.select(*EVENT_COLUMNS).union(
            deduplicated.filter("all_agree").select("row.*")
        )
        return _publish_with_quarantine(
            events,
            rejected.select(*lines.columns, "reason"),
            destination,
            input_metrics.totals()["n_lines"],
        )


def load_catalog_dump(lines: DataFrame, destination: str) -> LoadResult:
    """Load every valid line as a rule, with its ``dump_file``. Patterns are validated on use, not on load."""
    decoded = decode_lines(lines, RULES)
    rules = decoded.filter(col("reason").isNull()).select(
        "dump_file", *RULES.fieldNames()
    )
    return _publish_with_quarantine(
        rules,
        decoded.filter(all_not_null("reason")).select(*lines.columns, "reason"),
        destination,
    )


def merge_feed_into_log(
    events: DataFrame, feed: DataFrame, destination: str, trace: bool = False
) -> LoadResult:
    """Upsert the feed into the log and publish the result. With ``trace``, append an ``outcome`` column."""
    merged = merge_feed(events, feed)
    return _publish_with_quarantine(
        merged if trace else merged.drop("outcome"),
        rejected_deliveries(feed),
        destination,
    )


def dump_tables(
    events: DataFrame, rules: DataFrame, destination: str
) -> dict[str, str]:
    """Publish a dump of each table under ``destination``, replacing earlier ones, and return their paths."""
    output = Snapshots(events.sparkSession, destination)
    paths = run_concurrently(
        output.spark,
        lambda: write_dump(events, EVENTS, output / "audit_events"),
        lambda: write_dump(rules, RULES, output / "api_operations"),
    )
    return dict(zip(["audit_events", "api_operations"], paths))


def _publish_with_quarantine(
    accepted: DataFrame,
    rejected: DataFrame,
    destination: str,
    n_lines: int | None = None,
) -> LoadResult:
    """Write the quarantine before the table, so that a published table always has its quarantine.

    Any of the ``n_lines`` input lines that are in neither are counted as duplicates (``n_repeated``).
    """
    output = Snapshots(accepted.sparkSession, destination)
    loaded_metrics = ObservedMetrics(n_loaded=lit(1))
    rejected_metrics = ObservedMetrics(n_rejected=lit(1))
    (output / "quarantine").publish(rejected_metrics.watch(rejected))
    path = output.publish(loaded_metrics.watch(accepted))
    counts = loaded_metrics.totals() | rejected_metrics.totals()
    if n_lines is not None:
        counts["n_repeated"] = n_lines - sum(counts.values())
    output.report(path, counts)
    return LoadResult(
        path,
        counts,
        output.read(accepted.schema),
        (output / "quarantine").read(rejected.schema),
    )
