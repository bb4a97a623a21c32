"""Streaming export of newly assigned labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from routemark.functions.columns import all_not_null, is_pending
from routemark.operators.export import KEYS_PER_STATEMENT, update_statements
from routemark.operators.keys import label_mapping, prune_to_keys
from routemark.operators.matching import Catalog
from routemark.schemas import EVENTS, KEY
from routemark.session import materialize, scratch_space
from routemark.sources.scripts import write_script
from routemark.sources.snapshots import Snapshots
from routemark.streaming.distinct import deduplicate_stream
from routemark.streaming.sinks import Target, append_batch

_MAPPING_SCHEMA = StructType([EVENTS[name] for name in (*KEY, "op_id")])
_N_BUCKETS = 4096


def start_label_export(
    feed: DataFrame,
    catalog: Catalog,
    stored_df: DataFrame,
    target: Target,
    chunk_size: int = KEYS_PER_STATEMENT,
) -> StreamingQuery:
    """Write update statements for each pending key's best match, once per key, skipping labels already in ``stored_df``.

    ``stored_df`` is the log or its label mapping. It is read once into a mapping sorted by hash bucket, so each
    micro-batch reads only the buckets that contain its keys. Every batch adds a version to ``destination/script``.
    """
    output = Snapshots(feed.sparkSession, target.destination)
    bucket = pmod(F.hash(*KEY), lit(_N_BUCKETS))
    with scratch_space(output.spark) as materialize_result:
        unsorted = materialize(
            label_mapping(stored_df).select(
                *_MAPPING_SCHEMA.names, bucket.alias("bucket")
            ),
            "stored-labels",
        )
        mapping = materialize_result(unsorted.orderBy("bucket"), "stored-labels")

    def write_batch(new_keys: DataFrame, batch_id: int) -> None:
        batch_labels = materialize(
            catalog.by_winner(materialize(new_keys, "new-keys")), "learned"
        )
        buckets = [row[0] for row in batch_labels.select(bucket).distinct().collect()]
        existing_labels = prune_to_keys(
            mapping.filter(f"bucket IN ({', '.join(map(str, [-1, *buckets]))})"),
            batch_labels,
        )
        append_batch(
            output,
            batch_labels.join(existing_labels, _MAPPING_SCHEMA.names, "left_anti"),
            batch_id,
        )
        if not (output / "script").path_of(batch_id):
            write_script(
                update_statements(output.read(_MAPPING_SCHEMA, batch_id), chunk_size),
                output / "script",
                batch_id,
            )

    return target.start(
        deduplicate_stream(feed.filter(is_pending() & all_not_null(*KEY)).select(*KEY)),
        write_batch,
    )


def read_exported(spark: SparkSession, destination: str) -> DataFrame:
    """Read all ``(request_uri, verb, op_id)`` rows exported so far."""
    return Snapshots(spark, destination).read_all(_MAPPING_SCHEMA)
