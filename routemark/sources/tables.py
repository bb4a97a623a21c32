"""Read Parquet tables from a folder using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from routemark import schemas

BYTES_PER_BATCH = 256 * 2**30

TABLE_SCHEMAS = {
    "audit_events": schemas.EVENTS,
    "origin_events": schemas.EVENTS,
    "audit_feed": schemas.FEED,
    "api_operations": schemas.RULES,
    "api_operations_next": schemas.RULES,
    "api_operations_draft": schemas.RULES,
    "event_dump": schemas.DUMP_LINES,
    "catalog_dump": schemas.DUMP_LINES,
    "update_script": schemas.SCRIPT_LINES,
    "label_requests": schemas.LABEL_REQUESTS,
}


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that splits a backlog into bounded micro-batches, limiting the work lost on interruption."""
    return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)


@dataclass(frozen=True)
class Tables:
    """``tables[name]`` reads ``<folder>/<name>.parquet``, which can be a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream. The path is a glob because the file source rejects a single-file path."""
        return (
            file_stream(self.spark)
            .schema(TABLE_SCHEMAS[name])
            .parquet(f"{self.folder}/{{{name}.parquet}}")
        )
