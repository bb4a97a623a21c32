"""Shared helpers for reading query inputs and running labelling jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routemark.operators.matching import Catalog
from routemark.plans.relabel import relabel
from routemark.session import new_scratch_folder
from routemark.sources.tables import Tables


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["audit_events"]


def read_catalog(
    spark: SparkSession, data_dir: str, table: str = "api_operations"
) -> Catalog:
    return Catalog(Tables(spark, data_dir)[table])


def read_log_and_catalog(
    spark: SparkSession, data_dir: str, table: str = "api_operations"
) -> tuple[DataFrame, Catalog]:
    return read_log(spark, data_dir), read_catalog(spark, data_dir, table)


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that match a rule, labelled with their best match regardless of any stored label."""
    return read_catalog(spark, data_dir).by_winner(read_log(spark, data_dir))


def relabel_with_trace(
    events: DataFrame, update_fn: Callable[..., DataFrame], *args
) -> DataFrame:
    """Run ``relabel`` into a new scratch directory, and return the snapshot with its trace columns."""
    destination = new_scratch_folder(events.sparkSession, "log")
    return relabel(
        events, update_fn, *args, destination=destination, trace=True
    ).snapshot
