"""Session settings, and the few things that every job asks of its session."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import Any
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Where every partition of a mapping proves to be small, the log's wide rows join it without being sorted.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the call site of every column expression costs more than planning the query does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Patterns are compiled, and repeated URIs folded, once per Arrow batch.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "30000",
}

_folder_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "folders_of_space", default=None
)


def session_builder(app_name: str = "routemark") -> SparkSession.Builder:
    """A builder with the recommended settings. The master and the sizing are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    """How many tasks the deployment wants a shuffle to feed."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(table: DataFrame, n_parts: int = 1) -> bool:
    """Whether Spark sizes ``table``, or each of ``n_parts`` even parts, within its limit for broadcasts."""
    limit = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= limit * n_parts
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the actions inside the block, and then put the earlier values back."""
    earlier = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in earlier.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Hadoop's file system for ``path``, and the path in its terms."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        location,
    )


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder that every executor can reach: under ``spark.checkpoint.dir``, or else under the warehouse."""
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    shared = shared or spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared.rstrip('/')}/routemark/{context.applicationId}/{name}-{uuid.uuid4().hex}"


def materialize(table: DataFrame, name: str) -> DataFrame:
    """Compute ``table`` once into the shared folder, and read it from there.

    This cuts lineage in a way that survives the loss of executors, and it tells the optimizer
    the table's true size. Inside a ``scratch_space``, the table lasts until that ends.
    """
    return _store(table, name, _scoped_scratch_folders.get())


def materialize_split(
    table: DataFrame, name: str, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """``materialize`` in two parts: the rows that meet ``condition``, and the others.

    Each part has its own files, so it is sized and read without the other.
    """
    spark = table.sparkSession
    folder = new_scratch_folder(spark, name)
    # While it has a writer to spare, a task writes both parts without sorting its rows.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        table.withColumn(
            "_part", when(condition, "met").otherwise("rest")
        ).write.parquet(folder, partitionBy="_part")
    if (owner := _scoped_scratch_folders.get()) is not None:
        owner.append(folder)

    def read(path: str) -> DataFrame:
        file_system, location = resolve_hadoop_path(spark, path)
        reader = spark.read.schema(table.schema)
        return (
            reader.parquet(path) if file_system.exists(location) else reader.parquet()
        )

    return read(f"{folder}/_part=met"), read(f"{folder}/_part=rest")


@contextmanager
def scratch_space(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove the tables that are materialized inside the block when it ends.

    The block is given a variant of ``materialize`` for the results that are to outlive it.
    """
    keep = partial(_store, owner=_scoped_scratch_folders.get())
    folders = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield keep
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            _remove_scratch_folder(spark, folder)


def stores_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Run an operator, whose first argument is a table, in a ``scratch_space`` that only its result outlives."""

    @wraps(operator)
    def run(table: DataFrame, *arguments, **options) -> DataFrame:
        with scratch_space(table.sparkSession) as keep:
            return keep(operator(table, *arguments, **options), operator.__name__)

    return run


def release(*tables: DataFrame) -> None:
    """Remove tables that ``materialize`` returned and that nothing will read again. Others are left alone."""
    for table in tables:
        if folder := _folder_by_table.pop(table, None):
            _remove_scratch_folder(table.sparkSession, folder)


def _store(table: DataFrame, name: str, owner: list[str] | None) -> DataFrame:
    folder = new_scratch_folder(table.sparkSession, name)
    table.write.parquet(folder)
    if owner is not None:
        owner.append(folder)
    stored = table.sparkSession.read.schema(table.schema).parquet(folder)
    _folder_by_table[stored] = folder
    return stored


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Only folders that ``_store`` has made come here."""
    file_system, location = resolve_hadoop_path(spark, folder)
    file_system.delete(location, True)


class ObservedMetrics:
    """Totals that are taken while a table is being written, without a pass of their own.

    Each measure is a number or a condition, which counts as 0 or 1. A tally watches one action.
    """

    def __init__(self, **measures: Column):
        self._measures = measures
        self._observation = Observation()

    def watch(self, table: DataFrame) -> DataFrame:
        totals = [
            F.sum(measure.cast("long")).alias(name)
            for name, measure in self._measures.items()
        ]
        return table.observe(self._observation, *totals)

    def totals(self) -> dict[str, int]:
        observed = self._observation.get
        return {name: observed.get(name) or 0 for name in self._measures}


def materialize_counting(
    table: DataFrame, name: str, condition: Column
) -> tuple[DataFrame, int]:
    """``materialize``, and the number of rows that meet ``condition``."""
    tally = ObservedMetrics(n_rows=condition)
    return materialize(tally.watch(table), name), tally.totals()["n_rows"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark actions at once, so that one's last tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [action.result() for action in running]
