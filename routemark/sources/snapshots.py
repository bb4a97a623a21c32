"""Versioned output snapshots, stored in a folder on any file system that Spark can write to.

Jobs never overwrite or delete data. Each write goes to a new subfolder and is committed only once Spark
writes its ``_SUCCESS`` marker. As a result, an interrupted job leaves the previous version readable, a job
can read the table that it replaces, and a retry can't mix its rows with those of a failed attempt.
"""

import json
import logging
import uuid
from contextlib import closing
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from routemark.session import resolve_hadoop_path

log = logging.getLogger(__name__)

_VERSION_DIGITS = 10
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Snapshots:
    """Versioned snapshots under ``folder``. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def __truediv__(self, name: str) -> "Snapshots":
        return Snapshots(self.spark, f"{self.folder}/{name}")

    def versions(self) -> dict[int, str]:
        """Return the path of each committed version, oldest first."""
        return self._finished("")

    def versions_from(self, start_version: int) -> dict[int, str]:
        """Return versions from ``start_version`` on, assuming no gaps. Looks up ten at a time to avoid a full listing."""
        paths = {}
        for prefix in count(start_version // 10):
            paths |= self._finished(f"{prefix:0{_VERSION_DIGITS - 1}d}")
            if 10 * prefix + 9 not in paths:
                return {
                    version: path
                    for version, path in paths.items()
                    if version >= start_version
                }

    def path_of(self, version: int) -> str | None:
        """Return the path of ``version``, or None if it is not committed."""
        return self._finished(f"{version:0{_VERSION_DIGITS}d}").get(version)

    def next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def current(self) -> str:
        """Return the path of the latest committed version, which supersedes all earlier ones."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no finished snapshot under {self.folder}")
        return versions[max(versions)]

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        file_format: str = "parquet",
        **options,
    ) -> str:
        """Write ``df`` as ``version``, which defaults to the next version, and return its path."""
        version_number = self.next_version() if version is None else version
        path = f"{self.folder}/v{version_number:0{_VERSION_DIGITS}d}-{uuid.uuid4().hex[:12]}"
        df.write.option(_SUCCESS_MARKER_OPTION, "true").save(
            path, file_format, **options
        )
        return path

    def read(
        self, schema: StructType | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given version of a Parquet table, or the current version by default."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(
            self.current()
            if version is None
            else self._finished(f"{version:0{_VERSION_DIGITS}d}")[version]
        )

    def read_all(self, schema: StructType) -> DataFrame:
        """Read the union of all versions, for a Parquet table that appends one version per batch."""
        return self.spark.read.schema(schema).parquet(*self.versions().values())

    def report(self, path: str, counts: dict[str, int], name: str = "counts") -> None:
        """Log a job's ``counts`` and save them as ``_<name>.json`` in the version folder at ``path``."""
        log.info("%s of %s: %s", name, path, counts)
        write_json_file(self.spark, f"{path}/_{name}.json", counts)

    def _finished(self, version_prefix: str) -> dict[int, str]:
        version_glob = version_prefix + "[0-9]" * (
            _VERSION_DIGITS - len(version_prefix)
        )
        file_system, marker_glob = resolve_hadoop_path(
            self.spark, f"{self.folder}/v{version_glob}-*/_SUCCESS"
        )
        names = [
            marker.getPath().getParent().getName()
            for marker in file_system.globStatus(marker_glob) or []
        ]
        return {
            int(name[1 : 1 + _VERSION_DIGITS]): f"{self.folder}/{name}"
            for name in sorted(names)
        }


def write_json_file(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file. Fails if the file already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content).encode())


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size of a folder in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()
