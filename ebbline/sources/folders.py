"""Path utilities for Hadoop-compatible file systems, and a session's shared scratch space."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ebbline.session import is_local

PathLike = str | os.PathLike

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A path resolved using a Spark session's Hadoop configuration."""

    spark: SparkSession
    path: PathLike

    def __str__(self) -> str:
        return os.fspath(self.path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{str(self).rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return str(self).rstrip("/").rpartition("/")[2]

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(str(self))

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that treat a path without a scheme as local."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        return (
            self._ends_of(self._file_system.listStatus(self._location), 1)
            if self.exists()
            else []
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths in this folder that match a glob pattern, including hidden ones."""
        escaped = Folder(self.spark, re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", str(self)))
        return self._ends_of(
            self._file_system.globStatus((escaped / pattern)._location),
            pattern.count("/") + 1,
        )

    def _ends_of(self, statuses: object, depth: int) -> list[str]:
        # Join the paths in the JVM to avoid a Py4J round trip per path.
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString(
            "\0"
        )
        return sorted(
            "/".join(path.split("/")[-depth:])
            for path in joined_paths.split("\0")
            if path
        )

    def read_text(self) -> str:
        """Read the small text file at this path."""
        with closing(self._file_system.open(self._location)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file to this path, which must not already exist."""
        with closing(self._file_system.create(self._location, False)) as stream:
            stream.write(text.encode())

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so readers never see a partial write."""
        self._file_system.createNewFile((self / name)._location)

    def move_into(self, parent: Folder) -> None:
        """Move this folder into `parent`, keeping its name."""
        self._file_system.mkdirs(parent._location)
        if not self._file_system.rename(
            self._location, (parent / self._location.getName())._location
        ):
            raise OSError(f"could not move {self} into {parent}")

    def signature(self) -> tuple[str, int, int, int]:
        """Return the path, modification time, file count and size in bytes, for detecting table rewrites."""
        summary = self._file_system.getContentSummary(self._location)
        mtime_ms = self._file_system.getFileStatus(self._location).getModificationTime()
        return str(self), mtime_ms, summary.getFileCount(), summary.getLength()

    def new_scratch(self) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        scratch = self / f"ebbline-{uuid.uuid4().hex}"
        self._file_system.mkdirs(scratch._location)
        self._file_system.deleteOnExit(scratch._location)
        return scratch


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, where it defaults to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not path:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = str(Folder(spark, f"file:{tempfile.gettempdir()}").new_scratch())
    if not checkpoint_dir:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def get_output_folder(spark: SparkSession, out_dir: PathLike | None) -> Folder:
    """Return a job's output folder: `out_dir` if given, otherwise a scratch folder deleted on exit."""
    return (
        get_shared_folder(spark).new_scratch()
        if out_dir is None
        else Folder(spark, out_dir)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
