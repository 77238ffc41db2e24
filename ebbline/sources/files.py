"""Distributed I/O for files with names that Spark's writers cannot produce or its readers ignore."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.sources.folders import Folder


def write_files(files: DataFrame, folder: Folder) -> int:
    """Write each row's `content` as UTF-8 to its `path` under `folder` and return the file count.

    Writes run on the executors, and a retried task overwrites the same files. PyArrow supports local,
    HDFS, S3 and GCS paths.
    """
    uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                file_system.create_dir(f"{root}/{path}".rpartition("/")[0])
                with file_system.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["path"])

    return (
        files.select("path", "content")
        .mapInArrow(write_partition, "path string")
        .count()
    )


def read_files(folder: Folder, paths: Sequence[str]) -> DataFrame:
    """Read whole files on the executors, returning their full `path`, `modificationTime` and binary `content`."""
    uri = folder.uri().rstrip("/")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            mtime_ms = file_system.get_file_info(f"{root}/{path}").mtime_ns // 1_000_000
            with file_system.open_input_stream(
                f"{root}/{path}", compression=None
            ) as file:
                yield pa.record_batch(
                    {
                        "path": [f"{uri}/{path}"],
                        "modified": [mtime_ms],
                        "content": [file.read()],
                    }
                )

    paths_df = folder.spark.createDataFrame(pa.table({"path": paths}))
    files = paths_df.mapInArrow(
        read_partition, "path string, modified long, content binary"
    )
    return files.select(
        "path", F.timestamp_millis("modified").alias("modificationTime"), "content"
    )
