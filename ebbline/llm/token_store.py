"""Store a tokenized corpus as a single stream of token ids in binary files, with random access to any token.

Each task writes one `.dac` file for a range of documents. A file is a sequence of segments of a few
megabytes each. A segment contains its document ids (eight bytes each, little-endian), their token
counts (four bytes each) and then their tokens, encoded with `direct_codes`.

The Parquet table `manifest` lists the segments and their positions in the stream. It is written last
and references only files from successful task attempts, so a lost executor leaves at most an orphaned
file. Tasks access the files through PyArrow, which supports local, HDFS, S3 and GCS paths.
"""

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.direct_codes import DirectAccessCodes, encode
from ebbline.llm.frames import with_exclusive_running_sum
from ebbline.llm.pieces import (
    to_list_array,
    as_numpy,
    null_to_empty,
    broadcast_with_worker_cache,
    split_batches,
)
from ebbline.llm.word_cache import CachingTokenizer
from ebbline.operators.joins import look_up
from ebbline.session import get_fixed_partition_count
from ebbline.sources.folders import Folder, PathLike, checkpoint

_SEGMENT_SCHEMA = "part long, file string, offset long, n_bytes long, n_docs long, n_unnamed long, n_tokens long"
# Positions are matched to segments by an equi-join on buckets of this many tokens.
_TOKENS_PER_READ = 1 << 18


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in a folder accessible to all executors."""

    folder: Folder

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: PathLike,
        end_id: int,
        segment_bytes: int = 4 << 20,
    ) -> None:
        """Tokenize each row's full `text` with a `tokenizers` file, append `end_id` and write in ascending `doc_id` order.

        Null or empty text produces only `end_id`, and special tokens in the text are treated as plain text.
        Rows with a null id come first. Rows with duplicate ids are all stored, ordered by a hash of
        their text. Empty input creates an empty store. Raises `FileExistsError` if a store already exists.
        """
        if (self.folder / "manifest").exists():
            raise FileExistsError(f"{self.folder} already holds a token store")
        get_tokenizer = broadcast_with_worker_cache(
            documents.sparkSession,
            Path(tokenizer_path).read_text(encoding="utf-8"),
            CachingTokenizer,
        )
        uri = self.folder.uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_batches = split_batches(batches, segment_bytes)
            if (first_batch := next(segment_batches, None)) is None:
                return
            tokenizer = get_tokenizer()
            partition_id = TaskContext.get().partitionId()
            file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.dac"
            fs, root = FileSystem.from_uri(uri)
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{file_name}") as file:
                for batch in chain([first_batch], segment_batches):
                    offset, (content, sizes) = file.tell(), _encode_segment(
                        batch["doc_id"], tokenizer.encode(batch["text"]), end_id
                    )
                    file.write(content)
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "part": partition_id,
                                "file": file_name,
                                "offset": offset,
                                **sizes,
                            }
                        ]
                    )

        sort_keys = ["doc_id", F.xxhash64("text")]
        texts = documents.select(
            F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
        )
        segments = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, _SEGMENT_SCHEMA)
        )
        # Checkpoint so the files are written only once: sorting evaluates its input twice.
        manifest_df = with_exclusive_running_sum(
            checkpoint(segments), "start", F.col("n_tokens"), "part", "offset"
        )
        manifest_df.write.parquet(str(self.folder / "manifest"))

    def manifest(self) -> DataFrame:
        """Return one row per segment with its location, sizes and `start`, its token offset in the stream."""
        return self.folder.spark.read.parquet(str(self.folder / "manifest"))

    def documents(self) -> DataFrame:
        """Read every document's `doc_id`, `start` offset in the stream, and token `ids` including the end id."""
        uri = self.folder.uri()

        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
                n_docs = segment["n_docs"]
                with _open_segment(uri, segment) as file:
                    header = file.read_at(12 * n_docs, segment["offset"])
                    token_ids = _open_segment_codes(file, segment).all().view(np.int32)
                doc_ids = pa.array(
                    np.frombuffer(header, "<i8", n_docs),
                    mask=np.arange(n_docs) < segment["n_unnamed"],
                )
                lengths = np.frombuffer(header, "<u4", offset=8 * n_docs).astype(
                    np.int64
                )
                starts = segment["start"] + np.cumsum(lengths) - lengths
                yield pa.record_batch(
                    [doc_ids, starts, to_list_array(token_ids, lengths)],
                    ["doc_id", "start", "ids"],
                )

        manifest_df = self.manifest().repartition(
            get_fixed_partition_count(self.folder.spark)
        )
        return manifest_df.mapInArrow(
            read_segments, "doc_id long, start long, ids array<int>"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the `token_id` at each distinct in-range `position`, opening only the segments that contain one."""
        uri = self.folder.uri()

        def read_tokens(group: pa.Table) -> pa.Table:
            segment = group.slice(0, 1).to_pylist()[0]
            token_positions = as_numpy(group["position"])
            with _open_segment(uri, segment) as file:
                token_ids = _open_segment_codes(file, segment).at(
                    token_positions - segment["start"]
                )
            return pa.table(
                [token_positions, token_ids.view(np.int32)], ["position", "token_id"]
            )

        segment_buckets = F.expr(
            f"explode(sequence(start DIV {_TOKENS_PER_READ}, (start + n_tokens - 1) DIV {_TOKENS_PER_READ}))"
        )
        requested_df = positions.select(F.col("position").cast("long")).distinct()
        requested_df = requested_df.withColumn(
            "stretch", F.expr(f"position DIV {_TOKENS_PER_READ}")
        )
        return (
            look_up(
                requested_df,
                self.manifest().withColumn("stretch", segment_buckets),
                ["stretch"],
                "inner",
            )
            .filter("position >= start AND position < start + n_tokens")
            .groupBy("start")
            .applyInArrow(read_tokens, "position long, token_id int")
        )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of ids as little-endian 32-bit integers, to verify a copy against the store."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(as_numpy(id_list.values).astype("<u4"))
                for id_list in id_lists
            ],
            pa.int64(),
        )

    return F.arrow_udf(compute_checksums, "long")(ids)


def _encode_segment(
    doc_ids: pa.Array, tokens: pa.ListArray, end_id: int
) -> tuple[bytes, dict[str, int]]:
    """Serialize a segment and return its bytes along with its sizes for the manifest."""
    lengths = as_numpy(tokens.value_lengths())
    token_ids = np.insert(as_numpy(tokens.flatten()), np.cumsum(lengths), end_id)
    header = (
        as_numpy(doc_ids.fill_null(0)).astype("<i8").tobytes()
        + (lengths + 1).astype("<u4").tobytes()
    )
    content = header + encode(token_ids)
    sizes = {
        "n_bytes": len(content),
        "n_docs": len(doc_ids),
        "n_unnamed": doc_ids.null_count,
        "n_tokens": len(token_ids),
    }
    return content, sizes


def _open_segment(uri: str, segment: dict) -> pa.NativeFile:
    fs, root = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{root}/{segment['file']}")


def _open_segment_codes(file: pa.NativeFile, segment: dict) -> DirectAccessCodes:
    codes_offset = segment["offset"] + 12 * segment["n_docs"]
    return DirectAccessCodes(
        lambda offset, length: file.read_at(length, codes_offset + offset)
    )
