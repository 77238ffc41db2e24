"""Utilities for processing Arrow text batches inside tasks, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
_SLICE_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES`, unless the session already sets a limit.

    Several copies of each batch are held off-heap. A text larger than the limit is not split. Jobs call
    this at startup; operators never modify the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is at most `max_size`."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // max_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about `target_bytes` bytes without splitting any text.

    Unused memory is released after each slice, since Arrow would otherwise retain its peak in long-lived workers.
    """
    for row_slice in slice_by_size(as_numpy(pc.binary_length(texts)), target_bytes):
        yield row_slice
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` bytes in its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], target_bytes)
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to size-bounded batches of whole texts, with nulls replaced by empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[row_slice])
            for texts in batches
            for row_slice in iter_text_slices(texts)
        )

    return F.arrow_udf(apply, result_type)(null_to_empty(text))


def broadcast_with_worker_cache[Data, Built](
    spark: SparkSession, data: Data, build: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast plain data and return a getter for tasks that computes and caches `build(data)` once per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded words or lines of a batch of texts, so per-segment work runs once per distinct segment.

    Attributes:
        distinct: The dictionary of unique segments.
        ids: For each segment in order, its index in `distinct`.
        rows: For each segment in order, the row index of its text.
    """

    distinct: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, lists: pa.ListArray) -> TextSegments:
        """Build segments from one list of strings per text, dropping empty strings."""
        encoded = lists.flatten().dictionary_encode()
        row_indices = np.repeat(np.arange(len(lists)), as_numpy(lists.value_lengths()))
        segments = cls(
            encoded.dictionary, as_numpy(encoded.indices), row_indices, len(lists)
        )
        return segments.only(pc.not_equal(segments.distinct, ""))

    @classmethod
    def words(cls, texts: pa.Array) -> TextSegments:
        """Split texts into words, as defined by `WORD_PATTERN`."""
        return cls.of(pc.ascii_split_whitespace(texts))

    def only(self, dictionary_mask: pa.BooleanArray) -> TextSegments:
        """Filter segments using a boolean mask over `distinct`."""
        mask = as_numpy(dictionary_mask)[self.ids]
        return (
            self
            if mask.all()
            else TextSegments(
                self.distinct, self.ids[mask], self.rows[mask], self.n_texts
            )
        )

    def refined(self, replacements: pa.ListArray) -> TextSegments:
        """Replace each segment with the subsegments listed for its entry in `distinct`."""
        subsegments = TextSegments.of(replacements)
        lengths = subsegments.counts()
        ids = to_list_array(subsegments.ids, lengths).take(self.ids).flatten()
        return TextSegments(
            subsegments.distinct,
            as_numpy(ids),
            np.repeat(self.rows, lengths[self.ids]),
            self.n_texts,
        )

    def counts(self) -> np.ndarray:
        """Return the number of segments in each text."""
        return np.diff(np.searchsorted(self.rows, np.arange(self.n_texts + 1)))

    def total(self, values: pa.Array) -> np.ndarray:
        """Sum `values` over each text's segments, given one integer or boolean per entry in `distinct`."""
        return np.diff(
            lengths_to_offsets(as_numpy(values)[self.ids])[
                lengths_to_offsets(self.counts())
            ]
        )

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start positions of all segment n-grams that lie within a single text."""
        end_rows = self.rows[ngram_size - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)
