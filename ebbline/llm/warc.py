"""Read web archives (WARC, ISO 28500), parsing all record headers first and loading payloads on demand.

Payloads make up nearly all of an archive, and most queries need only headers. `read_warc` therefore
records each payload's location instead of loading it. `with_payloads` later repartitions the rows that
need a payload to the tasks that read the files, so payloads are never shuffled.
"""

import re
from collections.abc import Generator, Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from ebbline.llm.archive_bytes import ArchiveReader
from ebbline.llm.frames import stored
from ebbline.llm.pieces import BATCH_BYTES, as_numpy, slice_by_size
from ebbline.session import get_fixed_partition_count
from ebbline.sources.folders import PathLike

_BLANK_LINE = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_BOUNDARY_PATTERN = re.compile(_BLANK_LINE + _RECORD_START_PATTERN.pattern)
_RECORD_START_BYTES = len(b"WARC/0.18\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/\S+ (\d{3})")
_STATUS_BYTES = 32
_LINE_FOLD_PATTERN = re.compile(rb"\r\n[ \t]+")
_MAX_HEADER_BYTES = 1 << 20
_STRETCH_BYTES = 1 << 17
_RECORDS_PER_BATCH = 2048

# WARC header fields extracted into their own columns, keyed by lowercase field name.
_FIELD_COLUMNS = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-target-uri": "target_uri",
    "warc-date": "date",
    "warc-profile": "profile",
    "warc-truncated": "truncated",
    "warc-payload-digest": "payload_digest",
    "warc-refers-to": "refers_to",
    "warc-refers-to-date": "refers_to_date",
}

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.utf8(),
        "offset": pa.int64(),
        "damage": pa.utf8(),
        "warc_head": pa.utf8(),
        **dict.fromkeys(_FIELD_COLUMNS.values(), pa.utf8()),
        "status": pa.int32(),
        "http_head": pa.utf8(),
        "start": pa.int64(),
        "size": pa.int64(),
    }
)


def read_warc(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read plain or `.gz` WARC files into one row per record, identified by `file` and uncompressed `offset`.

    Each file is streamed by one task. Rows contain the `warc_head` text, `payload_at` for `with_payloads`,
    and `status` and `http_head` if the block is an HTTP response. Otherwise the entire block is the payload.
    Common fields are also extracted as columns, with the values `header` would return: `record_type`, `record_id`,
    `target_uri`, `date`, `profile`, `truncated`, `payload_digest`, `refers_to` and `refers_to_date`.

    Corrupt data never fails the job or drops an intact record. It produces a row with only its location and
    a `damage` code, and reading resumes at the next record start:

    - `bad_head`: the header is unterminated or has no Content-Length.
    - `bad_length`: the block does not match its declared length, or the file ends early.
    - `bad_gzip`: a gzip member is corrupt or truncated.
    - `stray_bytes`: non-whitespace bytes appear between records.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            for records in batched(
                _iter_records(ArchiveReader(uri)), _RECORDS_PER_BATCH
            ):
                yield _to_record_batch(uri, records)

    files_df = (
        spark.read.format("binaryFile").load(str(path)).select("_metadata.file_path")
    )
    payload_location = F.expr("if(damage IS NULL, struct(file, start, size), NULL)")
    records_df = files_df.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))
    return records_df.withColumn("payload_at", payload_location).drop("start", "size")


def with_payloads(df: DataFrame) -> DataFrame:
    """Replace each row's `payload_at` with the full `payload` at that location, preserving nulls.

    Rows are range-partitioned by payload location, so a task scans each file once, and skewed rows
    that reference the same payload are spread across tasks.
    """

    def read_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, archive = None, None
        for batch in batches:
            for row_slice in slice_by_size(
                as_numpy(batch["payload_at"].flatten()[2].fill_null(0)), BATCH_BYTES
            ):
                payloads = []
                for file, start, size in zip(
                    *(
                        field.to_pylist()
                        for field in batch["payload_at"][row_slice].flatten()
                    )
                ):
                    if file not in (None, uri):
                        uri, archive = file, ArchiveReader(file)
                    payloads.append(file and archive.read(start, size))
                yield batch[row_slice].drop_columns("payload_at").append_column(
                    "payload", pa.array(payloads, pa.binary())
                )

    df = stored(df.drop("payload").withColumn("_row", F.monotonically_increasing_id()))
    partitioned_df = df.repartitionByRange(
        get_fixed_partition_count(df.sparkSession), "payload_at", "_row"
    ).drop("_row")
    schema = partitioned_df.drop("payload_at").schema.add("payload", BinaryType())
    return partitioned_df.sortWithinPartitions("payload_at").mapInArrow(
        read_payloads, schema
    )


def header(header_text: Column | str, name: str) -> Column:
    """Return the first non-empty value of the header field `name` (case-insensitive), or null if there is none."""
    return F.get(
        F.regexp_extract_all(
            header_text, F.lit(rf"\r\n(?i:{re.escape(name)}):[ \t]*([^\r]*[^\r \t])")
        ),
        0,
    )


def parse_headers(header_text: Column | str) -> Column:
    """Parse header fields into an array of `name` and `value` structs, preserving their order."""

    def parse_field(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.substring_index(line, ":", 1).alias("name"), value.alias("value")
        )

    return F.transform(
        F.regexp_extract_all(header_text, F.lit(r"\r\n([^:\r]*:[^\r]*)")), parse_field
    )


def _to_record_batch(uri: str, records: Sequence[tuple]) -> pa.RecordBatch:
    """Convert records from one file to a `_RECORD_SCHEMA` batch, decoding and parsing their headers in bulk."""
    offsets, error_codes, warc_headers, statuses, http_headers, starts, sizes = zip(
        *records
    )
    header_texts = _decode_headers(warc_headers)
    http_columns = pa.array(statuses, pa.binary()).cast(pa.int32()), _decode_headers(
        http_headers
    )
    columns = [
        pa.repeat(uri, len(records)),
        offsets,
        error_codes,
        header_texts,
        *_extract_header_fields(header_texts),
        *http_columns,
        starts,
        sizes,
    ]
    return pa.record_batch(columns, schema=_RECORD_SCHEMA)


def _decode_headers(headers: Sequence[bytes | None]) -> pa.Array:
    """Decode headers to text, unfolding lines that start with whitespace and stripping trailing blank lines."""
    joined = b"".join(filter(None, headers))
    if _LINE_FOLD_PATTERN.search(joined):
        headers = [
            raw_header and _LINE_FOLD_PATTERN.sub(b" ", raw_header)
            for raw_header in headers
        ]
    if not joined.isascii():
        headers = [
            raw_header and raw_header.decode(errors="replace").encode()
            for raw_header in headers
        ]
    return pc.ascii_rtrim(pa.array(headers, pa.binary()).cast(pa.utf8()), "\r\n")


def _extract_header_fields(headers: pa.Array) -> Iterator[pa.Array]:
    """Yield one array per field in `_FIELD_COLUMNS`, containing its first non-empty value in each header."""
    lines = pc.split_pattern(headers, "\r")
    line_parts = pc.split_pattern(lines.flatten(), ":", max_splits=1)
    has_colon = as_numpy(line_parts.value_lengths()) == 2
    header_indices = as_numpy(lines.value_parent_indices())[has_colon]
    name_indices = as_numpy(line_parts.offsets)[:-1][has_colon]
    names = pc.ascii_lower(line_parts.values.take(name_indices))
    values = pc.ascii_trim(line_parts.values.take(name_indices + 1), " \t")
    column_indices = as_numpy(
        pc.index_in(names, pa.array(f"\n{name}" for name in _FIELD_COLUMNS)).fill_null(
            -1
        )
    )
    has_value = as_numpy(pc.binary_length(values)) > 0
    for column_index in range(len(_FIELD_COLUMNS)):
        matches = np.flatnonzero(has_value & (column_indices == column_index))
        first_matches = np.full(len(headers), len(values))
        np.minimum.at(first_matches, header_indices[matches], matches)
        yield values.take(pa.array(first_matches, mask=first_matches == len(values)))


def _iter_records(archive: ArchiveReader) -> Iterator[tuple]:
    """Yield (offset, error code, WARC header bytes, status, HTTP header bytes, payload start, payload size) per record."""

    def build_corrupt_record(offset: int, error_code: str) -> tuple:
        return offset, error_code, None, None, None, None, None

    offset, error_reported = 0, False
    while True:
        start = _find_next_record(archive, offset)
        n_skipped = (
            _MAX_HEADER_BYTES
            if start is None
            else min(start - offset, _MAX_HEADER_BYTES)
        )
        if n_skipped and not error_reported and archive.read(offset, n_skipped).strip():
            yield build_corrupt_record(offset, "stray_bytes")
        if start is None:
            break
        warc_header = _read_header(archive, start, start + _MAX_HEADER_BYTES)
        block_start = start + len(warc_header)
        length = _parse_content_length(warc_header)
        if error_reported := length is None or not _is_valid_block(
            archive, block_start, end := block_start + length
        ):
            yield build_corrupt_record(
                start, "bad_head" if length is None else "bad_length"
            )
            offset = start + 1
            continue
        status_match = _HTTP_STATUS_PATTERN.match(
            archive.read(block_start, min(_STATUS_BYTES, end - block_start))
        )
        http_header = (
            (
                _read_header(archive, block_start, end)
                or _read_header(archive, block_start, end + 4)[: end - block_start]
            )
            if status_match
            else b""
        )
        yield _build_record(start, warc_header, status_match, http_header, end)
        offset = yield from _iter_valid_records(archive, end + len(_BLANK_LINE))
    yield from (
        build_corrupt_record(offset, "bad_gzip")
        for offset in dict.fromkeys(archive.breaks)
    )


def _iter_valid_records(
    archive: ArchiveReader, offset: int
) -> Generator[tuple, None, int]:
    """Yield consecutive well-formed records from one buffer, and return the offset where parsing stopped.

    This is the fast path for intact files. Records that look malformed or extend past the buffer are left to the caller.
    """
    buffer = archive.read(offset, _STRETCH_BYTES)
    start = 0
    if not _RECORD_START_PATTERN.match(buffer) or archive.breaks_within(
        offset, offset + len(buffer)
    ):
        return offset
    while (blank_line_offset := buffer.find(_BLANK_LINE, start)) >= 0:
        warc_header = buffer[
            start : (block_start := blank_line_offset + len(_BLANK_LINE))
        ]
        length = _parse_content_length(warc_header)
        if length is None or not _RECORD_BOUNDARY_PATTERN.match(
            buffer, end := block_start + length
        ):
            break
        status_match = _HTTP_STATUS_PATTERN.match(
            buffer, block_start, min(block_start + _STATUS_BYTES, end)
        )
        payload_start = (
            min(buffer.index(_BLANK_LINE, block_start) + len(_BLANK_LINE), end)
            if status_match
            else block_start
        )
        yield _build_record(
            offset + start,
            warc_header,
            status_match,
            buffer[block_start:payload_start],
            offset + end,
        )
        start = end + len(_BLANK_LINE)
    return offset + start


def _build_record(
    start: int,
    warc_header: bytes,
    status_match: re.Match | None,
    http_header: bytes,
    end: int,
) -> tuple:
    payload_start = start + len(warc_header) + len(http_header)
    return (
        start,
        None,
        warc_header,
        status_match and status_match[1],
        status_match and http_header,
        payload_start,
        end - payload_start,
    )


def _parse_content_length(warc_header: bytes) -> int | None:
    """Return the declared block length, or None if it is missing or the header is truncated by the next record."""
    length_match = (
        None
        if _RECORD_START_PATTERN.search(warc_header, 1)
        else _CONTENT_LENGTH_PATTERN.search(warc_header)
    )
    return length_match and int(length_match[1])


def _find_next_record(
    archive: ArchiveReader, offset: int, end: float = float("inf")
) -> int | None:
    while offset is not None and not _RECORD_START_PATTERN.match(
        archive.read(offset, _RECORD_START_BYTES)
    ):
        offset = archive.find(b"WARC/", offset + 1, end)
    return offset


def _read_header(archive: ArchiveReader, start: int, end: int) -> bytes:
    """Read from `start` through the first blank line, or return empty bytes if none is found."""
    blank_line_offset = archive.find(
        _BLANK_LINE, start, min(end, start + _MAX_HEADER_BYTES)
    )
    return (
        b""
        if blank_line_offset is None
        else archive.read(start, blank_line_offset + len(_BLANK_LINE) - start)
    )


def _is_valid_block(archive: ArchiveReader, start: int, end: int) -> bool:
    """Check that a block is intact and followed by a blank line.

    A wrong length can land on a blank line by chance, so unless a record or EOF comes next,
    the block must also contain no record start.
    """
    trailer = archive.read(end, len(_BLANK_LINE) + _RECORD_START_BYTES)
    if not trailer.startswith(_BLANK_LINE) or archive.breaks_within(
        start, end + len(_BLANK_LINE)
    ):
        return False
    is_at_boundary = trailer == _BLANK_LINE or _RECORD_START_PATTERN.match(
        trailer, len(_BLANK_LINE)
    )
    return bool(is_at_boundary) or _find_next_record(archive, start, end) is None
