"""Tests for WARC parsing and revisit resolution. All records are synthetic."""

import gzip
import random
import tracemalloc
from datetime import UTC, datetime

import pytest

from ebbline.llm.archive_bytes import _WINDOW_BYTES, ArchiveReader
from ebbline.llm.jobs import resolved_revisits
from ebbline.llm.revisits import canonicalize_url, resolve_revisits
from ebbline.llm.warc import (
    _iter_records,
    header,
    parse_headers,
    read_warc,
    with_payloads,
)
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(
    record_type: str,
    record_id: str,
    url: str,
    ts: int | None,
    block: bytes,
    *fields: str,
) -> bytes:
    date = (
        "soon"
        if ts is None
        else f"{datetime.fromtimestamp(ts, UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    base_fields = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"warc-target-uri: {url}",
        f"WARC-Date: {date}",
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *base_fields, *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def response(
    record_id,
    url,
    ts,
    *headers: str,
    body: bytes = b"body",
    status: int = 200,
    fields=(),
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode() + body
    return make_warc_record("response", record_id, url, ts, block, *fields)


def revisit(
    record_id, url, ts, *headers: str, fields=(), profile: str = "server-not-modified"
) -> bytes:
    block = (
        "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
        if headers
        else b""
    )
    return make_warc_record(
        "revisit", record_id, url, ts, block, PROFILE + profile, *fields
    )


def make_warc_archive(*records: bytes) -> bytes:
    return b"".join(record + b"\r\n\r\n" for record in records)


def make_gzip_members(*records: bytes) -> list[bytes]:
    return [gzip.compress(make_warc_archive(record), 1) for record in records]


@pytest.fixture
def resolved(spark, tmp_path):
    def resolve_records(records: list[bytes]) -> dict:
        for part in range(3):
            (tmp_path / f"{part}.warc").write_bytes(
                make_warc_archive(*records[part::3])
            )
        rows = resolve_revisits(
            with_conflicting_columns(read_warc(spark, tmp_path))
        ).collect()
        assert len({row.record_id for row in rows}) == len(rows)
        return {row.record_id: row for row in rows}

    return resolve_records


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://WWW.Example.com:80": "example.com/",
        " <https://me@example.com:443/A/b?z=1&utm_source=x&&a=2#top> ": "example.com/A/b?a=2&z=1",
        "http://example.com:443/?": "example.com:443/",
        "ftp://example.com/file": "ftp://example.com/file",
        "https://example.com//a?gclid=1#b?c": "example.com//a",
        "https://example.com?b&a": "example.com/?a&b",
        "not a url?": None,
        "not a url": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonicalize_url("url")).collect()) == cases


def test_splits_records_by_content_length_and_preserves_payload_bytes(spark, tmp_path):
    warc_like_body = b"\xff\xfe\x00\xe2\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    bodies = [b"", warc_like_body, random.Random(1).randbytes(9 << 20)]
    records = [
        response(f"r{n}", "http://é.test/", n, "X-Long: a\r\n\tb", body=body)
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "plain one.warc").write_bytes(make_warc_archive(*records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(make_gzip_members(*records)))
    parsed = (
        with_payloads(read_warc(spark, tmp_path))
        .withColumn("fields", parse_headers("http_head"))
        .collect()
    )
    assert sorted(row.payload for row in parsed) == sorted(bodies * 2)
    assert {(row.status, row.damage, *row.fields[0]) for row in parsed} == {
        (200, None, "X-Long", "a b")
    }


def test_recovers_intact_records_and_reports_corruption(spark, tmp_path):
    bodies = [random.Random(seed).randbytes(300) for seed in range(100)]
    records = [
        response(f"r{i}", "http://a.test/", i, body=body)
        for i, body in enumerate(bodies)
    ]

    def replace_second_record(content: bytes) -> bytes:
        return make_warc_archive(records[0], content, *records[2:])

    def make_bad_length_archive(length: int) -> bytes:
        return replace_second_record(
            b"WARC/1.1\r\nContent-Length: %d\r\n\r\nx" % length
        )

    # Deliberately corrupted files: name -> (content, index of the lost record, expected damage codes).
    members = make_gzip_members(*records)
    files = {
        "huge.warc": (make_bad_length_archive(10**14), 1, {"bad_length"}),
        "long.warc.gz": (
            gzip.compress(make_bad_length_archive(1_000_000)),
            1,
            {"bad_length"},
        ),
        "lucky.warc": (
            make_bad_length_archive(5 + records[2].index(b"\r\n\r\n")),
            1,
            {"bad_length"},
        ),
        "short.warc": (make_bad_length_archive(0), 1, {"bad_length"}),
        "headless.warc": (
            make_warc_archive(records[0])
            + records[1][:30]
            + make_warc_archive(*records[2:]),
            1,
            {"bad_head"},
        ),
        "stray.warc": (
            replace_second_record(b"\xff\x00 WARC/ rubbish"),
            1,
            {"stray_bytes"},
        ),
        "cut.warc": (make_warc_archive(*records)[:-200], 99, {"bad_length"}),
        "cut.warc.gz": (
            gzip.compress(make_warc_archive(*records))[:-200],
            99,
            {"bad_length", "bad_gzip"},
        ),
        "garbled.warc.gz": (
            b"".join([members[0], members[1][:-8], bytes(8), *members[2:]]),
            1,
            {"bad_gzip"},
        ),
        "spliced.warc.gz": (
            b"".join([members[0], members[1][:200], *members[2:]]),
            1,
            {"bad_gzip"},
        ),
    }
    for name, (content, *_) in files.items():
        (tmp_path / name).write_bytes(content)
    rows = with_payloads(read_warc(spark, tmp_path)).collect()
    for name, (_, lost_index, damage_codes) in files.items():
        file_rows = sorted(
            (row for row in rows if row.file.endswith(f"/{name}")),
            key=lambda row: row.offset,
        )
        assert [row.payload for row in file_rows if not row.damage] == bodies[
            :lost_index
        ] + bodies[lost_index + 1 :], name
        assert {row.damage for row in file_rows} == {None, *damage_codes}, name


def test_batched_parsing_matches_per_record_parsing(tmp_path, monkeypatch):
    rng = random.Random(4)
    blocks = [
        b"",
        b"HTTP/1.1 200",
        b"HTTP/1.1 200\r\nA: b\r\n",
        b"HTTP/1.1 200\r\n\r\nbody",
        b"\r\n\r\nWARC/1.1\r\n",
    ]
    for trial in range(150):
        records = [
            make_warc_record(
                "response", f"r{n}", "http://a.test/", n, rng.choice(blocks)
            )
            for n in range(12)
        ]
        path = tmp_path / ("file.warc.gz" if trial % 2 else "file.warc")
        content = bytearray(
            b"".join(make_gzip_members(*records))
            if trial % 2
            else make_warc_archive(*records)
        )
        # Deliberately corrupt the file at up to two offsets.
        for offset in rng.sample(range(len(content)), trial % 3):
            content[offset : offset + rng.randrange(40)] = rng.choice(
                [b"", b"\r\n\r\n", b"WARC/1.0\r\n", b"7"]
            )
        path.write_bytes(content)
        results = []
        for size in (0, 500, 1 << 17):
            monkeypatch.setattr("ebbline.llm.warc._STRETCH_BYTES", size)
            results.append(list(_iter_records(ArchiveReader(path.as_uri()))))
        assert results[0] and results[0] == results[1] == results[2]


def test_header_lookup_is_case_insensitive_and_returns_first_non_empty_value(
    spark, tmp_path
):
    fields = [
        "WARC-Refers-To: \t",
        "warc-refers-to:  first one \t",
        "WARC-Refers-To: next",
        "WARC-Profile: a\r\n b",
    ]
    (tmp_path / "file.warc").write_bytes(
        make_warc_archive(make_warc_record("metadata", "r", "", 0, b"", *fields))
    )
    columns = (
        "record_type",
        "target_uri",
        "truncated",
        "profile",
        "refers_to",
        header("warc_head", "WARC-Refers-To"),
    )
    assert read_warc(spark, tmp_path).select(*columns).first() == (
        "metadata",
        None,
        None,
        "a b",
        *["first one"] * 2,
    )


def test_malformed_headers_do_not_affect_adjacent_records(spark, tmp_path):
    # Deliberately malformed fields mixed with valid ones.
    cases = {
        b"WARC-Refers-To: a:b": "a:b",
        b"WARC-Refers-To: \xff\xc3\xa9": "\ufffdé",
        b"WARC-Refers-To:\r\n\tfolded": "folded",
        b"WARC-Refers-To: up to\rhere": "up to",
        b"Other: x\rWARC-Refers-To: no line": None,
        b"WARC-Refers-To": None,
        b"WARC-Refers-To : spaced": None,
    }
    records = (
        b"WARC/1.1\r\n%s\r\nContent-Length: 0\r\n\r\n" % field for field in cases
    )
    (tmp_path / "file.warc").write_bytes(make_warc_archive(*records))
    assert [
        row.refers_to for row in read_warc(spark, tmp_path).orderBy("offset").collect()
    ] == list(cases.values())


def test_sequential_reads_do_not_copy_buffer(tmp_path):
    size, step = 4 * _WINDOW_BYTES, 1 << 16
    (tmp_path / "file.gz").write_bytes(gzip.compress(bytes(size), 1))
    reader = ArchiveReader((tmp_path / "file.gz").as_uri())
    tracemalloc.start()
    try:
        assert (
            sum(len(reader.read(start, step)) for start in range(0, size, step)) == size
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * _WINDOW_BYTES


def test_reports_corruption_after_record_larger_than_buffer(tmp_path, monkeypatch):
    for name, size in (("_WINDOW_BYTES", 100), ("_PIECE_BYTES", 30)):
        monkeypatch.setattr(f"ebbline.llm.archive_bytes.{name}", size)
    (valid_member,) = make_gzip_members(
        response("long", "http://a.test/", 1, body=bytes(50_000))
    )
    # Deliberately corrupt the file by appending a truncated gzip member.
    (tmp_path / "file.gz").write_bytes(valid_member + valid_member[:5])
    assert [
        damage
        for _, damage, *_ in _iter_records(
            ArchiveReader((tmp_path / "file.gz").as_uri())
        )
    ] == [None, "bad_gzip"]


def test_rereads_bytes_evicted_from_buffer(tmp_path, monkeypatch):
    for name, size in (
        ("_WINDOW_BYTES", 100),
        ("_PIECE_BYTES", 30),
        ("_READ_BYTES", 7),
    ):
        monkeypatch.setattr(f"ebbline.llm.archive_bytes.{name}", size)
    rng = random.Random(2)
    content = bytes(rng.choices(b"aaaaaabc", k=3000))
    (tmp_path / "file.gz").write_bytes(
        gzip.compress(content[:1000]) + gzip.compress(content[1000:])
    )
    reader = ArchiveReader((tmp_path / "file.gz").as_uri())
    for start, size in ((rng.randrange(3100), rng.randrange(400)) for _ in range(200)):
        expected_offset = content.find(b"cbc", start, start + size)
        assert reader.find(b"cbc", start, start + size) == (
            None if expected_offset < 0 else expected_offset
        )
        assert (
            reader.read(start, size) == content[start : start + size]
            and not reader.breaks
        )


def test_recovers_gzip_members_after_truncated_member(tmp_path, monkeypatch):
    monkeypatch.setattr("ebbline.llm.archive_bytes._READ_BYTES", 16)
    truncated = gzip.compress(random.Random(3).randbytes(5000))[:100]
    (tmp_path / "file.gz").write_bytes(
        truncated + gzip.compress(b"one " * 9) + gzip.compress(b"two " * 9)
    )
    reader = ArchiveReader((tmp_path / "file.gz").as_uri())
    assert reader.read(0, 10_000)[reader.breaks[0] :] == b"one " * 9 + b"two " * 9


def test_job_writes_index_and_warns_about_corruption(spark, tmp_path, out, caplog):
    url = "http://a.test/"
    warc_path = tmp_path / "crawl.warc"
    warc_path.write_bytes(
        make_warc_archive(
            response("full", url, 1, "ETag: x"),
            b"rubbish",
            revisit("again", url, 2, "ETag: x"),
        )
    )
    assert resolved_revisits(spark, warc_path, out.path).select(
        "record_id", "payload"
    ).collect() == [("again", b"body")]
    assert "damaged in 1 places" in caplog.text


def test_validators_determine_revisit_outcome(resolved):
    url = "http://a.test/"
    weak_etag_url = "http://weak.test/"
    original = response(
        "full",
        url,
        10,
        'ETag: "1"',
        "Last-Modified: Monday",
        fields=["WARC-Payload-Digest: sha1:AB"],
    )
    cases = {
        revisit(
            "same tag", "HTTPS://www.A.test#x", 20, 'etag: "1"', "Last-Modified: Friday"
        ): "resolved",
        revisit("weak tag", url, 20, 'ETag: W/"1"'): "resolved",
        revisit("same date", url, 9000, "Last-Modified: Monday"): "resolved",
        revisit(
            "same digest", url, 20, fields=["WARC-Payload-Digest: sha1:ab"]
        ): "resolved",
        revisit("other tag", url, 20, 'ETag: "2"', "Last-Modified: Monday"): "mismatch",
        revisit("other date", url, 20, "Last-Modified: Friday"): "mismatch",
        revisit(
            "other digest",
            url,
            20,
            'ETag: "1"',
            fields=["WARC-Payload-Digest: sha1:CD"],
        ): "mismatch",
        revisit(
            "other record", url, 20, 'ETag: "1"', fields=["WARC-Refers-To: lost"]
        ): "mismatch",
        revisit("strong for weak", weak_etag_url, 20, 'ETag: "1"'): "mismatch",
        revisit("bare", url, 20): "unverified",
        revisit("same instant", url, 10, 'ETag: "1"'): "no_response",
        revisit("other url", url + "b", 20, 'ETag: "1"'): "no_response",
        revisit("no url", "", 20, 'ETag: "1"'): "no_response",
        revisit("no date", url, None, 'ETag: "1"'): "no_response",
    }
    ignored = [
        b"",
        b"\xff not a record",
        response("missing", url, 11, status=404),
        response("truncated", url, 12, fields=["WARC-Truncated: length"]),
        response("cut off", url, 13)[:-2],
        response("nowhere", "", 13, 'ETag: "1"'),
        revisit("same bytes", url, 14, profile="identical-payload-digest"),
    ]
    rows_by_id = resolved(
        [
            original,
            original,
            response("weak", weak_etag_url, 10, 'ETag: W/"1"'),
            *cases,
            *cases,
            *ignored,
        ]
    )
    record_ids = (
        record.split(b"Record-ID: ")[1].split(b"\r")[0].decode() for record in cases
    )
    assert {record_id: row.outcome for record_id, row in rows_by_id.items()} == dict(
        zip(record_ids, cases.values())
    )
    assert all(
        row.payload == (b"body" if row.outcome == "resolved" else None)
        for row in rows_by_id.values()
    )


def test_merges_only_allowed_headers(resolved):
    url = "http://a.test/"
    headers = [
        'ETag: "1"',
        "Content-Length: 0",
        "Vary: A",
        "vary: B",
        "Link: x",
        "Link: y",
    ]
    original = response("full", url, 1, *headers, body=b"")
    revisit_record = revisit(
        "again",
        url,
        2,
        'ETag: "1"',
        "Content-Length: 9",
        "VARY: C",
        "Expires: never",
        "Connection: close",
    )
    row = resolved([original, revisit_record])["again"]
    merged = [f"{name}: {value}" for name, value in row.http_headers]
    assert merged == [
        "Content-Length: 0",
        "Link: x",
        "Link: y",
        'ETag: "1"',
        "VARY: C",
        "Expires: never",
    ]
    assert row.payload == b""


def test_latest_prior_response_matches_brute_force(resolved, as_if_huge):
    rng = random.Random(1)
    urls = [f"http://{host}.test/" for host in "aaaabcdef"]
    captures = [
        (rng.randrange(-60, 200) * 600, f"{n:04d}", rng.choice(urls))
        for n in range(600)
    ]
    responses, revisits = captures[:90], captures[90:]
    records = [
        response(record_id, url, ts, "ETag: x", body=record_id.encode())
        for ts, record_id, url in responses
    ]
    rows_by_id = resolved(
        records
        + [revisit(record_id, url, ts, "ETag: x") for ts, record_id, url in revisits]
    )
    expected = [
        (
            record_id,
            max(
                (
                    capture
                    for capture in responses
                    if capture[2] == url and capture[0] < ts
                ),
                default=(0, None),
            )[1],
        )
        for ts, record_id, url in revisits
    ]
    assert (
        to_sorted_tuples(
            (record_id, row.payload and row.payload.decode())
            for record_id, row in rows_by_id.items()
        )
        == expected
    )


def test_empty_input_returns_no_rows(resolved):
    assert resolved([]) == {}
