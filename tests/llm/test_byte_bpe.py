"""Tests for the BPE monoid and its tree reduction, using tiktoken as the reference."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm.bpe_monoid import SPLIT_PATTERN, Encoder, decode_ids, read_ranks
from ebbline.llm.byte_bpe import BytePairCodec
from ebbline.llm.jobs import RANK_FILE, bpe_round_trip
from ebbline.llm.tables import read_corpus, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
)

FRAGMENTS = [*" \n\t\x1c\u0085 　'sta1.=é漢🙂", "  ", "ll", "the", "ing"]
REPEATED_CHAR_RUNS = ["aaaa", "0000", "====", "'''", " \n  "]
texts = st.lists(st.sampled_from(FRAGMENTS + 2 * REPEATED_CHAR_RUNS), max_size=12).map(
    "".join
)


def build_tiktoken_encoder(tokens: list[bytes]):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def library_ids():
    return build_tiktoken_encoder(read_ranks(resolve_tokenizer_path(RANK_FILE)))


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    """Return the tiktoken reference, the default encoder, and an encoder with single-byte leaves."""
    tokens = read_ranks(resolve_tokenizer_path(request.param))
    return (
        build_tiktoken_encoder(tokens),
        Encoder(tokens),
        Encoder(tokens, leaf_chars=1, leaf_bytes=1),
    )


@settings(database=None, deadline=None, max_examples=500)
@given(texts, texts, texts)
def test_join_is_associative_and_matches_tiktoken(encoders, first, second, third):
    reference_encode, *monoid_encoders = encoders
    for encoder in monoid_encoders:
        a, b, c = encoder.encode([first, second, third])
        for joined in (
            encoder.join(encoder.join(a, b), c),
            encoder.join(a, encoder.join(b, c)),
        ):
            assert joined.tolist() == reference_encode(first + second + third)


def test_encode_matches_tiktoken_on_edge_cases_long_runs_and_unicode(encoders):
    reference_encode, default_encoder, _ = encoders
    unicode_text = "a".join(
        map(chr, [*range(0x860), *range(0x2000, 0x20C0), *range(0x3000, 0x3100)])
    )
    for text in [
        *EDGE_CASE_TEXTS[1:],
        prose(1, 5000),
        prose(2, 500).replace(" ", ""),
        "=" * 20_001,
        "漢字" * 900,
        unicode_text,
    ]:
        assert default_encoder.encode([text])[0].tolist() == reference_encode(text)


def test_decode_ids_handles_lists_of_any_length():
    id_lists = [
        [i % 3 for i in range(length)] for length in (0, 1, 255, 256, 257, 70_000, 0)
    ]
    decoded = decode_ids(
        pa.array([b"a", b"\xff", b"cd"]), pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        b"".join([b"a", b"\xff", b"cd"][token_id] for token_id in ids)
        for ids in id_lists
    ]


@pytest.mark.parametrize("span_chars", [1 << 16, 37])
def test_edge_case_rows_round_trip_for_any_span_size(spark, library_ids, span_chars):
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANK_FILE))
    rows = [*make_edge_case_rows(), (200, "a🙂 " * 30_000)]
    encoded_df = codec.encode(
        documents(spark, rows), span_chars, decode=True
    ).withColumn("again", codec.decoded("ids"))
    expected = [
        (doc_id, library_ids(text or ""), *[(text or "").encode()] * 2)
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(encoded_df.collect()) == to_sorted_tuples(expected)
    assert codec.encode(documents(spark, []), span_chars).count() == 0


def test_bpe_round_trip_job_matches_tiktoken(spark, data_sets, library_ids):
    data_dir, expected = data_sets / "sf0.01", []
    for doc_id, text in read_corpus(
        spark, data_dir, "documents", "doc_id", "text"
    ).collect():
        ids = library_ids(text)
        digests = (
            hashlib.sha256(payload.encode()).hexdigest()
            for payload in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_sorted_tuples(
        bpe_round_trip(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)
