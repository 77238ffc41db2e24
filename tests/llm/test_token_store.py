"""Round-trip tests for directly addressable codes and the token store."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbline.llm.direct_codes import DirectAccessCodes, find_optimal_widths, encode
from ebbline.llm.jobs import TOKENIZER_FILE, token_files
from ebbline.llm.tables import read_corpus, resolve_tokenizer_path
from ebbline.llm.token_store import TokenStore
from ebbline.llm.word_cache import CachingTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
)


def load_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library_ids():
    return load_reference_encoder(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def caching():
    return CachingTokenizer(
        resolve_tokenizer_path(TOKENIZER_FILE).read_text(encoding="utf-8")
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**32 - 1))
    ),
    st.integers(1, 40),
)
def test_codes_round_trip(values, repeats):
    ids = np.array(values * repeats, np.uint32)
    data = encode(ids)
    codes = DirectAccessCodes(lambda offset, length: data[offset : offset + length])
    assert codes.all().tolist() == ids.tolist()
    assert codes.at(np.arange(len(ids))[::-1]).tolist() == ids[::-1].tolist()


def test_encoding_is_compact_and_token_lookup_reads_few_bytes():
    ids = np.random.default_rng(1).zipf(1.2, 300_000) % 50_000
    data, read_sizes = encode(ids), []
    codes = DirectAccessCodes(
        lambda offset, length: read_sizes.append(length)
        or data[offset : offset + length]
    )
    assert len(find_optimal_widths(ids)) > 1 and len(data) < 1.3 * len(ids)
    for position in (0, 511, 512, 123_456, int(ids.argmax()), len(ids) - 1):
        read_sizes.clear()
        assert codes.at(np.array([position])) == ids[position]
        assert sum(read_sizes) <= 72 * len(find_optimal_widths(ids))
    with pytest.raises(IndexError):
        codes.at(np.array([len(ids)]))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("  \n\t\x1c\x7f\u0085  —　'sta1.é漢🙂", max_size=12), max_size=5)
)
def test_caching_tokenizer_matches_reference(caching, library_ids, texts):
    assert caching.encode(pa.array(texts, pa.string())).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS[1:]
    actual = CachingTokenizer(
        resolve_tokenizer_path(name).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    assert actual.to_pylist() == list(map(load_reference_encoder(name), texts))


def test_stores_edge_case_rows_in_order_and_supports_random_access(
    spark, out, library_ids
):
    rows = [*make_edge_case_rows(), *((1000 - i, prose(i)) for i in range(100))]
    store = TokenStore(out / "with space")
    store.write(
        documents(spark, rows),
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=50_256,
        segment_bytes=5000,
    )
    actual = sorted(store.documents().collect(), key=lambda row: row.start)
    expected = [(doc_id, [*library_ids(text), 50_256]) for doc_id, text in rows]
    assert to_sorted_tuples(row[::2] for row in actual) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) for row in actual), initial=0)
    )[:-1]
    assert store.manifest().count() > 10

    tokens = [token for row in actual for token in row.ids]
    valid_positions = [*range(0, len(tokens), 97), len(tokens) - 1, 0]
    positions_df = spark.createDataFrame(
        [(position,) for position in [*valid_positions, -1, len(tokens), None]],
        "position long",
    )
    assert to_sorted_tuples(store.tokens_at(positions_df).collect()) == [
        (position, tokens[position]) for position in sorted({*valid_positions})
    ]
    with pytest.raises(FileExistsError):
        store.write(
            documents(spark, rows), resolve_tokenizer_path(TOKENIZER_FILE), end_id=0
        )


def test_empty_input_creates_empty_store(spark, out):
    store = TokenStore(out)
    store.write(documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILE), end_id=0)
    assert (
        store.documents().count()
        == store.tokens_at(spark.range(3).toDF("position")).count()
        == 0
    )


def test_job_matches_reference_tokenizer(spark, data_sets, library_ids):
    tables_dir = data_sets / "sf0.01"
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_corpus(spark, tables_dir, "documents", "doc_id", "text").collect()
    ):
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_sorted_tuples(token_files(spark, tables_dir).collect()) == expected
