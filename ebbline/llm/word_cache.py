"""Tokenize texts with a word-level cache to avoid re-encoding repeated words."""

import json
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from ebbline.llm.pieces import (
    to_list_array,
    as_numpy,
    map_texts,
    lengths_to_offsets,
    broadcast_with_worker_cache,
)

ID_LIST_TYPE = pa.list_(pa.int32())

_EncodeFn = Callable[[pa.Array], pa.ListArray]

_MAX_CACHE_BYTES = 6 << 20
_WORDS_PER_CALL = 200

# For each byte, whether it starts a character that is guaranteed not to be whitespace.
_WORD_START_TABLE = bytes(
    byte > ord(" ") and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)


class WordCache:
    """Encodes texts word by word and caches each word's token ids.

    The byte-level BPE pre-tokenizer always splits at a space that precedes a word and at the end of
    a run of letters, so texts are split at those boundaries. Once full, the cache stops adding entries
    and never evicts, since the words seen first are mostly the frequent ones.
    """

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array, encode_words: _EncodeFn) -> pa.ListArray:
        """Return one list of token ids per text. Only cache misses are passed to `encode_words`."""
        text_offsets = lengths_to_offsets(as_numpy(pc.binary_length(texts)))
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & np.frombuffer(
            data[1:].tobytes().translate(_WORD_START_TABLE), bool
        )
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        encoded = self._look_up(words.dictionary, encode_words).take(words.indices)
        return concat_lists_by_offsets(
            encoded, np.searchsorted(word_offsets, text_offsets)
        )

    def _look_up(self, words: pa.Array, encode_words: _EncodeFn) -> pa.ListArray:
        indices = as_numpy(pc.index_in(words, self._words).fill_null(-1)).copy()
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        token_ids = pa.concat_arrays([self._ids, encode_words(uncached_words)])
        if self._words.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                token_ids,
            )
        return token_ids.take(indices)


class CachingTokenizer:
    """Produces the same ids as the `tokenizers` library does for full texts, without special tokens.

    For plain byte-level BPE, the library encodes each distinct word once. Any other tokenizer bypasses
    the cache and encodes the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return one list of token ids per text."""
        return (
            self._encode_each(texts)
            if self._token_bytes is None
            else self._cache.encode(texts, self._encode_words)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        has_leading_space = as_numpy(
            pc.match_substring_regex(words, r"^ [\pL\pN\pP\pS]")
        )
        return encode_by_mask(
            words, has_leading_space, self._encode_joined, self._encode_each
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._library_ids, texts.to_pylist()), ID_LIST_TYPE)

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated batches, then split the ids back into words by byte offset."""
        joined = pc.binary_join(
            to_list_array(words, np.bincount(np.arange(len(words)) // _WORDS_PER_CALL)),
            "",
        )
        token_ids = np.fromiter(
            chain.from_iterable(map(self._library_ids, joined.to_pylist())), np.int32
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]),
            lengths_to_offsets(as_numpy(pc.binary_length(words))),
        )
        return to_list_array(token_ids, np.diff(offsets))

    def _library_ids(self, text: str) -> list[int]:
        """Encode a single text. A batch size of one keeps the library on the task's own thread."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def make_token_counter(
    spark: SparkSession, tokenizer_path: Path
) -> Callable[[Column], Column]:
    """Return a column function that counts the tokens in each full text, using the given tokenizer file."""
    get_tokenizer = broadcast_with_worker_cache(
        spark, tokenizer_path.read_text(encoding="utf-8"), CachingTokenizer
    )
    return lambda text: map_texts(
        text, lambda texts: get_tokenizer().encode(texts).value_lengths(), "int"
    )


def concat_lists_by_offsets(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def encode_by_mask(
    values: pa.Array, mask: np.ndarray, if_true: _EncodeFn, if_false: _EncodeFn
) -> pa.ListArray:
    """Encode values with `if_true` where `mask` is set and with `if_false` elsewhere, preserving their order."""
    encoded = pa.concat_arrays(
        [if_true(values.filter(mask)), if_false(values.filter(~mask))]
    )
    return encoded.take(
        np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    return lengths
