"""Distributed byte-level BPE, implemented as a tree reduction over the monoid in `bpe_monoid`.

Typical texts are encoded within a single task, with no shuffle. Very long texts are split at arbitrary
positions into spans that are encoded across the cluster, and a final reduction combines their token ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.bpe_monoid import Encoder, decode_ids, read_ranks, tree_reduce
from ebbline.llm.pieces import (
    to_list_array,
    as_numpy,
    map_texts,
    null_to_empty,
    broadcast_with_worker_cache,
    slice_by_size,
)
from ebbline.session import get_fixed_partition_count
from ebbline.sources.folders import PathLike

_MAX_IDS_PER_BATCH = 1 << 20
_RESULT_SCHEMA = "ids array<int>, decoded binary"


class _Vocabulary:
    """Per-worker encoder and token lookup table for decoding."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.encoder = Encoder(tokens)
        self.table = pa.array(tokens, pa.binary())

    def result(self, encoded: list[np.ndarray], decode: bool) -> pa.StructArray:
        ids = to_list_array(np.concatenate(encoded), [len(ids) for ids in encoded])
        decoded = (
            decode_ids(self.table, ids) if decode else pa.nulls(len(ids), pa.binary())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])


class BytePairCodec:
    """BPE encoder and decoder backed by a rank file, which is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, ranks_path: PathLike) -> None:
        self._vocabulary = broadcast_with_worker_cache(
            spark, read_ranks(ranks_path), _Vocabulary
        )

    def encode(
        self, docs: DataFrame, span_chars: int = 1 << 16, *, decode: bool = False
    ) -> DataFrame:
        """Return `doc_id` and the token `ids` of the full `text` for every row, including duplicates and null ids.

        No special tokens are used. Null and empty texts produce no tokens, and empty input produces empty output.

        Args:
            span_chars: Longer texts are split into spans of this length and distributed across tasks.
            decode: Also return the `decoded` bytes, avoiding a second round trip to the Python worker.
        """
        texts_df = docs.select("doc_id", null_to_empty("text").alias("text"))
        is_long = F.octet_length("text") > span_chars
        spans = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{span_chars}}}+"), 0)
        long_df = (
            texts_df.filter(is_long)
            .groupBy("doc_id", "text")
            .agg(F.count("*").alias("n_rows"))
            .withColumn("digest", F.sha2("text", 256))
            .select(
                "doc_id", "digest", "n_rows", F.posexplode(spans).alias("place", "text")
            )
            .repartition(
                get_fixed_partition_count(docs.sparkSession),
                "doc_id",
                "digest",
                "place",
            )
            .withColumn(
                "span",
                F.struct("place", self._encoded("text", decode=False).ids.alias("ids")),
            )
            .groupBy("doc_id", "digest", "n_rows")
            .agg(F.sort_array(F.collect_list("span")).alias("spans"))
            .withColumn("result", self._joined("spans.ids", decode))
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), "n_rows")))
        )
        short_df = texts_df.filter(~is_long).select(
            "doc_id", self._encoded("text", decode).alias("result")
        )
        result_df = short_df.union(long_df.select(*short_df.columns)).select(
            "doc_id", "result.*"
        )
        return result_df if decode else result_df.drop("decoded")

    def decoded(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. A null array gives empty bytes; a null id makes the result null."""
        get_vocabulary = self._vocabulary

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for batch_slice in slice_by_size(
                    as_numpy(batch.value_lengths()), _MAX_IDS_PER_BATCH
                ):
                    yield decode_ids(get_vocabulary().table, batch[batch_slice])

        return F.arrow_udf(decode, "binary")(F.coalesce(ids, F.array()))

    def _encoded(self, text_col: str, decode: bool) -> Column:
        get_vocabulary = self._vocabulary

        def encode(texts: pa.Array) -> pa.StructArray:
            return get_vocabulary().result(
                get_vocabulary().encoder.encode(texts.to_pylist()), decode
            )

        return map_texts(text_col, encode, _RESULT_SCHEMA)

    def _joined(self, spans_col: str, decode: bool) -> Column:
        get_vocabulary = self._vocabulary

        def join_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for doc_spans in batch:
                    ids = tree_reduce(
                        [as_numpy(span.values) for span in doc_spans],
                        get_vocabulary().encoder.join,
                    )
                    yield get_vocabulary().result([ids], decode)

        return F.arrow_udf(join_spans, _RESULT_SCHEMA)(spans_col)
