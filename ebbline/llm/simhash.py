"""Near-duplicate detection with SimHash (Charikar, 2002; Manku et al., 2007)."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.frames import lookup_rows, stored
from ebbline.llm.pieces import map_texts
from ebbline.llm.pigeonring import MAX_BUCKET_SIZE, find_spanning_edges
from ebbline.operators.components import connected_components
from ebbline.operators.joins import attach

_SEED = 42
# Shingles per batch, kept small enough that the 16-bit counters cannot overflow.
_BIT_COUNT_BATCH_ROWS = 50_000


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle, maximum Hamming distance of a match and maximum bucket size per task."""

    shingle_words: int = 4
    max_distance: int = 4
    max_bucket: int = MAX_BUCKET_SIZE

    def fingerprint(self, text: Column | str) -> Column:
        """Return the SimHash: the bits set in over half of the XXH64 hashes of all shingles, including duplicates.

        Only ASCII letters are lowercased. A text with too few words is a single shingle; null or blank text hashes to 0.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
            return pa.array(
                [_compute_simhash(text, self.shingle_words) for text in lowercased],
                pa.int64(),
            )

        return map_texts(text, compute_fingerprints, "long")


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Blank texts are matched normally, and duplicate rows are preserved. Rows with a null id take part in
    matching; a component with only such rows has a null `component_id`. Extra columns are ignored
    regardless of name, and empty input yields empty output.
    """
    fingerprints_df = stored(
        documents.select("doc_id", config.fingerprint("text").alias("fingerprint"))
    )
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components_df = stored(_with_component_labels(distinct_df, config))
    min_ids_df = components_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    component_ids_df = attach(
        components_df.drop("doc_id"), min_ids_df, ["component"]
    ).drop("component")
    return attach(fingerprints_df, component_ids_df, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, nulls last, breaking ties by text hash."""
    row_key = F.struct(
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    fingerprints_df = documents.select(
        row_key.alias("identity"), config.fingerprint("text").alias("fingerprint")
    )
    counts_df = fingerprints_df.groupBy("fingerprint", "identity").agg(
        F.count("*").alias("n_rows")
    )
    distinct_df = stored(
        counts_df.groupBy("fingerprint").agg(
            F.min(F.struct("identity", "n_rows")).alias("first")
        )
    )
    representatives_df = (
        _with_component_labels(distinct_df, config)
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    return lookup_rows(
        documents, row_key, stored(representatives_df.select("first.*"))
    ).select("row.*")


def _with_component_labels(distinct_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Label each distinct fingerprint with its connected component. Exact duplicates are already collapsed to one row."""
    edges_df = find_spanning_edges(distinct_df, config.max_distance, config.max_bucket)
    labels_df = connected_components(edges_df).toDF("fingerprint", "component")
    return attach(distinct_df, labels_df, ["fingerprint"]).withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.split())
    if not normalized:
        return 0
    space_offsets = np.flatnonzero(
        np.frombuffer(b" " + normalized + b" ", np.uint8) == ord(" ")
    )
    shingle_size = min(shingle_words, len(space_offsets) - 1)
    shingles = (
        normalized[start:end]
        for start, end in zip(
            space_offsets[:-shingle_size].tolist(),
            (space_offsets[shingle_size:] - 1).tolist(),
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        "<u8",
        len(space_offsets) - shingle_size,
    )
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _BIT_COUNT_BATCH_ROWS):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _BIT_COUNT_BATCH_ROWS].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )
