"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from ebbline.llm.pieces import BATCH_BYTES, BATCH_BYTES_SETTING, limit_arrow_batch_size
from ebbline.session import session_settings


def test_batch_size_is_bounded_and_oversized_texts_are_not_split(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                [[list(map(len, batch["text"].to_pylist()))]], ["lengths"]
            )

    short_len = BATCH_BYTES // 10
    long_len = 2 * BATCH_BYTES
    texts_df = spark.range(30, numPartitions=1).selectExpr(
        f"repeat('x', if(id = 15, {long_len}, {short_len})) AS text"
    )
    limit_arrow_batch_size(spark)
    batches = [
        row.lengths
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<long>"
        ).collect()
    ]
    assert sum(batches, []) == [*[short_len] * 15, long_len, *[short_len] * 14]
    assert all(sum(batch[:-1]) <= BATCH_BYTES for batch in batches)


def test_explicit_session_limit_is_not_overridden(spark):
    with session_settings(spark, {BATCH_BYTES_SETTING: "1000"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1000"
