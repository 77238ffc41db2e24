"""Test that chunked series match unchunked results and that chunk sizes stay bounded."""

from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbline.operators.chunks import CHUNK_COL, MIN_ROWS_SETTING
from ebbline.operators.joins import asof_join_forward
from ebbline.operators.quantiles import compute_exact_medians
from ebbline.operators.series import (
    count,
    lead,
    highest,
    build_series,
    latest,
    lag,
    total,
    rolling_min,
)
from ebbline.session import session_settings
from tests.builders import day
from tests.compare import assert_same_rows, collect_rows, collect_values


def _drop_nulls(values):
    return [value for value in values if value is not None]


def _expected_row(values, i, window_size):
    preceding = _drop_nulls(values[:i])
    prefix = _drop_nulls(values[: i + 1])
    following = _drop_nulls(values[i + 1 :])
    window = _drop_nulls(values[max(0, i + 1 - window_size) : i + 1])
    return {
        "place": i,
        "back": values[i - 2] if i >= 2 else None,
        "ahead": values[i + 3] if i + 3 < len(values) else None,
        "floor": min(window) if len(window) == window_size else None,
        "sum_so_far": sum(prefix) if prefix else None,
        "last_before": preceding[-1] if preceding else None,
        "best_after": max(following, default=None),
        "size": len(values),
        "next_known": following[0] if following else None,
    }


@pytest.mark.parametrize("length", [1, 4, 70])
@pytest.mark.usefixtures("as_if_huge")
def test_chunked_series_match_python_reference(spark, length):
    rng = Random(length)
    series = {
        "long": [float(rng.randint(-9, 9)) for _ in range(500)]
        + [None] * 200
        + [1.0, None],
        "also long": [rng.choice((None, 1.0, 2.0, 3.0)) for _ in range(300)],
        "between": [2.0, None, 1.0],
        "single": [4.0],
    }
    rows = [
        {
            "key": key,
            "at": i**3 - 1000,
            "value": value if version else 99.0,
            "version": version,
        }
        for key, values in series.items()
        for i, value in enumerate(values)
        for version in rng.choice(([1], [1], [1, 1], [0, 1]))
    ]
    rng.shuffle(rows)
    window_exprs = {
        "back": lag("value", 2),
        "ahead": lead("value", 3),
        "floor": rolling_min("value", length),
    }
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    result = (
        build_series(
            df, ["key"], "at", version="version", index="place", nearby=window_exprs
        )
        .running(sum_so_far=total("value"))
        .before(last_before=latest("value"))
        .after(best_after=highest("value"))
        .overall(size=count())
        .upcoming(next_known=F.col("value"))
    )
    expected = [
        {"key": key, **_expected_row(values, i, length)}
        for key, values in series.items()
        for i in range(len(values))
    ]
    assert result.is_cut
    assert_same_rows(collect_rows(result.rows.select(*expected[0])), expected)


def test_skewed_series_with_outlier_position_is_chunked_evenly(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 200) AS key", "if(id = 0, -1e15, id)::long AS at"
    )
    with session_settings(spark, {MIN_ROWS_SETTING: "4000"}):
        chunks = (
            build_series(df, ["key"], "at", nearby={"before": lag("at")})
            .rows.groupBy("key", CHUNK_COL)
            .count()
        )
    assert chunks.agg(F.sum("count"), F.max("count") < 2_000).first() == (90_000, True)


@pytest.mark.parametrize("positions", [1, 20])
def test_hot_keys_are_deduplicated_before_chunk_shuffle(spark, positions):
    df = spark.range(90_000).selectExpr(
        "if(id < 30000, 0, id % 200) key", f"if(id < 30000, id % {positions}, id) at"
    )
    with session_settings(spark, {MIN_ROWS_SETTING: "4000"}):
        series = build_series(df, ["key"], "at", version="at")
    assert "Union" in series.rows._jdf.queryExecution().optimizedPlan().toString()
    assert series.rows.count() == 60_000 + positions


def test_series_without_skew_are_not_chunked(spark):
    with session_settings(spark, {MIN_ROWS_SETTING: "10"}):
        assert not build_series(
            spark.range(1000).selectExpr("id % 10 AS key", "id"), ["key"], "id"
        ).is_cut


@pytest.mark.usefixtures("as_if_huge")
def test_series_support_timestamp_partition_keys(spark):
    df = spark.range(600).selectExpr(
        "'A' AS symbol", "timestamp_micros(id % 2) AS ts", "id"
    )
    series = build_series(
        df, ["symbol", "ts"], "id", index="place", nearby={"before": lag("id")}
    )
    assert series.rows.select(CHUNK_COL).distinct().count() > 4
    expected = [(n, n // 2, n - 2 if n > 1 else None) for n in range(600)]
    assert collect_values(series.rows, "id", "place", "before") == expected


@pytest.mark.usefixtures("as_if_huge")
def test_exact_medians(spark):
    frequencies = [("even", value, 2) for value in range(200)] + [
        ("odd", 1, 1),
        ("odd", 5, 2),
        ("odd", None, 9),
    ]
    medians = compute_exact_medians(
        spark.createDataFrame(frequencies, "key string, value long, n long"),
        ["key"],
        "value",
        "n",
    )
    assert collect_values(medians, "key", "median") == [("even", 99.5), ("odd", 5.0)]


@pytest.mark.usefixtures("as_if_huge")
def test_asof_join_matches_first_row_at_or_after_each_probe(spark):
    available_days = list(accumulate(Random(3).choices((1, 2, 40), k=80)))
    lookup_df = spark.createDataFrame(
        [("A", day(n), n) for n in available_days],
        "symbol string, ts timestamp, found long",
    )
    probes = [
        (symbol, day(n), n)
        for n in range(0, available_days[-1] + 9, 3)
        for symbol in "AAB"
    ]
    joined_df = asof_join_forward(
        spark.createDataFrame(probes, "symbol string, ts timestamp, asked long"),
        lookup_df,
        "found",
    )
    expected = [
        (symbol, n, next((k for k in available_days if k >= n and symbol == "A"), None))
        for symbol, _, n in sorted(probes)
    ]
    assert collect_values(joined_df, "symbol", "asked", "found") == expected
