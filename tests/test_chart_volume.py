"""Tests for the shuffle volume and storage size of chart pages."""

from ebbline import Rule
from ebbline.operators.pages import render_chart_bodies
from ebbline.operators.trades import backtest
from ebbline.plans.charts import price_chart_pages
from ebbline.sources.tables import read_bars, read_instruments
from tests.builders import list_files, make_scripted_bars, write_tables
from tests.plans import get_physical_plan


def test_markup_is_rendered_after_last_shuffle_and_written_with_zstd(
    spark, tmp_path, out
):
    tables_dir = write_tables(
        tmp_path, price_bars=make_scripted_bars("." * 10 + "b.s.")
    )
    result = backtest(
        read_bars(spark, tables_dir), read_instruments(spark, tables_dir), Rule()
    )
    post_join_plan, _, pre_join_plan = get_physical_plan(
        render_chart_bodies(result.bars, result.trades)
    ).partition("Join [")
    assert "candle" in post_join_plan and "candle" not in pre_join_plan

    assert (
        price_chart_pages(spark, tables_dir, out.path)
        .first()
        .html.count('<g class="candle">')
        == 14
    )
    assert {
        path.suffixes[-2] for path in list_files(out) if path.suffix == ".parquet"
    } == {".zstd"}
