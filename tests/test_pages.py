"""Tests that parse the generated HTML of dashboards, charts and the site that links them."""

from collections import Counter, defaultdict
from html.parser import HTMLParser
from pathlib import Path
from ebbline.plans.charts import price_chart_pages
from ebbline.plans.reports import dashboard_pages
from tests.builders import bar, make_run_trades, make_scripted_bars, write_tables
from tests.compare import collect_rows


class _PageParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.texts = []
        self.tags = defaultdict(list)
        self.hovers = []
        self._is_in_mark = False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.tags[tag].append(dict(attrs))
        self._is_in_mark |= "data-mark" in dict(attrs)

    def handle_endtag(self, tag):
        self._is_in_mark &= tag != "path"

    def handle_data(self, data):
        (self.hovers if self._is_in_mark else self.texts).append(data)


def _crawl_pages(
    start_path: Path, should_follow=lambda href: True
) -> dict[Path, _PageParser]:
    pages, pending_paths = {}, [start_path]
    while pending_paths:
        if (path := pending_paths.pop().resolve()) not in pages:
            pages[path] = _PageParser(path.read_text(encoding="utf-8"))
            pending_paths += [
                path.parent / link["href"]
                for link in pages[path].tags["a"]
                if should_follow(link["href"])
            ]
    return pages


def test_dashboard_pages_show_metrics_equity_curve_and_all_trades(spark, tmp_path):
    trades = make_run_trades(1, [1500.0, -500.0, None, 250.0, -10.0]) + make_run_trades(
        2, [None]
    )
    trades[0]["result"] = "<script>&"
    pages_df = dashboard_pages(
        spark, write_tables(tmp_path, trade_records=trades * 2), trades_per_page=2
    )
    parsed = {
        (row["run_id"], row["page"]): _PageParser(row["html"])
        for row in collect_rows(pages_df)
    }
    assert sorted(parsed) == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert {"$1,240.00", "40.0%", "2 / 2", "$-500.00", "2024", "<SCRIPT>&"} <= set(
        parsed[1, 0].texts
    )
    assert "Run 1: A, 2024-01-01 to 2024-01-07, page 2" in parsed[1, 1].texts
    points = [
        parsed[1, page].tags["polyline"][0]["points"].split() for page in range(3)
    ]
    assert points == [["0,-1500.0", "1,-1000.0"], ["3,-1250.0"], ["4,-1240.0"]]
    assert [
        sum("data-trade_no" in row for row in parsed[1, page].tags["tr"])
        for page in range(3)
    ] == [2, 2, 1]
    assert all(
        parsed[1, page].tags["svg"][1]["viewbox"].split()[1::2] == ["-1500.0", "1500.0"]
        for page in range(3)
    )
    assert {"$0.00", "$1,500.00"} <= set(parsed[1, 2].texts)
    assert parsed[1, 1].hovers == ["Equity after trade 3: $1,250.00"]


def test_long_run_equity_curve_is_not_downsampled(spark, tmp_path):
    pages = collect_rows(
        dashboard_pages(
            spark,
            write_tables(tmp_path, trade_records=make_run_trades(1, [1.0] * 5000)),
        )
    )
    points = [
        point
        for row in pages
        for point in _PageParser(row["html"]).tags["polyline"][0]["points"].split()
    ]
    assert sorted(points) == sorted(f"{i},{-1.0 - i}" for i in range(5000))


def test_price_charts_show_all_bars_and_repeat_trades_that_span_pages(spark, tmp_path):
    bars = make_scripted_bars("." * 9 + "b...s.", "<A>") + [bar(0, symbol="BLANK")]
    pages_df = price_chart_pages(
        spark, write_tables(tmp_path, price_bars=bars * 2), bars_per_page=12
    )
    parsed = {
        (row["symbol"], row["page"]): _PageParser(row["html"])
        for row in collect_rows(pages_df)
    }
    path_counts = {
        page: Counter(path["class"] for path in parsed[page].tags["path"])
        for page in parsed
    }
    trade_path_counts = {"bought": 1, "win": 1, "sold win": 1}
    assert path_counts == {
        ("<A>", 0): {"down": 24, "floor": 3, "entry": 1, **trade_path_counts},
        ("<A>", 1): {"down": 4, "up": 2, "floor": 3, "exit": 1, **trade_path_counts},
        ("BLANK", 0): {},
    }
    assert {"class": "win", "d": "M10 -110.0L14 -114.0"} in parsed["<A>", 1].tags[
        "path"
    ]
    caption = "2024-01-13 to 2024-01-15, prices from 50.00 to 150.75"
    assert parsed["<A>", 1].texts[-5:] == [
        caption,
        "2024-01-13",
        "2024-01-14",
        "2024-01-15",
        "$80.00",
    ]
    assert "$80.00" not in parsed["<A>", 0].texts and "a" not in parsed["<A>", 0].tags


def test_markers_have_tooltips_and_stay_distinct_when_trades_share_an_exit(
    spark, tmp_path
):
    tables = write_tables(tmp_path, price_bars=make_scripted_bars("." * 9 + "bbs."))
    page = _PageParser(price_chart_pages(spark, tables).first().html)
    assert page.hovers == [
        "Entry signal on 2024-01-10, IBS 0.01",
        "Entry signal on 2024-01-11, IBS 0.01",
        "Exit signal on 2024-01-12, IBS 0.99",
        "Entry at 110.00",
        "Exit, win of $40.00",
        "Entry at 111.00",
        "Exit, win of $20.00",
    ]
    assert len({path["d"] for path in page.tags["path"] if "data-mark" in path}) == len(
        page.hovers
    )
