"""Test jobs against hand-calculated results. All tables are synthetic; day 0 is Monday, 1 January 2024."""

from dataclasses import asdict
from datetime import date, timedelta
from math import inf, sqrt

import pytest

from ebbline import DateRange, Rule
from ebbline.catalog import discover_jobs
from tests.builders import bar, day, make_run_trades, make_scripted_bars, write_tables
from tests.compare import collect_values

JOBS = discover_jobs()

STOCK_INSTRUMENT = {
    "symbol": "A",
    "asset_class": "stock",
    "exchange": "X",
    "time_zone": "America/New_York",
    "point_value": 10.0,
}
# A enters at 110, 111 and 112, skips a fourth signal at the position limit, exits at 114 and re-enters at 116.
A = make_scripted_bars("." * 9 + "bbbbs.b.")
# B has no row in `instruments`, so its point value defaults to 20. It enters at 110 and exits at 105.
B = [
    *make_scripted_bars("." * 9 + "bs", "B"),
    bar(11, 105.0, 150.0, 50.0, 90.0, symbol="B"),
]
PARAMETER_SETS = [
    {"set_id": 1, **asdict(Rule())},
    {"set_id": 2, **asdict(Rule(max_open_positions=1))},
]


def date_of_day(day_offset: int) -> date:
    return day(day_offset).date()


def at(hours: float = 0, minutes: int = 0, seconds: int = 0):
    return day(1) + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def ticks(symbol: str, *timestamped_prices) -> list[dict]:
    return [
        {
            "tick_id": tick_id,
            "symbol": symbol,
            "ts": ts,
            "price": price,
            "quantity": 1,
            "received_at": ts,
        }
        for tick_id, (ts, price) in enumerate(timestamped_prices)
    ]


def make_close_bars(symbol: str, *prices) -> list[dict]:
    """Build daily bars from close prices or (close, split ratio) tuples."""
    pairs = (price if isinstance(price, tuple) else (price, 0) for price in prices)
    return [
        bar(n, symbol=symbol, close=close, stock_splits=split)
        for n, (close, split) in enumerate(pairs)
    ]


MARKET_TABLES = {
    "price_bars": A + B + B,
    "instruments": [STOCK_INSTRUMENT],
    "parameter_sets": PARAMETER_SETS,
}
CORRECTED_BAR_TABLES = {
    "price_bars": [*B, {**B[9], "close": 90.0, "fetched_at": day(30)}]
}
INVALID_BAR_TABLES = {
    "price_bars": [
        *make_scripted_bars("." * 9),
        *make_scripted_bars("."),
        bar(1, 100.0, 150.0, 50.0, 90.0, fetched_at=day(5)),
        bar(9, 50.0, 50.0, 50.0, 60.0),
        bar(10, 100.0, 150.0, 50.0, None),
        bar(11, 100.0, 150.0, 50.0, 160.0),
        bar(12, 0.0, 40.0, 60.0, 45.0),
    ]
}
# Runs in order: a single trade, no losing trades, identical PnL, a losing first trade, and all-null PnL.
PROFITS_BY_RUN = [
    [100.0],
    [10.0, 30.0],
    [-5.0, -5.0],
    [-20.0, 60.0, None, -10.0, 0.0, 70.0],
    [None],
]
RUN_TABLES = {
    "trade_records": [
        trade for run in enumerate(PROFITS_BY_RUN, 1) for trade in make_run_trades(*run)
    ]
    * 2,
    "price_bars": A,
}
EDITED_RUN_TABLES = {
    "trade_records": [
        *make_run_trades(1, [20.0, None]),
        *make_run_trades(2, [20.0]) * 2,
        {**make_run_trades(3, [20.0])[0], "pnl_points": -1},
    ]
}
SESSION_TABLES = {
    "ticks": ticks(
        "A",
        (at(4), 10.0),
        (at(15), 11.0),
        (at(16), 13.0),
        (at(17), 12.0),
        (at(18), None),
    )
    * 2,
    "price_bars": [bar(1, 11.0, 13.0, 11.0, 12.5, ts=at(5))],
    "instruments": [STOCK_INSTRUMENT],
}
MINUTES = {
    "ticks": ticks(
        "T",
        *((at(0, minute), 100.0) for minute in range(10)),
        *(
            (at(0, 10, second), price)
            for second, price in ((0, 101.0), (5, 102.0), (30, 104.0))
        ),
        *((at(0, 11, second), price) for second, price in ((0, 103.0), (20, 106.0))),
    )
}
# The only weak close has an internal bar strength (IBS) of 0.22, and the stock in `instruments` has no trades.
BORDERLINE_WEAK_TABLES = {
    "price_bars": [
        A[0],
        *B[:9],
        {**B[9], "close": 72.0},
        B[10],
        {**B[11], "open": 111.0},
    ],
    "instruments": [STOCK_INSTRUMENT],
}
PRICE_JUMP_TABLES = {
    "price_bars": [
        *make_close_bars("over a gap", 100, 100, None, 50, 50),
        *make_close_bars("after a rise", 100, 100, 120, 85, 85, 85),
        *make_close_bars("after a split", 100, 100, (50, 2), 100, 50, 50),
        *make_close_bars("before a gap", 100, 100, 1000, None, 100),
        *make_close_bars("before a split", 100, 100, 1000, (50, 2), 50),
        *make_close_bars("last", 100, 100, 1000),
        *make_close_bars("twice", 100, 1000, 100, 1000, 100),
        *make_close_bars("quiet", 100, 125, (None, 5), 25),
    ]
}
CORRELATED_SERIES_TABLES = {
    "price_bars": [
        *make_close_bars("P", *(100 + n * n % 7 for n in range(70))),
        *make_close_bars("Q", *(200 + n * n % 7 * 2 for n in range(70))),
        *make_close_bars("R", *(100 + n % 2 for n in range(70))),
    ]
}


def nearly(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


def make_case(
    job: str,
    tables: dict,
    columns: str,
    expected_rows: list[tuple],
    where: str = "true",
    **options
):
    return pytest.param(job, tables, columns, expected_rows, where, options, id=job)


TUNING_CASES = [
    make_case(
        "parameter_sweep",
        MARKET_TABLES,
        "*",
        [
            (1, "A", 3, 3, 90, inf, 0, 3),
            (1, "B", 1, 0, -100, 0, 0, None),
            (2, "A", 1, 1, 40, inf, 0, None),
            (2, "B", 1, 0, -100, 0, 0, None),
        ],
    ),
    make_case(
        "parameter_ranking",
        MARKET_TABLES,
        "*",
        [
            ("stock", 1, 1, 1, 90, 90, 1),
            ("stock", 2, 1, 1, 40, 40, 2),
            ("unknown", 1, 1, 0, -100, -100, 1),
            ("unknown", 2, 1, 0, -100, -100, 2),
        ],
    ),
    make_case(
        "walk_forward",
        {**MARKET_TABLES, "price_bars": [*A, bar(400)]},
        "*",
        [("A", 2025, 1, 3, 90, 0, 0)],
        min_trades=1,
    ),
    make_case(
        "sweep_overfit_check",
        MARKET_TABLES,
        "*",
        [("0", 1, -10, 0, 1, False), ("1", 1, 0, -10, 1, False)],
        blocks=2,
    ),
    make_case(
        "threshold_surface",
        BORDERLINE_WEAK_TABLES,
        "asset_class entry_threshold trades total_pnl",
        [
            ("stock", 0.2, 0, 0),
            ("stock", 0.25, 0, 0),
            ("unknown", 0.2, 0, 0),
            ("unknown", 0.25, 1, 20),
        ],
        "entry_threshold IN (0.2D, 0.25D) AND exit_threshold = 0.6D",
    ),
    make_case(
        "threshold_search",
        BORDERLINE_WEAK_TABLES,
        "*",
        [
            ("stock", 0, 0.2, 0.6, 0, 0, True),
            ("unknown", 0, 0.2, 0.6, 0, 0, False),
            ("unknown", 1, 0.25, 0.6, 1, 20, True),
        ],
    ),
]

REPORT_CASES = [
    make_case(
        "performance_summary",
        RUN_TABLES,
        "run_id trades winners losers total_pnl avg_pnl profit_factor max_drawdown sharpe sortino",
        [
            (1, 1, 1, 0, 100, 100, inf, 0, None, None),
            (2, 2, 2, 0, 40, 20, inf, 0, sqrt(2), None),
            (3, 2, 0, 2, -10, -5, 0, -5, 0, 0),
            (4, 6, 2, 3, 100, 20, 130 / 30, -10, 20 / sqrt(1750), 2),
            (5, 1, 0, 0, 0, None, inf, None, None, None),
        ],
    ),
    make_case(
        "yearly_stats",
        RUN_TABLES,
        "*",
        [
            (1, 2024, 1, 100, 100, 100, inf, None, None),
            (2, 2024, 2, 100, 40, 20, inf, sqrt(2), None),
            (3, 2024, 2, 0, -10, -5, 0, 0, 0),
            (4, 2024, 6, 100 / 3, 100, 20, 130 / 30, 20 / sqrt(1750), 2),
            (5, 2024, 1, 0, 0, None, inf, None, None),
        ],
    ),
    make_case(
        "equity_curve",
        RUN_TABLES,
        "trade_no equity peak drawdown",
        [
            (0, -20, -20, 0),
            (1, 40, 40, 0),
            (2, None, None, None),
            (3, 30, 40, -10),
            (4, 30, 40, -10),
            (5, 100, 100, 0),
        ],
        "run_id = 4",
    ),
    make_case(
        "trade_list",
        RUN_TABLES,
        "*",
        [
            (
                1,
                0,
                "2024-01-01",
                "100.00",
                "2024-01-03",
                "105.00",
                "5.00",
                "$100.00",
                "WIN",
                "profit",
            ),
            (
                5,
                0,
                "2024-01-01",
                "100.00",
                "2024-01-03",
                "nan",
                "nan",
                "$nan",
                "LOSS",
                "loss",
            ),
        ],
        "run_id IN (1, 5)",
    ),
    make_case(
        "yearly_report",
        RUN_TABLES,
        "*",
        [
            (2, 2024, 2, "100.0%", "$40.00", "$20.00", "inf", "1.41", "nan", "profit"),
            (3, 2024, 2, "0.0%", "$-10.00", "$-5.00", "0.00", "0.00", "0.00", "loss"),
        ],
        "trades = 2",
    ),
    make_case(
        "headline_report",
        RUN_TABLES,
        "win_rate winners_losers gross_loss profit_factor avg_winner largest_loser max_drawdown sharpe sortino",
        [
            (
                "33.3%",
                "2 / 3",
                "$-30.00",
                "4.33",
                "$65.00",
                "$-20.00",
                "$-10.00",
                "0.48",
                "2.00",
            )
        ],
        "run_id = 4",
    ),
    make_case(
        "drawdown_episodes",
        RUN_TABLES,
        "*",
        [(3, 1, 1, None, 1, -5), (4, 3, 3, 5, 2, -10)],
    ),
    make_case(
        "win_loss_streaks",
        RUN_TABLES,
        "*",
        [
            (1, 1, 1, 0, 0, 1),
            (2, 1, 2, 0, 0, 2),
            (3, 1, 0, 2, -10, -2),
            (4, 4, 1, 2, -20, 1),
        ],
    ),
    make_case(
        "rolling_performance",
        {"trade_records": make_run_trades(1, [1e18, 10.0, 30.0, -10.0])},
        "exit_date trades win_rate total_pnl sharpe",
        [
            (day(2), 1, 100, 1e18, None),
            (day(3), 2, 100, 1e18, sqrt(0.5)),
            (day(4), 2, 100, 40, sqrt(2)),
            (day(5), 2, 50, 20, 10 / sqrt(800)),
        ],
        days=2,
    ),
    make_case(
        "net_of_costs",
        RUN_TABLES,
        "cost_ticks trades winners total_cost net_pnl profit_factor",
        [
            (0, 2, 2, 0, 40, inf),
            (1, 2, 1, 20, 20, inf),
            (2, 2, 1, 40, 0, 1),
            (4, 2, 0, 80, -40, 0),
        ],
        "run_id = 2",
    ),
    make_case(
        "trade_excursions",
        RUN_TABLES,
        "*",
        [(1, 0, 2, 50, day(0), 150, -50, 50)],
        "run_id = 1",
    ),
]

CHART_CASES = [
    make_case(
        "candle_series",
        MARKET_TABLES,
        "bar_index ts min_last_days",
        [(8, day(9), None), (9, day(10), 50)],
        "symbol = 'B' AND bar_index >= 8",
        dates=DateRange(date_of_day(1), date_of_day(11)),
    ),
    make_case(
        "axis_ticks",
        MARKET_TABLES,
        "bar_index label",
        [(0, "2024-01-01"), (5, "2024-01-06"), (10, "2024-01-11"), (15, "2024-01-16")],
        "symbol = 'A'",
        labels=3,
    ),
    make_case(
        "signal_markers",
        MARKET_TABLES,
        "chart bar_index marker_price",
        [
            ("signals", 9, 49.95),
            ("signals", 10, 150.15),
            ("trades", 9, 49.75),
            ("trades", 10, 150.75),
        ],
        "symbol = 'B'",
    ),
    make_case(
        "trade_markers",
        RUN_TABLES,
        "*",
        [(1, 0, "entry", 0, 100, None), (1, 0, "exit_win", 2, 105, 100)],
        "run_id = 1",
    ),
    make_case(
        "trade_segments",
        MARKET_TABLES,
        "point ts price",
        [(0, day(10), 110), (1, day(11), 105)],
        "symbol = 'B'",
    ),
]

AUDIT_CASES = [
    make_case(
        "series_preview",
        MARKET_TABLES,
        "side bar_index bars",
        [
            *(("head", index, 12) for index in range(5)),
            *(("tail", index, 12) for index in range(7, 12)),
        ],
        "symbol = 'B'",
    ),
    make_case(
        "bar_quality_audit",
        INVALID_BAR_TABLES,
        "*",
        [("A", 15, 1, 1, 13, day(0), day(12), 1, 1, 1, 2, 1)],
    ),
    make_case(
        "suspect_signals",
        INVALID_BAR_TABLES,
        "ts tag cause ibs indicator_tag exported",
        [
            (day(9), "entry", "flat_bar", 0, "exit", True),
            (day(10), "entry", "missing_price", 0, "entry", False),
            (day(11), "exit", "close_outside", 1.1, "exit", True),
            (day(12), "exit", "inverted_range", 0.75, "exit", True),
        ],
    ),
    make_case(
        "signal_revisions",
        CORRECTED_BAR_TABLES,
        "*",
        [("B", day(9), "entry", "none", 0.01, 0.4, True)],
    ),
    make_case(
        "price_jumps",
        PRICE_JUMP_TABLES,
        "*",
        [
            ("after a rise", day(3), "step", 120, 85, 85),
            ("after a split", day(3), "spike", 50, 100, 50),
            ("before a gap", day(2), "spike", 100, 1000, 100),
            ("before a split", day(2), "spike", 100, 1000, 50),
            ("last", day(2), "unconfirmed", 100, 1000, None),
            ("over a gap", day(3), "step", 100, 50, 50),
            ("twice", day(1), "spike", 100, 1000, 100),
            ("twice", day(3), "spike", 100, 1000, 100),
        ],
    ),
    make_case(
        "missing_sessions",
        {
            "price_bars": [bar(day_offset) for day_offset in (0, 3, 4, 7)],
            "instruments": [STOCK_INSTRUMENT],
            "market_holidays": [{"exchange": "X", "holiday_date": date_of_day(1)}] * 2,
        },
        "*",
        [("A", date_of_day(0), date_of_day(3), 1)],
    ),
    make_case(
        "tick_bar_reconciliation",
        SESSION_TABLES,
        "*",
        [
            ("A", date_of_day(0), "no_bars", "", 10, None),
            ("A", date_of_day(1), "mismatch", "close", 12, 12.5),
        ],
    ),
    make_case(
        "trade_record_audit",
        EDITED_RUN_TABLES,
        "run_id entry_index problem",
        [
            (1, 1, "missing_amount"),
            (2, 0, "repeated"),
            (3, 0, "bad_result"),
            (3, 0, "points_mismatch"),
        ],
    ),
]


@pytest.mark.parametrize(
    ("job", "tables", "columns", "rows", "where", "options"),
    [*TUNING_CASES, *REPORT_CASES, *CHART_CASES, *AUDIT_CASES],
)
def test_worked_example(spark, tmp_path, job, tables, columns, rows, where, options):
    result = JOBS[job](spark, write_tables(tmp_path, **tables), **options)
    assert collect_values(result.filter(where), *columns.split()) == [
        tuple(map(nearly, row)) for row in rows
    ]


@pytest.mark.parametrize(
    ("job", "figure", "expected"),
    [
        ("parameter_sweep", "total_pnl", [40, 90, 2e19, 2e19]),
        ("parameter_ranking", "median_pnl", [40, 90, 2e19, 2e19]),
        ("buy_and_hold_comparison", "rule_pnl", [90, 2e19]),
        ("marked_equity", "realized", [0] * 25 + [90] * 3 + [2e19]),
        ("performance_summary", "total_pnl", [40, 2e19]),
        ("headline_report", "avg_pnl", ["$10,000,000,000,000,000,000.00", "$20.00"]),
        ("net_of_costs", "net_pnl", [0, 20, 30, 40] + [2e19] * 4),
    ],
)
def test_outlier_price_does_not_affect_metrics_of_other_groups(
    spark, tmp_path, job, figure, expected
):
    bars = {"A": A, "B": [*B[:-1], {**B[-1], "open": 1e18}]}
    format_csv_row = "\n{ts:%Y-%m-%d},{open},{high},{low},{close}".format_map
    contents = {
        symbol: "Date,Open,High,Low,Close" + "".join(map(format_csv_row, rows))
        for symbol, rows in bars.items()
    }
    files = [
        {
            "file_id": ord(symbol),
            "symbol": symbol,
            "fetched_at": day(0),
            "content": contents[symbol],
        }
        for symbol in bars
    ]
    trades = make_run_trades(1, [10.0, 30.0]) + make_run_trades(2, [2e19, -5.0])
    tables = {
        **MARKET_TABLES,
        "price_bars": bars["A"] + bars["B"],
        "bar_files": files,
        "trade_records": trades,
    }
    result = JOBS[job](spark, write_tables(tmp_path, **tables))
    assert collect_values(result, figure) == [(nearly(value),) for value in expected]
