"""Small input tables covering edge cases. All data, including the corrupted CSV text, is synthetic."""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import bar, day, make_run_trades, make_scripted_bars, write_tables

PRICE_COLUMNS = ("open", "high", "low", "close")
SKEWED_SYMBOL = "BUSY=F"
# The last two sort differently by code point than by UTF-16 code unit.
SYMBOLS = ("A", "a", " A", 'Q,"1"', "^X.Y-Z", "Ａ", "\U0001d400")
INVALID_PRICES = (None, math.nan, math.inf, -math.inf, 0.0, -3.0)


def make_random_bars(
    rng: Random, symbol: str, timestamps: list[datetime], fault_rate: float = 0.03
) -> list[dict]:
    """Generate random-walk bars, including invalid prices and flat bars. Increments of 1/8 make ties common."""
    rows, base_price = [], 60.0
    for ts in timestamps:
        base_price += rng.randint(-6, 6) / 8
        low = base_price - rng.randint(0, 5) / 8
        high = base_price + rng.randint(0, 5) / 8
        row = {
            "symbol": symbol,
            "ts": ts,
            "open": base_price + rng.choice((0, 0, 0.005, 0.0001)),
            "high": high,
            "low": low,
            "close": low + rng.randint(0, int((high - low) * 8)) / 8,
            "volume": rng.choice((None, 100, 100, 250)),
            "dividends": rng.choice([0.0] * 30 + [0.5, 900.0, None, math.nan]),
            "stock_splits": rng.choice(
                [0.0] * 60 + [2.0, 0.5, None, math.inf, math.nan, -1.0]
            ),
            "fetched_at": ts.replace(hour=0, minute=0, second=0)
            + timedelta(days=rng.choice([1] * 25 + [40])),
        }
        if rng.random() < fault_rate:
            row[rng.choice(PRICE_COLUMNS)] = rng.choice(INVALID_PRICES)
        rows.append(row)
    return rows


def _make_skewed_timestamps(rng: Random) -> list[datetime]:
    days = [-9000, -8766, *sorted(rng.sample(range(60, 80), 4)), 560, 775, 776]
    return [
        day(offset) + timedelta(hours=23, minutes=58, seconds=5 * step)
        for offset in days
        for step in range(45)
    ]


def _make_price_bars(rng: Random) -> list[dict]:
    rows = make_random_bars(rng, SKEWED_SYMBOL, _make_skewed_timestamps(rng))
    for symbol in SYMBOLS[:3]:
        rows += make_random_bars(
            rng, symbol, [day(n) for n in range(-700, 800, 5) if rng.random() < 0.9]
        )
    template_bars = make_random_bars(
        rng, "", [day(n) for n in range(100)], fault_rate=0
    )
    rows += [
        {**row, "symbol": symbol} for symbol in SYMBOLS[3:] for row in template_bars
    ]
    rows += make_random_bars(
        rng,
        "OLD",
        [datetime(1969, 12, 1, 23, 30, tzinfo=UTC) + timedelta(n) for n in range(50)],
    )
    rows += [
        bar(n, 5.0, 5.0, 5.0, rng.choice((5.0, 5.0, 6.0, 4.0, None)), symbol="FLAT")
        for n in range(90)
    ]
    rows += [bar(n, symbol="BLANK") for n in range(12)] + [
        bar(3, 1.0, 2.0, 1.0, 2.0, symbol="ONE")
    ]
    rows += make_scripted_bars("." * 9 + "bbbbbs", "LAST_EXIT") + make_scripted_bars(
        "." * 9 + "b" + "." * 70 + "s.b", "PATIENT"
    )
    for row in rng.sample(rows, 120):
        refetched = {**row, "fetched_at": row["fetched_at"] + timedelta(days=2)}
        rows.append(
            {
                **refetched,
                rng.choice(PRICE_COLUMNS): rng.choice((55.0, None, row.get("low"))),
            }
        )
        if rng.random() < 0.3:
            rows.append({**row, "fetched_at": row["fetched_at"] + timedelta(days=3)})
    return (
        rows
        + rng.sample(rows, 60)
        + [rows[100]] * 900
        + make_scripted_bars("." * 9 + "bs.", "UNDONE")
    )


def _make_bar_updates(rng: Random, stored_bars: list[dict]) -> list[dict]:
    updates = make_random_bars(
        rng, "NEW", [day(n) for n in range(30)]
    ) + make_random_bars(rng, "A", [day(900), day(901)])
    for row in rng.sample(
        [row for row in stored_bars if row["symbol"] != "UNDONE"], 200
    ):
        for delay in rng.sample((-1, 0, 5, 6), 2):
            updates.append(
                {
                    **row,
                    "low": 50.0 + delay,
                    "fetched_at": row["fetched_at"] + timedelta(days=delay),
                }
            )
    withdrawals = [
        {**row, **dict.fromkeys(PRICE_COLUMNS), "withdrawn": True}
        for row in rng.sample(updates, 80)
    ]
    withdrawals += [
        bar(10, symbol=symbol, fetched_at=day(999), withdrawn=True)
        for symbol in ("UNDONE", "UNKNOWN")
    ]
    updates_by_key = {
        (row["symbol"], row["ts"], row["fetched_at"]): {"withdrawn": False, **row}
        for row in updates + withdrawals
    }
    return [*updates_by_key.values(), *rng.sample(list(updates_by_key.values()), 20)]


def _make_bar_files(rng: Random) -> list[dict]:
    header = "Date,Open,High,Low,Close,Volume"

    def make_lines(count: int, first_day: int) -> list[str]:
        bars = make_random_bars(rng, "", [day(first_day + n) for n in range(count)])
        return [
            f"{row['ts']:%Y-%m-%d} 19:00:00-05:00,"
            + ",".join(str(row[p]) for p in PRICE_COLUMNS)
            + ",7"
            for row in bars
        ]

    padded_header = header.lower().replace(",", " , ")
    numeric_edge_cases = [
        "9,1e1,.5,1e999,+3.,4,2024-05-05",
        "9,0x1,1d,1_0,-0,4,2024-05-06 01:02:03",
    ]
    descending_with_corrections = [
        header,
        *reversed(make_lines(150, 700)),
        "  ",
        header,
        *make_lines(3, 700),
        "",
    ]
    contents = [
        ("A", "\n".join([header, *make_lines(60, 0)])),
        ("A", "\N{BYTE ORDER MARK}" + "\r\n".join(descending_with_corrections)),
        ("A", "<html>\n<p>Try again, later</p>\n</html>"),
        (
            " A",
            "\n".join(
                [
                    padded_header,
                    *make_lines(80, -8800),
                    "2001-02-30,1,2,1,2,7",
                    "2001-03-01,1",
                ]
            ),
        ),
        (
            'Q,"1"',
            "\n".join([header.replace("Date", "Datetime"), *make_lines(2100, -2000)]),
        ),
        ("a", "\n".join([header.upper(), *make_lines(5, 0)])),
        ("ONE", "\n".join(["x,Close,Low,High,Open,Open,Date", *numeric_edge_cases])),
        (
            "BAD",
            f"{header}\n05.01.2024,1,2,1,2,7\n2024-01-05T00:00:00,1,2,1,2,7\n2024-01-05 24:00:00,1,2,1,2,7",
        ),
        *(
            ("EMPTY", content)
            for content in (None, "", header, f"{header}\n \n", f"\n{header}")
        ),
    ]
    return [
        {
            "file_id": file_id,
            "symbol": symbol,
            "fetched_at": day(file_id // 2),
            "content": content,
        }
        for file_id, (symbol, content) in enumerate(contents)
    ]


def _make_ticks(rng: Random) -> list[dict]:
    rows = []
    trading_days = {
        SKEWED_SYMBOL: range(66, 72),
        "A": (65, 70),
        "a": (70,),
        "^X.Y-Z": (68, 69),
        "UNLISTED": (69,),
    }
    for symbol, days in trading_days.items():
        for day_offset in days:
            price = 60.0
            for second in sorted(rng.choices(range(-1200, 1200), k=130)):
                price += rng.randint(-2, 2) / 8
                ts = day(day_offset) + timedelta(
                    seconds=second, microseconds=rng.choice((0, 0, 999_999))
                )
                delay = rng.choice([1] * 20 + [600, 600.000001, -90_000])
                rows.append(
                    {
                        "symbol": symbol,
                        "ts": ts,
                        "price": (
                            price if rng.random() < 0.95 else rng.choice(INVALID_PRICES)
                        ),
                        "quantity": rng.choice((None, 1, 5)),
                        "received_at": ts + timedelta(seconds=delay),
                    }
                )
    rng.shuffle(rows)
    rows = [{**row, "tick_id": tick_id} for tick_id, row in enumerate(rows)]
    return rows + rng.sample(rows, 100)


def _make_trade_records(rng: Random) -> list[dict]:
    pnl_edge_cases = (
        [5.0],
        [-5.0, -1.0, 20.0],
        [0.1] * 35,
        [-0.07] * 3,
        [None, math.nan, math.inf],
        [0.0, -0.0, 3.0],
        [0.01, 0.02],
        [-0.01, 0.0, 0.0],
        [1.0, -40.0],
        [-39.0, 1.0, 41.0],
        [1234567.89] + [-1000.0] * 15,
    )
    rows = [
        trade
        for run_id, profits in enumerate(pnl_edge_cases)
        for trade in make_run_trades(run_id, profits)
    ]
    for run_id, symbol in enumerate((SKEWED_SYMBOL, "a", "UNLISTED"), start=100):
        for trade in make_run_trades(
            run_id,
            rng.choices((None, -30.0, -10.0, 0.0, 10.0, 30.0, 12.34), k=150),
            symbol,
        ):
            entry_date = day(5 * rng.randint(-100, 160))
            duration = timedelta(days=rng.choice((-5, 0, 5, 5, 10, 365, 1000)))
            overrides = rng.choice(
                [{}] * 9
                + [{"result": " Straße"}, {"result": "WIN"}, {"pnl_points": 7.77}]
            )
            index_override = {"entry_index": trade["entry_index"] ** 3 - 50}
            rows.append(
                {
                    **trade,
                    "entry_date": entry_date,
                    "exit_date": entry_date + duration,
                    **index_override,
                    **overrides,
                }
            )
    return rows + rng.sample(rows, 20) + [rows[-1]] * 200


def _make_run_configs(rng: Random) -> list[dict]:
    lookbacks = (None, None, None, "", "max", "1d", "400d", "1mo", "13mo", "2y", "999y")
    lookbacks += ("0d", "01y", "1000d", "1Y", "1y\n")
    dates = (
        None,
        date(1, 1, 1),
        date(2023, 1, 31),
        date(2024, 1, 11),
        date(2024, 3, 22),
        date(9999, 12, 31),
    )
    return [
        {
            "config_id": 7 * index - 20,
            "symbol": rng.choice(
                (SKEWED_SYMBOL, *SYMBOLS[:4], "OLD", "PATIENT", "missing")
            ),
            "set_id": rng.choice((None, 1, 2, 3, 4, 5, 99)),
            "lookback": rng.choice(lookbacks),
            "start_date": rng.choice(dates[:-1]),
            "end_date": rng.choice(dates),
        }
        for index in range(200)
    ]


def write_edge_case_tables(folder: Path, seed: int = 7) -> Path:
    """Write all input tables, in no particular row order."""
    rng = Random(seed)
    bars = _make_price_bars(rng)
    rng.shuffle(bars)
    instruments = (
        (SKEWED_SYMBOL, "future", "EAST", "America/New_York", 50.0, 0.25),
        ("A", "stock", "EAST", "Asia/Kolkata", 0.1, 0.0001),
        ("a", "Stock", "east", "Mars/Olympus", None, 0.01),
        ("^X.Y-Z", None, None, None, 1.0, None),
        ("FLAT", "all", "EAST", "", 1000.0, 1.0),
    )
    param_sets = (
        (1, 0.2, 0.6, 10, 3),
        (2, 0.5, 0.4, 3, 2),
        (3, 0.0, 1.0, 5, 1),
        (4, 1.0, 0.0, 1, 5),
        (5, 0.2, 0.6, 10, 3),
    )
    instrument_columns = (
        "symbol",
        "asset_class",
        "exchange",
        "time_zone",
        "point_value",
        "tick_size",
    )
    param_columns = (
        "set_id",
        "entry_threshold",
        "exit_threshold",
        "min_last_days",
        "max_open_positions",
    )
    return write_tables(
        folder,
        price_bars=bars,
        bar_updates=_make_bar_updates(rng, bars),
        bar_files=_make_bar_files(rng),
        ticks=_make_ticks(rng),
        trade_records=_make_trade_records(rng),
        instruments=[
            dict(zip(instrument_columns, instrument, strict=True))
            for instrument in instruments
        ],
        run_configs=_make_run_configs(rng),
        parameter_sets=[
            dict(zip(param_columns, values, strict=True)) for values in param_sets
        ],
        market_holidays=[
            {"exchange": "EAST", "holiday_date": day(n).date()}
            for n in (1, 1, 2, 3, 4, 5, 6, 10, 30)
        ],
    )
