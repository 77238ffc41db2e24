"""Fetch price history from a market-data provider on the executors."""

import time
from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame

from ebbline.sources.folders import checkpoint
from ebbline.sources.tables import PROVIDER_HEADERS, clean_prices

# Takes a symbol, either a lookback or a date range, and a bar interval such as '1d'. Returns bars
# indexed by timestamp with the column names in `PROVIDER_HEADERS`, or no rows if there is no data.
Provider = Callable[[str, str | None, date | None, date | None, str], pd.DataFrame]

CALL_COLUMNS = ("symbol", "lookback", "start_date", "end_date")

_RETRY_BACKOFF_SECONDS = (0.5, 2.0)


def yahoo_history(
    symbol: str,
    lookback: str | None,
    start: date | None,
    end: date | None,
    interval: str,
) -> pd.DataFrame:
    """Fetch bars from Yahoo Finance. This `Provider` requires the optional yfinance package on the executors."""
    try:
        import yfinance
    except ImportError as error:
        raise ImportError(
            "install ebbline[yahoo] to download from Yahoo Finance, or pass another provider"
        ) from error
    date_range = (
        {"period": lookback}
        if lookback
        else {"start": start.isoformat(), "end": end.isoformat()}
    )
    return yfinance.Ticker(symbol).history(interval=interval, **date_range)


def fetch_bars(
    requests: DataFrame, provider: Provider, interval: str, max_connections: int
) -> DataFrame:
    """Fetch the bars for each `call_id`, or return one row with the last `error` if all retries fail.

    At most `max_connections` requests run concurrently. The responses are checkpointed, so reusing
    the result or losing an executor afterwards does not call the provider again.
    """

    def fetch_with_retries(request: tuple) -> pd.DataFrame:
        for backoff_seconds in (0, *_RETRY_BACKOFF_SECONDS):
            time.sleep(backoff_seconds)
            try:
                raw = provider(
                    *(getattr(request, name) for name in CALL_COLUMNS), interval
                )
                bars = raw.reindex(columns=list(PROVIDER_HEADERS.values())).set_axis(
                    list(PROVIDER_HEADERS), axis=1
                )
                return bars.astype(float).assign(
                    ts=pd.to_datetime(raw.index, utc=True), error=None
                )
            except ImportError:
                raise
            except Exception as error:
                last_error = repr(error)
        return pd.DataFrame(
            {**dict.fromkeys(PROVIDER_HEADERS), "ts": [pd.NaT], "error": last_error}
        )

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples():
                yield fetch_with_retries(request).assign(call_id=request.call_id)

    schema = ", ".join(
        [
            "call_id long, ts timestamp, error string",
            *(f"{name} double" for name in PROVIDER_HEADERS),
        ]
    )
    responses = requests.repartition(max_connections, "call_id").mapInPandas(
        fetch_partition, schema
    )
    return checkpoint(
        clean_prices(responses).withColumn(
            "volume", responses["volume"].try_cast("long")
        )
    )
