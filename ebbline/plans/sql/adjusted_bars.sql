WITH events AS (
    SELECT *, if(isfinite(stock_splits) AND stock_splits > 0, 1 / stock_splits, 1)
        * if(dividends > 0 AND dividends < lag(close) OVER series, 1 - dividends / lag(close) OVER series, 1) AS event
    FROM {{latest_bars}} WINDOW series AS (PARTITION BY symbol ORDER BY ts)
), factors AS (
    SELECT *, coalesce(product(event) OVER later, 1) AS factor
    FROM events WINDOW later AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT symbol, ts, factor, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close
FROM factors
