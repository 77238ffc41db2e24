-- Each bar's return on the previous adjusted open, and the share of the cap that was held meanwhile.
SELECT symbol, ts, row_number() OVER series - 2 AS position, lag(positions) OVER series / 3 AS weight,
    if(open > 0 AND lag(open) OVER series > 0, open / lag(open) OVER series - 1, 0) AS market_return
FROM {{adjusted_bars}} JOIN {{marked_equity}} USING (symbol, ts)
WINDOW series AS (PARTITION BY symbol ORDER BY ts)
QUALIFY position >= 0
