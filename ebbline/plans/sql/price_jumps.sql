WITH RECURSIVE levels AS (
    SELECT symbol, ts, close,
        close * product(if(isfinite(stock_splits) AND stock_splits > 0, stock_splits, 1))
            OVER (PARTITION BY symbol ORDER BY ts) AS level
    FROM {{latest_bars}}
), jumps AS (
    SELECT symbol, ts, lag(close) OVER series AS previous_close, close, lead(close) OVER series AS next_close,
        lag(ts) OVER series AS previous_ts,
        abs(ln(lead(level) OVER series / lag(level) OVER series)) <= ln(1.25) + 1e-9 AS is_undone
    FROM levels WHERE close > 0
    WINDOW series AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY abs(ln(level / lag(level) OVER series)) > ln(1.25) + 1e-9
), judged AS (
    SELECT *, true AS is_listed FROM jumps
    WHERE NOT EXISTS (FROM jumps AS one WHERE one.symbol = jumps.symbol AND one.ts = jumps.previous_ts AND one.is_undone)
    UNION ALL
    SELECT jumps.*, NOT judged.is_listed
    FROM judged JOIN jumps ON jumps.symbol = judged.symbol AND jumps.previous_ts = judged.ts
    WHERE judged.is_undone
)
SELECT symbol, ts, CASE is_undone WHEN true THEN 'spike' WHEN false THEN 'step' ELSE 'unconfirmed' END AS kind,
    previous_close, close, next_close
FROM judged WHERE is_listed
