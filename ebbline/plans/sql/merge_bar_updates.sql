WITH versions AS (
    SELECT *, false AS withdrawn, false AS is_update FROM price_bars
    UNION ALL BY NAME
    SELECT *, true AS is_update FROM bar_updates
)
SELECT symbol, ts, if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close, volume, fetched_at,
    CASE WHEN NOT is_update THEN 'kept' WHEN bool_and(is_update) OVER (PARTITION BY symbol, ts) THEN 'inserted'
         ELSE 'replaced' END AS origin
FROM versions
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, is_update DESC) = 1 AND NOT withdrawn
