SELECT symbol, ts,
    CASE WHEN origin IS NULL THEN 'withdrawn' WHEN origin = 'kept' THEN 'stale' ELSE 'applied' END AS state,
    open, high, low, close, coalesce(fetched_at, last_update) AS fetched_at
FROM (SELECT symbol, ts, max(fetched_at) AS last_update FROM bar_updates GROUP BY ALL)
LEFT JOIN {{merge_bar_updates}} USING (symbol, ts)
