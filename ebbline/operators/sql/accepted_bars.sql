-- The rows that lie beyond everything that earlier fetches brought for their symbol.
SELECT * FROM (SELECT DISTINCT symbol, ts, open, high, low, close, fetched_at FROM {{bar_versions}})
QUALIFY coalesce(ts > max(ts) OVER (
    PARTITION BY symbol ORDER BY epoch_us(fetched_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), true)
