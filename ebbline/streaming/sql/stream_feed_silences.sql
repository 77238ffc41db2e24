SELECT symbol, received_at AS last_seen,
    lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS resumed_at,
    if(resumed_at IS NULL, 'silent', 'resumed') AS status,
    (epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at)) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT symbol, received_at FROM ticks)
QUALIFY silent_seconds > 1800
