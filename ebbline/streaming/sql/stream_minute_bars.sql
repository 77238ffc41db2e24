WITH minutes AS (
    SELECT symbol, date_trunc('minute', ts) AS minute, first(price ORDER BY ts, tick_id) AS open,
        max(price) AS high, min(price) AS low, last(price ORDER BY ts, tick_id) AS close,
        coalesce(sum(quantity), 0)::BIGINT AS volume, count(*) AS tick_count
    FROM {{valid_ticks}} WHERE received_at <= ts + INTERVAL 10 MINUTE GROUP BY ALL
)
SELECT symbol, minute AS ts, open, high, low, close, volume, tick_count,
    if(high = low, 0, (close - low) / (high - low)) AS ibs
FROM minutes
