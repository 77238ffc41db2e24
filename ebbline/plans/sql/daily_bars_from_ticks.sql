WITH zoned AS (
    SELECT *, coalesce(time_zone, 'UTC') AS zone_name FROM {{valid_ticks}} LEFT JOIN {{known_zones}} USING (symbol)
), days AS (
    SELECT symbol, zone_name, timezone(zone_name, ts)::DATE AS session_date,
        first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY ts, tick_id) AS close, coalesce(sum(quantity), 0)::BIGINT AS volume, count(*) AS tick_count
    FROM zoned GROUP BY ALL
)
SELECT symbol, session_date, timezone(zone_name, session_date::TIMESTAMP) AS ts,
    open, high, low, close, volume, tick_count
FROM days
