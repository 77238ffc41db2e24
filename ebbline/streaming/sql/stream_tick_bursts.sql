WITH marked AS (
    SELECT *,
        coalesce(ts > lag(ts) OVER (PARTITION BY symbol ORDER BY ts, tick_id) + INTERVAL 30 SECOND, true) AS starts
    FROM {{timely_ticks}}
), numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS burst FROM marked)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, first(price ORDER BY ts, tick_id) AS open,
    max(price) AS high, min(price) AS low, last(price ORDER BY ts, tick_id) AS close,
    coalesce(sum(quantity), 0)::BIGINT AS volume, count(*) AS tick_count
FROM numbered GROUP BY symbol, burst
