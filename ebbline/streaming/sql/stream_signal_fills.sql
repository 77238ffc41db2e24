WITH source AS (SELECT 0 AS variant, * EXCLUDE (ibs) FROM {{stream_minute_bars}}, {{default_rule}}),
signals AS (
    SELECT symbol, ts, if(signal_entry, 'entry', 'exit') AS tag
    FROM {{flagged_source}} WHERE signal_entry OR signal_exit
)
SELECT signals.*, count(tick_id) AS window_ticks, min(tick.ts) AS fill_ts,
    first(price ORDER BY tick.ts, tick_id) AS fill_price,
    sum(price * quantity) FILTER (quantity > 0) / sum(quantity) FILTER (quantity > 0) AS vwap
FROM signals LEFT JOIN {{timely_ticks}} AS tick ON tick.symbol = signals.symbol
    AND tick.ts >= signals.ts + INTERVAL 1 MINUTE AND tick.ts < signals.ts + INTERVAL 6 MINUTE
GROUP BY ALL
