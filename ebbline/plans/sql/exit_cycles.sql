WITH cycles AS (
    SELECT *, (sum(signal_exit::INT) OVER (PARTITION BY symbol ORDER BY ts))::BIGINT AS cycle FROM {{flagged_bars}}
)
SELECT symbol, cycle, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bars,
    count(*) FILTER (signal_entry) AS entry_signals,
    least(count(next_ts) FILTER (signal_entry), 3) AS positions,
    max(bar_index) + 2 < max(series_bars) AS closed
FROM cycles GROUP BY ALL
