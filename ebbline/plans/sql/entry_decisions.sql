WITH cycles AS (
    SELECT *, (sum(signal_exit::INT) OVER (PARTITION BY symbol ORDER BY ts))::BIGINT AS cycle FROM {{flagged_bars}}
)
SELECT symbol, ts, cycle, row_number() OVER (PARTITION BY symbol, cycle ORDER BY ts) AS slot,
    CASE WHEN slot > 3 THEN 'over_cap' WHEN next_ts IS NULL THEN 'pending' ELSE 'filled' END AS decision,
    next_ts, next_open
FROM cycles WHERE signal_entry
