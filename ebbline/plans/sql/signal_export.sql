WITH bars AS (SELECT symbol, ts, open, high, low, close, export_ibs AS ibs, min_last_days FROM {{flagged_bars}})
SELECT * EXCLUDE (min_last_days), 'entry' AS tag FROM bars WHERE ibs < 0.2 AND low = min_last_days
UNION ALL
SELECT * EXCLUDE (min_last_days), 'exit' FROM bars WHERE ibs > 0.6
