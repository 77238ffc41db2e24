WITH source AS (
    SELECT 0 AS variant, * FROM {{latest_bars}}, {{default_rule}}
    WHERE ts::DATE >= DATE '2000-01-01' AND ts::DATE < DATE '2026-02-15'
)
SELECT symbol, bar_index, ts, open, high, low, close, min_last_days FROM {{flagged_source}}
