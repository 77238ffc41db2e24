WITH source AS MATERIALIZED (
    SELECT 0 AS variant, * FROM {{import_bar_files}}, {{default_rule}}
    WHERE ts::DATE >= DATE '2000-01-01' AND ts::DATE < DATE '2026-02-15'
), trades AS MATERIALIZED (
    SELECT *, sum(pnl) OVER (PARTITION BY symbol ORDER BY entry_index)::DOUBLE AS equity
    FROM {{source_positions}} WHERE result IS NOT NULL
)
SELECT symbol, if(signal_entry, 'entry_signal', 'exit_signal') AS mark, bar_index, printf('%.2f', ibs)::DOUBLE AS value,
    NULL::DOUBLE AS axis_low, NULL::DOUBLE AS axis_high
FROM {{flagged_source}} WHERE signal_entry OR signal_exit
UNION ALL
SELECT symbol, 'entry', entry_index, entry_price, NULL, NULL FROM trades WHERE entry_price IS NOT NULL
UNION ALL
SELECT symbol, 'exit_' || result, entry_index, pnl_dollars, NULL, NULL FROM trades WHERE exit_price IS NOT NULL
UNION ALL
SELECT symbol, 'equity', entry_index, equity, least(min(equity) OVER own, 0), greatest(max(equity) OVER own, 1)
FROM trades WHERE pnl IS NOT NULL WINDOW own AS (PARTITION BY symbol)
