WITH source AS (SELECT 0 AS variant, * FROM {{accepted_bars}}, {{default_rule}})
SELECT symbol, entry_date, entry_price, entry_index, exit_date, exit_price, exit_index, pnl_points, pnl_dollars, result,
    if(result IS NULL, 'open', 'closed') AS status
FROM {{source_positions}}
