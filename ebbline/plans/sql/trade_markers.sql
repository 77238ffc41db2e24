WITH trades AS (FROM {{recorded_trades}})
SELECT run_id, entry_index, 'entry' AS marker, entry_index AS bar_index, entry_price AS price,
    NULL::DOUBLE AS pnl_dollars
FROM trades
UNION ALL
SELECT run_id, entry_index, 'exit_' || result, exit_index, exit_price, pnl_dollars
FROM trades WHERE result IN ('win', 'loss')
