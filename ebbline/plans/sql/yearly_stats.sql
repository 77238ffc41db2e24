WITH profits AS (SELECT [run_id, year(entry_date)] AS run, entry_index, pnl FROM {{recorded_trades}})
SELECT run[1] AS run_id, run[2]::INT AS year, trades, win_rate, total_pnl, avg_pnl, profit_factor, sharpe, sortino
FROM {{run_figures}}
