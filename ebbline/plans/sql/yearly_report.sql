WITH profits AS (SELECT [run_id, year(entry_date)] AS run, entry_index, pnl FROM {{recorded_trades}})
SELECT run[1] AS run_id, run[2]::INT AS year, trades, texts['win_rate'] AS win_rate, texts['total_pnl'] AS total_pnl,
    texts['avg_pnl'] AS avg_pnl, texts['profit_factor'] AS profit_factor, texts['sharpe'] AS sharpe,
    texts['sortino'] AS sortino, if(years.total_pnl > 0, 'profit', 'loss') AS pnl_class
FROM {{run_figure_texts}} AS years
