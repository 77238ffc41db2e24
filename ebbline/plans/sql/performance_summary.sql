WITH profits AS (SELECT run_id AS run, entry_index, pnl FROM {{recorded_trades}})
SELECT run AS run_id, trades, winners, losers, win_rate, gross_profit, gross_loss, total_pnl,
    total_pnl AS long_pnl, 0::DOUBLE AS short_pnl, avg_pnl, profit_factor, avg_winner, avg_loser,
    largest_winner, largest_loser, max_drawdown, sharpe, sortino
FROM {{run_figures}}
