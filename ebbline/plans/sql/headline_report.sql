WITH profits AS (SELECT run_id AS run, entry_index, pnl FROM {{recorded_trades}})
SELECT run AS run_id, trades::VARCHAR AS total_trades, texts['win_rate'] AS win_rate,
    winners || ' / ' || losers AS winners_losers, texts['total_pnl'] AS total_pnl, texts['avg_pnl'] AS avg_pnl,
    texts['gross_profit'] AS gross_profit, texts['gross_loss'] AS gross_loss, texts['profit_factor'] AS profit_factor,
    texts['avg_winner'] AS avg_winner, texts['avg_loser'] AS avg_loser,
    texts['largest_winner'] AS largest_winner, texts['largest_loser'] AS largest_loser,
    texts['max_drawdown'] AS max_drawdown, texts['sharpe'] AS sharpe, texts['sortino'] AS sortino
FROM {{run_figure_texts}}
