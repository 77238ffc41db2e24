WITH profits AS (SELECT {set_id: variant, symbol: symbol} AS run, entry_index, pnl FROM {{sweep_trades}})
SELECT set_id, symbol, coalesce(trades, 0) AS trades, coalesce(winners, 0) AS winners,
    coalesce(total_pnl, 0) AS total_pnl, profit_factor, max_drawdown, sharpe
FROM parameter_sets CROSS JOIN (SELECT DISTINCT symbol FROM price_bars)
LEFT JOIN {{run_figures}} ON run.set_id = set_id AND run.symbol = symbol
