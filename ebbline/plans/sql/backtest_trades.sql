SELECT symbol, entry_date, entry_price, entry_index, exit_date, exit_price, exit_index, pnl_points, pnl_dollars, result
FROM {{closed_trades}}
