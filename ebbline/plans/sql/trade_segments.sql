WITH trades AS (FROM {{closed_trades}})
SELECT symbol, entry_index, 0 AS point, entry_index AS bar_index, entry_date AS ts, entry_price AS price FROM trades
UNION ALL
SELECT symbol, entry_index, 1, exit_index, exit_date, exit_price FROM trades
