WITH marked AS (
    SELECT *, count(*) FILTER (drawdown = 0) OVER run AS peaks, lead(entry_index) OVER run AS next_index
    FROM {{equity_curve}} WHERE pnl_dollars IS NOT NULL WINDOW run AS (PARTITION BY run_id ORDER BY entry_index)
)
SELECT run_id, min(entry_index) AS start_index, first(entry_index ORDER BY drawdown, entry_index) AS trough_index,
    last(next_index ORDER BY entry_index) AS recovery_index, count(*) AS trades, min(drawdown) AS depth
FROM marked WHERE drawdown < 0 GROUP BY run_id, peaks
