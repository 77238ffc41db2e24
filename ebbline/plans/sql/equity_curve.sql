WITH curve AS (
    SELECT *, row_number() OVER run - 1 AS trade_no, if(pnl IS NULL, NULL, sum(pnl) OVER run) AS total
    FROM {{recorded_trades}} WINDOW run AS (PARTITION BY run_id ORDER BY entry_index)
)
SELECT run_id, entry_index, trade_no, pnl_dollars, total::DOUBLE AS equity,
    if(pnl IS NULL, NULL, max(total) OVER run)::DOUBLE AS peak, (total - max(total) OVER run)::DOUBLE AS drawdown
FROM curve WINDOW run AS (PARTITION BY run_id ORDER BY entry_index)
