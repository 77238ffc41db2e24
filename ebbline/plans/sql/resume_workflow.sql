WITH traded AS (
    SELECT symbol, count(*) AS trades, coalesce(sum(pnl), 0)::DOUBLE AS total FROM {{closed_trades}} GROUP BY ALL
)
SELECT step, symbol, 1 AS attempt, count(DISTINCT ts) AS row_count, NULL::DOUBLE AS total_pnl
FROM price_bars, (VALUES ('rolling_low'), ('ibs')) AS steps(step) GROUP BY step, symbol
UNION ALL
SELECT 'trades', symbol, 2, trades, total FROM traded
UNION ALL
SELECT 'summary', symbol, 2, 1, total FROM traded
