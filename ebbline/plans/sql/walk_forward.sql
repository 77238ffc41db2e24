WITH scores AS (
    SELECT symbol, year, variant AS set_id,
        count(*) FILTER (year - year(exit_date) BETWEEN 1 AND 3) AS train_trades,
        (sum(pnl) FILTER (year - year(exit_date) BETWEEN 1 AND 3))::DOUBLE AS train_pnl,
        count(*) FILTER (year(entry_date) = year) AS test_trades,
        coalesce(sum(pnl) FILTER (year(entry_date) = year), 0)::DOUBLE AS test_pnl
    FROM (SELECT DISTINCT symbol, year(ts)::INT AS year FROM price_bars) JOIN {{sweep_trades}} USING (symbol)
    WHERE pnl IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * FROM scores WHERE train_trades >= 10
QUALIFY row_number() OVER (PARTITION BY symbol, year ORDER BY train_pnl DESC, set_id) = 1
