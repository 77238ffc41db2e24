SELECT symbol, count(result) AS trades,
    count(*) FILTER (result = 'win') AS wins, count(*) FILTER (result = 'loss') AS losses,
    coalesce(sum(pnl_points::DECIMAL(18, 2)), 0)::DOUBLE AS total_points, coalesce(sum(pnl), 0)::DOUBLE AS total_dollars
FROM (SELECT DISTINCT symbol FROM price_bars) LEFT JOIN {{closed_trades}} USING (symbol)
GROUP BY ALL
